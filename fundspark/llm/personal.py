"""Find and remove personal data: contact and card numbers by form, and words that give their owner away.

A word can disclose a protected entity (an address, a number) without looking like one. The corpus tells how strongly:
of the documents that hold the word, the share that also hold the entity anywhere, against the entity's share of all
documents. Their ratio in bits is what the word reveals. Words above the threshold are generalised like the entity
itself. Everything runs on DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import stored

ADDRESS = r"[A-Za-z0-9._%+-]"
#: Kinds in the order that spans with the same start follow; possessive runs keep the search linear on long texts.
KINDS = {
    "email": rf"(?:\G|(?<!{ADDRESS})){ADDRESS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?:\G|(?<![0-9]))(?=(?:[0-9][\x20-]?){14})[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN = "struct<start:int,end:int,kind:string>"
FOUND = "array<struct<start:int,end:int,kind:string,found:string>>"
LETTER = r"[\p{L}\p{M}\p{N}]"
#: What stands between white space, without the punctuation around it.
WORD = rf"{LETTER}(?:[^\x20\x09-\x0D]*{LETTER})?"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, valid: Callable[[Column], Column], kind: str) -> Column:
    """Spans and texts of those leftmost non-overlapping matches that are ``valid``."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    steps = F.arrays_zip(found.alias("found"), F.slice(between, 1, F.size(found)).alias("before"))

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["before"])
        end = start + F.length(item["found"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), item["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(valid(item["found"]), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(FOUND).alias("spans")), step,
                       lambda s: s["spans"])


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of every span, so all other places stay the same."""
    def step(state: Column, span: Column) -> Column:
        at = F.greatest(state["at"], span["end"])
        blank = F.repeat(F.lit(" "), at - F.greatest(state["at"], span["start"]))
        return F.struct(at.alias("at"), F.concat(
            state["text"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), blank).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
        lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text)))))


def entity_spans(docs: DataFrame) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every text: ``doc_id``, ``entities``, an array with each match's
    span, kind and text, and ``words``, the different words outside them in lower case. Null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    hints = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    kinds = [F.when(text.contains(hints[kind]), _matches(text, pattern, lambda m, k=kind: _valid(k, m), kind))
             .otherwise(F.array().cast(FOUND)) for kind, pattern in KINDS.items()]
    rest = F.lower(_blanked(F.col("text"), F.col("entities")))
    return docs.select("doc_id", text.alias("text"), F.concat(*kinds).alias("entities")).select(
        "doc_id", "entities", F.array_distinct(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0))).alias("words"))


def disclosing_words(entities: DataFrame, least_documents: int = 5, share: float = 0.5, bits: float = 4.0) -> DataFrame:
    """Words that reveal a protected entity: ``word`` and ``bits``, the most it says about any entity.

    ``entities`` comes from :func:`entity_spans`. A word is a witness of every entity in the same document, wherever the
    two stand. It discloses the entity if it does so in ``least_documents`` different documents, in at least ``share`` of
    all documents that hold the word, and if that is 2^``bits`` times as often as the entity occurs anywhere. Entities
    and words whose own number of documents rules this out are left out before pairs are counted.
    """
    total = entities.count()
    most = total / 2**bits
    held = entities.select("doc_id", F.explode(F.array_distinct(F.transform(
        "entities", lambda e: F.xxhash64(e["found"])))).alias("entity"))
    rare = stored(held.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_documents"))
                  .where(F.col("entity_documents").between(least_documents, most)), "rare")
    if rare.isEmpty():
        return rare.select(F.lit("").alias("word"), F.lit(0.0).alias("bits"))
    spoken = entities.select("doc_id", F.explode("words").alias("word"))
    known = stored(spoken.groupBy("word").agg(F.count(F.lit(1)).alias("word_documents"))
                   .where(F.col("word_documents").between(least_documents, most / share)), "known")
    owners = stored(held.join(rare, "entity"), "owners")
    together = (spoken.join(owners.select("doc_id").distinct(), "doc_id", "left_semi").join(known, "word")
                .join(owners, "doc_id").groupBy("entity", "word", "entity_documents", "word_documents")
                .agg(F.count(F.lit(1)).alias("together")))
    told = F.log2(F.col("together") / F.col("word_documents") * total / F.col("entity_documents"))
    return (together.where((F.col("together") >= least_documents)
                           & (F.col("together") >= share * F.col("word_documents")))
            .groupBy("word").agg(F.max(told).alias("bits")).where(F.col("bits") >= bits))


def personal_spans(docs: DataFrame, **thresholds) -> DataFrame:
    """All spans of personal data of every document.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Returns ``doc_id`` and ``spans``, an array
    of start, end (exclusive, in code points) and kind, ordered by start. Kinds are those of :data:`KINDS` and ``term``
    for disclosing words in any case and punctuation; see :func:`disclosing_words` for the thresholds.
    Null and empty texts have no spans; an empty table gives none.
    """
    entities = stored(entity_spans(docs), "entities")
    words = stored(disclosing_words(entities, **thresholds), "words")
    base = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"),
                                                      e["kind"].alias("kind")))
    found = entities.select("doc_id", base.alias("base"))
    if words.isEmpty():
        return found.select("doc_id", _in_order(F.col("base")).alias("spans"))
    holders = (entities.select("doc_id", F.explode("words").alias("word")).join(words, "word")
               .groupBy("doc_id").agg(F.collect_set("word").alias("disclosing")))
    marked = entities.select("doc_id", "entities").join(holders, "doc_id").withColumnRenamed("doc_id", "id")
    terms = stored(docs.join(marked, docs["doc_id"] == marked["id"]).select(
        "id", "disclosing", _blanked(docs["text"], F.col("entities")).alias("rest")).select("id", F.transform(
            _matches(F.col("rest"), WORD, lambda m: F.array_contains("disclosing", F.lower(m)), "term"),
            lambda e: F.struct(e["start"].alias("start"), e["end"].alias("end"), e["kind"].alias("kind")))
            .alias("terms")), "terms")
    spans = F.concat("base", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")))
    return (found.join(terms, found["doc_id"] == terms["id"], "left").select("doc_id", _in_order(spans).alias("spans")))


def _in_order(spans: Column) -> Column:
    """By start, then by kind as listed in :data:`KINDS`."""
    place = F.create_map(*[x for i, kind in enumerate([*KINDS, "term"]) for x in (F.lit(kind), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"].alias("start"),
                                                              s["end"].alias("end"), s["kind"].alias("kind")))


def without_personal_data(docs: DataFrame, **thresholds) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[email]``.

    Overlapping spans become one, named after the first. All columns and rows are kept, repeated rows as often as they
    come.
    """
    spans = (personal_spans(docs, **thresholds).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("_id"), "spans").dropDuplicates(["_id"]))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["text"], gap, F.lit("["), span["kind"], F.lit("]")))
                        .otherwise(state["text"]).alias("text"))

    clean = F.aggregate("spans", start, step, lambda s: F.concat(
        s["text"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    joined = docs.join(spans, F.col("doc_id") == F.col("_id"), "left")
    return joined.select(*[F.when(F.col("spans").isNull(), F.col("text")).otherwise(clean).alias("text")
                           if c == "text" else docs[c] for c in docs.columns])
