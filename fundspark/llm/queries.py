"""The corpus operators with production settings, each applied to the tables of one folder.

Every function takes the session and the folder and returns one row per document, piece, vector or search hit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.common import table
from fundspark.llm.filteraudit import audit_filters
from fundspark.llm.neardup import near_duplicates
from fundspark.llm.packing import place_pieces, tokenised_pieces
from fundspark.llm.passages import remove_repeated_passages
from fundspark.llm.personal import personal_spans
from fundspark.llm.sharding import shard_documents
from fundspark.llm.substrings import remove_repeated_substrings
from fundspark.llm.subwords import decode_documents, encode_documents
from fundspark.llm.topk import top_inner_products
from fundspark.llm.toxicity import score_toxicity, train_chain
from fundspark.llm.vectordups import near_duplicate_vectors
from fundspark.llm.vectors import usable
from fundspark.llm.common import stored


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near equal bytes for training workers, with copies of a text kept together."""
    placed = shard_documents(table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def vocabulary_path() -> str:
    """The tokeniser file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into as few 4096-token training sequences as possible."""
    pieces = stored(tokenised_pieces(table(spark, folder, "documents"), vocabulary_path()), "pieces")
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of copies and near copies among all documents, with the one to keep."""
    return near_duplicates(table(spark, folder, "documents"))


def first_occurrence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document already holds."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur more than once in the corpus."""
    kept = remove_repeated_substrings(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors most similar to every hundredth one, by inner product of components in steps of 1/1024."""
    rows = table(spark, folder, "embeddings").where(usable("embedding")).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    found = top_inner_products(rows, rows.where(F.col("id") % 100 == 0), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings of the same label, with the one to keep of each group."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts per kind and a digest of the spans found by form."""
    spans = personal_spans(table(spark, folder, "documents"))

    def joined(kept: Column) -> Column:
        return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("spans", lambda s: s["kind"] != "term")
    return spans.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(joined(by_form), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, with the offending words; documents from 0.3 on count as toxic."""
    docs = table(spark, folder, "documents")
    chain = train_chain(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs.select("doc_id", "text"), chain)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"),
                         "toxicity.toxic_words", "toxicity.spans")


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length in tokens, with digests of its token ids and of what they decode to."""
    decoded = decode_documents(encode_documents(table(spark, folder, "documents"), vocabulary_path()), vocabulary_path())
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def filter_removals(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in each language, for every order in which they may run.

    A: under 200 words. B: less than half of the words are different. C: over 3% capital letters. D: has a mark of code or
    markup. E: a copy of an earlier document.
    """
    n, distinct = F.size("words"), F.size(F.array_distinct("words"))
    filters = {"A": n < 200, "B": 100 * distinct < 50 * n,
               "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.length("text"), "D": F.col("text").rlike("[#$%&*|]")}
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"), filters, copies="E")
