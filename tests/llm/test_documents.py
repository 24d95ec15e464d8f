"""The document operators against brute force, on small invented texts with odd rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fundspark.llm import neardup, packing, passages, personal, queries, sharding, substrings, toxicity

SCHEMA = "doc_id long, text string, source string, shard string, _cell int, size string"


def words(rng: np.random.Generator, n: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, near copies, a shared passage, repetitive, very long, empty and missing texts."""
    rng = np.random.default_rng(5)
    base, passage = words(rng, 120), words(rng, 60)
    near = base.split()
    near[50] = "changed"
    out = {1: base, 2: base, 3: " ".join(near), 4: None, 5: "", 6: " \t\n", 7: "one", 8: "one", 9: "a" * 900,
           10: "ab " * 400, 11: words(rng, 15_000), 12: "é" * 150 + "ß" * 150, 13: "é" * 150 + "ß" * 150}
    for i in range(20, 40):
        out[i] = f"{words(rng, 40)} {passage} {words(rng, 40)}"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 4}" if i % 5 else None, "x", 7, "y") for i, t in texts.items()], SCHEMA)


def test_shards_keep_copies_together_and_fill_slots(spark, docs, texts):
    rows = sharding.shard_documents(docs, shards=4).collect()
    slots: dict[int, list] = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == len(texts)
    of = {r["doc_id"]: r["shard"] for r in rows}
    assert of[1] == of[2] and of[4] == of[5] and of[7] == of[8]
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_smallest_capacity_is_minimal():
    rng = np.random.default_rng(1)
    for _ in range(30):
        sizes, shards = rng.integers(0, 20, rng.integers(1, 12)), int(rng.integers(1, 5))

        def needed(capacity: int) -> int:
            count, room = 1, capacity
            for s in sizes:
                if s > room:
                    count, room = count + 1, capacity
                room -= s
            return count

        want = next(c for c in range(int(sizes.max()), int(sizes.sum()) + 1) if needed(c) <= shards)
        assert sharding.smallest_capacity(sizes, shards) == want
        cuts = [0, *sharding.cut_points(sizes, shards), len(sizes)]
        assert max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])) == want


def test_no_shard_is_empty_beside_a_huge_group():
    rng = np.random.default_rng(4)
    sizes = np.zeros(5000, dtype=np.int64)
    sizes[rng.integers(0, 5000, 600)] = rng.integers(20, 120, 600)
    sizes[2500] = 350_000
    loads = sorted(int(part.sum()) for part in np.split(sizes, sharding.cut_points(sizes, 16)))
    assert loads[-1] == 350_000 and loads[-2] < 1.2 * loads[0]
    few = [int(part.sum()) for part in np.split(np.array([0, 5, 0, 7]), sharding.cut_points(np.array([0, 5, 0, 7]), 4))]
    assert sum(x > 0 for x in few) == 2 and sum(few) == 12


def test_packing_round_trip(spark, docs, texts):
    path = queries.vocabulary_path()
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    encode, found = Tokenizer.from_file(path), {}
    for r in sorted(rows, key=lambda r: r["piece"]):
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + bytes(r["tokens"])
    for i, text in texts.items():
        assert found[i] == np.array(encode.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes()
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


def test_packing_equals_plain_best_fit():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths = rng.integers(1, 21, 200)
        rooms: list[int] = []
        for n in sorted(lengths, reverse=True):
            fitting = [r for r in rooms if r >= n]
            room = min(fitting) if fitting else 20
            if fitting:
                rooms.remove(room)
            rooms.append(room - n)
        plan = packing.plan_packing(dict(Counter(lengths.tolist())), 20)
        used = set()
        for length, part in plan.groupby("length"):
            last = [*part["first"].tolist()[1:], int((lengths == length).sum())]
            for row, end in zip(part.itertuples(), last):
                used |= {row.sequence + k // row.each for k in range(end - row.first)}
        assert len(used) == len(rooms)


@pytest.mark.parametrize("most_pieces", [20_000, 0])
def test_substrings_by_brute_force(spark, docs, texts, most_pieces):
    raw = {i: (t or "").encode() for i, t in texts.items()}
    starts = Counter(b[i:i + 200] for b in raw.values() for i in range(len(b) - 199))
    for r in substrings.remove_repeated_substrings(docs, most_pieces=most_pieces).collect():
        own = raw[r["doc_id"]]
        gone = np.zeros(len(own), dtype=bool)
        for i in range(len(own) - 199):
            if starts[own[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(r["kept"]) == np.frombuffer(own, np.uint8)[~gone].tobytes() and r["n_removed"] == gone.sum()


def test_suffix_order_is_sorted():
    rng = np.random.default_rng(3)
    text = rng.integers(97, 100, 3000).astype(np.uint8)
    text[500:900] = 98
    ends = np.zeros(3000, dtype=bool)
    ends[-1] = True
    wanted = np.arange(2800)
    order = substrings.suffix_order(text, wanted, ends, 200)
    raw = text.tobytes()
    keys = [raw[i:i + 200] for i in order]
    assert keys == sorted(keys) and sorted(order) == wanted.tolist()


@pytest.mark.parametrize("most_bits", [28, 0])
def test_passages_by_brute_force(spark, docs, texts, most_bits):
    first: dict[tuple, int] = {}
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(docs, most_bits=most_bits).collect()}
    for i, text in sorted(texts.items()):
        own = (text or "").encode().split()
        gone = [False] * len(own)
        for k in range(len(own) - 12):
            if first.setdefault(tuple(own[k:k + 13]), i) < i:
                gone[k:k + 13] = [True] * 13
        assert got[i]["kept_text"] == b" ".join(w for w, g in zip(own, gone) if not g).decode()
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(own), sum(gone))
    assert passages.remove_repeated_passages(docs.limit(0), most_bits=most_bits).count() == 0


def test_few_single_windows_reach_the_exact_pass_beyond_the_broadcast_sketch(spark):
    rng = np.random.default_rng(8)
    passage = words(rng, 60)
    rows = [(i, f"{words(rng, 2000, 10**6)} {passage}") for i in range(300)]
    found = passages.repeated_stretches(spark.createDataFrame(rows, "doc_id long, text string"), 13, 10, 2)
    single = found.agg(F.sum("count")).first()[0] - 300 * 48
    assert 0 <= single < 0.05 * 300 * 2000


def test_near_duplicates(spark, docs, texts):
    rows = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert rows == {i: {2: 1, 3: 1, 8: 7, 13: 12}.get(i, i) for i in texts}
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_behind_unlike_documents(spark):
    """A shared text and its extension are found although many earlier documents hold that text too."""
    rng = np.random.default_rng(8)
    notice = words(rng, 300, 10**6)
    rows = [(i, f"{notice} {words(rng, 130, 10**6)}") for i in range(600)]
    rows += [(1000, notice), (1001, f"{notice} {words(rng, 60, 10**6)}")]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).where("not kept").collect()
    assert [(r["doc_id"], r["class_id"]) for r in got] == [(1001, 1000)]


def test_near_duplicates_of_a_text_edited_many_times(spark, monkeypatch):
    """Copies of one text, each edited on its own: most differ too much from each other, and few pairs are compared."""
    draw = random.Random(7)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        copy = list(base)
        for place in draw.sample(range(150), draw.choice((1, 2, 5, 6, 7))):
            copy[place] = f"changed{draw.randrange(50)}"  # made up for the test
        rows.append((i, " ".join(copy)))
    compared = []

    def counted(pairs, texts, threshold):
        compared.append(pairs.count())
        return similar(pairs, texts, threshold)

    similar = neardup.similar
    monkeypatch.setattr(neardup, "similar", counted)
    got = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [set(neardup.shingles(text).tolist()) for _, text in rows]
    want = list(range(400))
    for a, b in itertools.combinations(range(400), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and want[a] != want[b]:
            low, high = sorted((want[a], want[b]))
            want = [low if w == high else w for w in want]
    assert got == dict(enumerate(want))
    assert sum(compared) < 10 * len(rows)


def test_near_duplicates_that_repeat_themselves(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(0, 60, 2):
        text = words(rng, 200, 10**6)
        rows += [(i, text), (i + 1, " ".join([text] * 4))]
    got = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["class_id"] == r["doc_id"] // 2 * 2 for r in got)


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(4)
    elements = rng.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    same = neardup.dart_signature(elements, a, 2000) == neardup.dart_signature(elements, b, 2000)
    assert abs(same.mean() - want) < 0.05


def test_personal_data(spark):
    """Addresses and numbers here are made up for the test."""
    text = "é a.b@x-y.example, call +1 (555) 010-4477 or 10.0.0.300 10.0.0.3, 4111 1111 1111 1111 and 4111111111111112"
    rows = [(1, text), (2, None), (3, ""), (4, "a@b.c_d@e.f"), (5, "9" * 5000)]
    rows += [(i, f"unusual{i} Zanzibarian owner@x.example word{i}") for i in range(10, 18)]
    rows += [(i, f"plain text number{i}") for i in range(20, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal.without_personal_data(docs).collect()}
    assert clean[1] == "é [email], call [phone] or 10.0.0.300 [ip], [card] and 4111111111111112"
    assert clean[2] is None and clean[3] == "" and clean[4] == "[email][email]" and clean[5] == "9" * 5000
    assert clean[10] == "unusual10 [term] [email] word10" and clean[20] == "plain text number20"


def test_names_far_from_the_address_they_give_away(spark):
    """Names and addresses here are made up for the test."""
    filler = " ".join(f"plain{i}" for i in range(60))
    names = ["O'Brienne", "(Jean-Lucien)", "Li,", "LI", "\"li\"", "Li"]
    rows = [(i, f"Dear {name} and Li: {filler} write to desk@x.example") for i, name in enumerate(names * 6)]
    rows += [(i, f"Dear reader and friend: {filler}") for i in range(100, 900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in personal.without_personal_data(docs).collect()}
    greetings = [clean[i].split(" and ")[0] for i in range(6)]
    assert greetings == ["Dear [term]", "Dear ([term])", "Dear [term],", "Dear [term]", "Dear \"[term]\"", "Dear [term]"]
    assert clean[0].split(" and ")[1].startswith("[term]: plain0 ") and clean[100] == rows[36][1]


def test_repeated_rows_stay_single(spark):
    """The address here is made up for the test."""
    rows = [(1, "write to someone@x.example")] * 3 + [(2, "other text"), (None, "no id"), (None, "no id either")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = [tuple(r) for r in personal.without_personal_data(docs).where("doc_id = 1").collect()]
    assert cleaned == [(1, "write to [email]")] * 3
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == ["no id", "no id either", "other text", "write to someone@x.example"]


def test_toxicity_on_held_out_documents(spark):
    """Insults here are invented words."""
    rng = np.random.default_rng(6)
    bad = ["grumpf", "snarkle", "blort"]
    rows = []
    for i in range(600):
        own = words(rng, 60).split()
        if i % 5 == 0:
            for at in rng.integers(0, 60, 4):
                own[at] = rng.choice(bad) + rng.choice(["", "!", "ish"])
        rows.append((i, " ".join(own), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    chain = toxicity.train_chain(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(docs, chain).collect()
    assert all((r["toxicity"]["score"] >= 0.3) == (r["toxic"] == 1) for r in found if r["doc_id"] >= 400)
    spans = next(r for r in found if r["doc_id"] == 500)
    marked = {w for s in spans["toxicity"]["spans"] for w in spans["text"].split()[s["start"]:s["end"]]}
    assert {w for w in spans["text"].split() if re.match("|".join(bad), w)} <= marked
    nothing = toxicity.train_chain(docs, docs.limit(0).select("doc_id", "toxic"))
    assert toxicity.score_toxicity(docs, nothing).where(F.col("toxicity.score") > 0.01).count() == 0
