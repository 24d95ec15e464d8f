"""The audit of filter orders against running every order document by document."""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from fundspark.llm.filteraudit import audit_filters, removal_steps

FILTERS = {"S": lambda words: len(words) < 3, "R": lambda words: 2 * len(set(words)) < len(words)}
#: Invented documents: id, text, language.
DOCS = [(1, "a b c d", "en"), (2, "a b c d", "de"), (3, "a b c d", "en"), (4, "a a a a a", "en"), (5, "a a a a a", None), (6, None, "en"),
        (7, "", "en"), (8, " \t", ""), (9, "x y", "de"), (10, "x y", "de"), (11, "word " * 20_000, "en"), (12, "p q r s", "en"),
        (12, "p q r s", "en")]
LABELS = [(1, 1, 0), (3, 1, 1), (4, 0, 1), (7, None, 1), (9, 1, None), (99, 1, 1)]


def expected() -> list[tuple]:
    labels = {i: (q == 1, t == 1) for i, q, t in LABELS}
    parts: dict[str, list] = {}
    for i, text, lang in DOCS:
        words = (text or "").split()
        failed = {f for f, fails in FILTERS.items() if fails(words)}
        failed |= {"E"} if any((text or "") == (other or "") and j < i for j, other, _ in DOCS) else set()
        parts.setdefault(lang or "", []).append((failed, *labels.get(i, (False, False))))
    out = []
    for part, docs in parts.items():
        steps, total = [], dict.fromkeys("SRE", 0)
        for order in permutations("SRE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                total[f] += len(gone)
                steps.append((f, part, "".join(order), step, len(left), len(gone), sum(f in d[0] for d in docs) - len(gone),
                              sum(d[0] == {f} for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)))
        out += [(*row, total[f]) for f, *row in steps]
    return sorted(out)


def test_audit_equals_running_every_order(spark):
    docs = spark.createDataFrame([(*d, "x", 1) for d in DOCS], "doc_id long, text string, lang string, words string, part int")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    filters = {"S": F.size("words") < 3, "R": 2 * F.size(F.array_distinct("words")) < F.size("words")}
    assert sorted(map(tuple, audit_filters(docs, labels, filters, copies="E").collect())) == expected()
    assert audit_filters(docs.limit(0), labels, filters, copies="E").count() == 0


def test_removal_step_is_the_least_position():
    masks, positions = np.array([[1, 0, 1], [0, 0, 0]], dtype=bool), np.array([[2, 0, 1], [0, 1, 2]])
    assert removal_steps(masks, positions).tolist() == [[1, 3], [0, 3]]
