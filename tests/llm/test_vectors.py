"""The vector operators and connected components against brute force, with odd rows."""

from __future__ import annotations

import numpy as np

from fundspark.llm.graph import components
from fundspark.llm.topk import top_inner_products
from fundspark.llm.vectordups import near_duplicate_vectors


def test_top_products_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (300, 6))
    vectors[100:180] = vectors[0]
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1, None, 1, 1, 1, 1]), (903, [1, 2])]
    table = spark.createDataFrame(rows + odd, "id long, vector array<long>")
    got = sorted(map(tuple, top_inner_products(table, table.where("id % 7 = 0"), k=10, block_rows=64).collect()))
    want = []
    for q in range(0, 300, 7):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:10]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert got == want


def test_duplicate_vectors_over_several_shards(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([rng.normal(size=(300, 16)), centres[rng.integers(0, 40, 300)] + 0.05 * rng.normal(
        size=(300, 16)), np.repeat(centres[:1], 50, axis=0)])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, vectors[649].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in near_duplicate_vectors(table, shard_rows=100).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (np.arange(650)[:, None] % 2 == np.arange(650) % 2)
    np.fill_diagonal(near, False)
    found = np.array([got[i]["n_links"] for i in range(650)])
    assert (found <= near.sum(axis=1)).all() and found.sum() >= 0.98 * near.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in (900, 901, 902, 903))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (160, 9), (9, 160)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 9 for i in [9, *range(100, 161)]}, **{i: 5 for i in [5, *range(200, 260)]}}
