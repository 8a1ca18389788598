"""Approximate search: recall where most of a shard is left out, repeated rows and ties."""

from __future__ import annotations

import numpy as np

from zonewatch.llm import permutation


def test_recall_where_most_of_a_shard_is_never_scored(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 6_000)] + 0.4 * rng.normal(size=(6_000, 24))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<double>")
    queries = np.arange(0, 6_000, 60)
    rows = permutation.nearest_by_permutation(table.where("vec_id % 60 = 0"), table, 10, shard_rows=3_000).collect()
    scores = vectors[queries] @ vectors.T
    scores[np.arange(len(queries)), queries] = -np.inf
    want = {(int(q), int(i)) for q, row in zip(queries, scores, strict=True) for i in np.argsort(-row, kind="stable")[:10]}
    assert permutation.RERANKED * 3_000 + permutation.PER_NEIGHBOUR * 10 < 3_000 / 4
    assert len(rows) == len(want)
    assert len(want & {(r["query_id"], r["vec_id"]) for r in rows}) >= 0.9 * len(want)


def test_repeated_rows_count_once_and_ties_go_to_the_smaller_id(spark):
    rows = [(i, [float(i % 7), 1.0]) for i in range(1, 60)]
    once = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = lambda table: sorted(map(tuple, permutation.nearest_by_permutation(table.where("vec_id % 20 = 0"), table, 5).collect()))
    want = found(once)
    assert [r[:3] for r in want[:5]] == [(20, 1, 6), (20, 2, 13), (20, 3, 27), (20, 4, 34), (20, 5, 41)]
    assert found(once.unionByName(once).unionByName(once)) == want
    # Another vector under a known id: the smaller one stands.
    assert found(once.unionByName(spark.createDataFrame([(6, [9.0, 9.0])], once.schema))) == want
