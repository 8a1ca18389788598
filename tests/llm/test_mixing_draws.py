"""Which documents a mix draws, and that the drawing order spreads over its range."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from zonewatch.llm import mixing
from zonewatch.llm.common import unit_hash


def test_documents_are_drawn_in_falling_order_of_their_weighted_keys(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["word", "12", "{}", "tea"]) for _ in range(rng.randrange(9))), rng.choice("aaaaab") if i % 9 else None)
            for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    by_text = F.lit(None).cast("string")
    key = F.pow(unit_hash("doc_id", by_text), 1 / mixing.prose_quality(F.col("text")))
    keys = {r["doc_id"]: r["key"] for r in docs.select("doc_id", key.alias("key")).collect()}
    by_source = defaultdict(list)
    for r in mixing.mix_sources(docs).collect():
        by_source[r["source"]].append(r)
    assert len(by_source) == 3
    for drawn in by_source.values():
        first = drawn[0]
        left = round(first["target"]) - first["epochs"] * first["source_size"]
        for r in sorted(drawn, key=lambda r: -keys[r["doc_id"]]):
            part = max(0, min(left, r["size"]))
            assert r["taken"] == r["epochs"] * r["size"] + part
            left -= part
        assert left == 0


@pytest.mark.parametrize("text", ["", "12345 678", "plain words", "half 1234567"])
def test_drawing_order_does_not_bunch(spark, text):
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    slices = docs.groupBy(F.floor(mixing.draw_place() * 100).alias("slice")).count()
    assert slices.agg(F.max("count")).first()[0] <= 11 * 50_000 / 100
