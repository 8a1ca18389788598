"""Zone analytics against their DuckDB statements and hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from zonewatch.plans import zone_jobs as J
from zonewatch.operators import zones as Z

ZONE_JOBS = ["zone_count", "zone_area", "zone_density", "zone_profile", "zone_compare",
             "zone_density_rank", "confidence_histogram", "assign_zones", "prepare_buildings"]


def _points(spark, rows):
    return spark.createDataFrame(rows, "latitude double, longitude double, area_in_meters double, confidence double")


def _zones(spark):
    # Two overlapping boxes sharing a corner with a third.
    rows = [("A", "a", 0.0, 2.0, 0.0, 2.0, 4.0), ("B", "b", 1.0, 3.0, 1.0, 3.0, 2.0), ("C", "c", 2.0, 4.0, -2.0, 0.0, 1.0)]
    return spark.createDataFrame(rows, "zone_id string, name string, lat_min double, lat_max double, lon_min double, lon_max double, area_km2 double")


def test_overlap_edges_and_nulls(spark):
    pts = _points(spark, [
        (1.5, 1.5, 10.0, 0.9),        # in A and B
        (2.0, 0.0, None, 0.5),        # corner of A and C
        (0.5, 0.5, 30.0, None),       # A, null confidence
        (0.5, 0.5, 30.0, float("nan")),  # A, NaN confidence
        (None, 0.5, 1.0, 1.0),        # null latitude: nowhere
        (9.0, 9.0, 1.0, 1.0),         # outside every zone
        (1.5, 1.5, 10.0, 0.9),        # repeat of the first row
    ])
    zones = _zones(spark)
    clean = pts.select(*[Z.F.when(~F.isnan(c), F.col(c)).alias(c) for c in pts.columns])
    assigned = Z.assign_zones(clean, zones)
    assert assigned.count() == 8
    prof = {(r.zone_id, r.confidence_min): r for r in
            Z.zone_profile(assigned, zones, Z.threshold_params(zones, (0.0, 0.6))).collect()}
    assert prof[("A", 0.0)].n == 3 and prof[("A", 0.6)].n == 2
    assert prof[("C", 0.0)].n == 1 and prof[("C", 0.0)].avg_area is None and prof[("C", 0.0)].total_area == 0.0
    assert prof[("C", 0.6)].n == 0 and prof[("C", 0.6)].avg_area == 0.0
    assert prof[("B", 0.0)].density == 1.0
    assert Z.points_in_any_zone(clean, zones).count() == 5


def test_histogram_edges(spark):
    # 0.6 belongs to bucket 2 of 5 (its upper edge is 0.6000000000000001); 1.0 to the last.
    pts = _points(spark, [(1.0, 1.0, 1.0, c) for c in (0.0, 0.2, 0.6, 0.9999, 1.0, 1.0002, -0.01)])
    zones = _zones(spark).filter("zone_id = 'A'")
    clean = pts
    params = Z.histogram_params(zones, (0.0,), (5,))
    hist = Z.confidence_histogram(Z.assign_zones(clean, zones), params).orderBy("bucket").collect()
    assert [r["count"] for r in hist] == [1, 1, 1, 0, 2]
    assert hist[2]["max"] == 0.6000000000000001 and hist[4]["max"] == 1.0


def test_grid_join_for_large_catalogues_matches_broadcast(spark, odd, monkeypatch):
    from zonewatch.sources.tables import read_buildings, read_zones

    points, zones = read_buildings(spark, odd), read_zones(spark, odd)
    broadcast_rows = sorted(map(tuple, Z.assign_zones(points, zones).collect()), key=str)
    semi_rows = Z.points_in_any_zone(points, zones).count()
    monkeypatch.setattr(Z, "MAX_BROADCAST_ZONES", 0)
    grid_rows = sorted(map(tuple, Z.assign_zones(points, zones).collect()), key=str)
    assert grid_rows == broadcast_rows
    assert Z.points_in_any_zone(points, zones).count() == semi_rows


def test_compare_and_rank_laws(spark, data_dir):
    cmp = J.zone_compare(spark, data_dir)
    swapped = cmp.select(F.col("zone_b").alias("zone_a"), F.col("zone_a").alias("zone_b"), "confidence_min",
                         F.col("winner").alias("winner_swapped"))
    both = cmp.join(swapped, ["zone_a", "zone_b", "confidence_min"]).filter(F.col("dens_a") != F.col("dens_b"))
    assert both.filter(F.col("winner") != F.col("winner_swapped")).count() == 0
    top = J.zone_density_rank(spark, data_dir).filter(F.col("rank") == 1).select(
        F.col("zone_id").alias("zone_a"), "confidence_min")
    losses = cmp.join(top, ["zone_a", "confidence_min"]).filter(
        (F.col("winner") != F.col("zone_a")) & (F.col("dens_a") != F.col("dens_b")))
    assert losses.count() == 0


def test_counts_never_rise_with_the_threshold(spark, data_dir):
    from pyspark.sql import Window

    w = Window.partitionBy("zone_id").orderBy("confidence_min")
    counts = J.zone_count(spark, data_dir).withColumn("prev", F.lag("n").over(w))
    assert counts.filter(F.col("n") > F.col("prev")).count() == 0


def test_histogram_counts_sum_to_selected_points_in_unit_range(spark, data_dir):
    from zonewatch.sources.tables import read_buildings, read_zones

    hist = J.confidence_histogram(spark, data_dir).groupBy("zone_id", "confidence_min", "bins").agg(
        F.sum("count").alias("total"))
    assigned = Z.assign_zones(read_buildings(spark, data_dir), read_zones(spark, data_dir)).filter(
        F.col("confidence").between(0.0, 1.0))
    params = Z.threshold_params(read_zones(spark, data_dir))
    inside = Z.threshold_stats(assigned, params).select("zone_id", "confidence_min", F.col("n").alias("inside"))
    check = hist.join(inside, ["zone_id", "confidence_min"])
    assert check.count() == hist.count()
    assert check.filter(F.col("total") != F.col("inside")).count() == 0


def test_assigned_pairs_reproduce_zone_counts(spark, data_dir):
    pairs = J.assign_zones(spark, data_dir)
    counts = J.zone_count(spark, data_dir)
    thresholds = counts.select("confidence_min").distinct()
    from_pairs = pairs.join(thresholds, F.col("confidence") >= F.col("confidence_min")).groupBy(
        "zone_id", "confidence_min").agg(F.count(F.lit(1)).alias("m"))
    check = counts.join(from_pairs, ["zone_id", "confidence_min"], "left").select(
        "n", F.coalesce("m", F.lit(0)).alias("m"))
    assert check.filter(F.col("n") != F.col("m")).count() == 0
