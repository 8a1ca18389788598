"""Zone analytics jobs: each reads ``buildings`` and ``zones`` from ``data_dir``.

Every job uses the standard thresholds (0.0, 0.3, 0.5, 0.7, 0.9) and, for
histograms, the standard bucket counts (3, 5, 7, 10) unless told otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonewatch.operators import zones as Z
from zonewatch.session import run_dir, use_utc
from zonewatch.sources.tables import read_buildings, read_zones


def _inputs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return read_buildings(spark, data_dir), read_zones(spark, data_dir)


def prepare_buildings(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Keep the four analytic columns of each building point inside some zone and
    write them as the prepared building table; returns the written table."""
    points, zones = _inputs(spark, data_dir)
    out = output_dir or run_dir(spark, "prepared_buildings")
    Z.points_in_any_zone(points, zones).write.parquet(out)
    return spark.read.parquet(out)


def assign_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (building, zone) pair whose box contains the building."""
    points, zones = _inputs(spark, data_dir)
    return Z.assign_zones(points, zones).select(
        "zone_id", "latitude", "longitude", "area_in_meters", "confidence"
    )


def zone_profile(spark: SparkSession, data_dir: str, thresholds=Z.DEFAULT_THRESHOLDS) -> DataFrame:
    """Count, mean and total area, and density per zone and threshold (types Q1-Q3)."""
    points, zones = _inputs(spark, data_dir)
    assigned = Z.assign_zones(points, zones)
    return Z.zone_profile(assigned, zones, Z.threshold_params(zones, thresholds)).select(
        "zone_id", "confidence_min", "n", "avg_area", "total_area", "density"
    )


def zone_count(spark: SparkSession, data_dir: str, thresholds=Z.DEFAULT_THRESHOLDS) -> DataFrame:
    """Buildings per zone at or above each threshold (type Q1)."""
    return zone_profile(spark, data_dir, thresholds).select("zone_id", "confidence_min", "n")


def zone_area(spark: SparkSession, data_dir: str, thresholds=Z.DEFAULT_THRESHOLDS) -> DataFrame:
    """Mean and total footprint area and count per zone and threshold (type Q2)."""
    return zone_profile(spark, data_dir, thresholds).select("zone_id", "confidence_min", "avg_area", "total_area", "n")


def zone_density(spark: SparkSession, data_dir: str, thresholds=Z.DEFAULT_THRESHOLDS) -> DataFrame:
    """Buildings per stated square kilometre per zone and threshold (type Q3)."""
    return zone_profile(spark, data_dir, thresholds).select("zone_id", "confidence_min", "density")


def zone_compare(spark: SparkSession, data_dir: str, thresholds=Z.DEFAULT_THRESHOLDS) -> DataFrame:
    """Denser zone of every ordered pair of distinct zones per threshold (type Q4)."""
    return Z.zone_compare(zone_density(spark, data_dir, thresholds))


def zone_density_rank(spark: SparkSession, data_dir: str, thresholds=Z.DEFAULT_THRESHOLDS) -> DataFrame:
    """Zones ranked by density per threshold."""
    return Z.zone_density_rank(zone_density(spark, data_dir, thresholds))


def confidence_histogram(spark: SparkSession, data_dir: str, thresholds=Z.DEFAULT_THRESHOLDS,
                         bins=Z.DEFAULT_BINS) -> DataFrame:
    """Confidence histogram per zone, threshold and bucket count (type Q5)."""
    points, zones = _inputs(spark, data_dir)
    assigned = Z.assign_zones(points, zones)
    return Z.confidence_histogram(assigned, Z.histogram_params(zones, thresholds, bins))
