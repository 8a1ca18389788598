"""Zone analytics over building points (query types Q1 to Q5).

Zones are rectangular boxes with inclusive edges; they overlap, so a point can
belong to several zones.  The catalogue is a small dimension table: it is
broadcast after its row count is checked, and points are first cut to the
catalogue's overall bounding box so the Parquet scan can skip row groups.

All thresholds are answered from a single scan.  Each (point, zone) pair is
tagged with how many of its zone's thresholds it meets (``level``), the scan is
aggregated to (zone, level) -- a table whose size depends only on the number of
thresholds -- and the count for threshold ``j`` is the sum of the levels at or
above ``j``.  No point is duplicated per threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonewatch.functions.histogram import bucket_lower, bucket_upper, confidence_bucket

# Thresholds the standard zone reports are computed at.
DEFAULT_THRESHOLDS = (0.0, 0.3, 0.5, 0.7, 0.9)
# Bucket counts the standard confidence histograms are computed for.
DEFAULT_BINS = (3, 5, 7, 10)
# Largest catalogue that is broadcast; larger ones are matched through a grid.
MAX_BROADCAST_ZONES = 50_000
# Most thresholds or bucket counts that are broadcast to the points (8 MB of numbers).
MAX_BROADCAST_VALUES = 1_000_000
# Grid cell size (degrees) used to match points to a catalogue too large to broadcast.
GRID_CELL_DEG = 0.01


def zone_catalog(zones: DataFrame) -> DataFrame:
    """Zone boxes and stated areas, one row per zone id."""
    return zones.select("zone_id", "lat_min", "lat_max", "lon_min", "lon_max", "area_km2")


def small_lookup(lookup: DataFrame) -> DataFrame:
    """``lookup``, one row per zone, marked for broadcast if it is within the limit."""
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ZONES else lookup


def _small_arrays(per_zone: DataFrame, values: str) -> DataFrame:
    """``per_zone`` marked for broadcast if its ``values`` arrays are within the limit together."""
    total = per_zone.agg(F.sum(F.size(values) + F.lit(1))).first()[0] or 0
    return F.broadcast(per_zone) if total <= MAX_BROADCAST_VALUES else per_zone


def _catalog_stats(zones: DataFrame):
    """Row count and overall bounding box of a catalogue, in one small job."""
    return zones.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lat_min").alias("a"), F.max("lat_max").alias("b"),
        F.min("lon_min").alias("c"), F.max("lon_max").alias("d"),
    ).first()


def _grid_cells(lat: Column, lon: Column) -> tuple[Column, Column]:
    return F.floor(lat / F.lit(GRID_CELL_DEG)), F.floor(lon / F.lit(GRID_CELL_DEG))


def _zone_cells(zones: DataFrame) -> DataFrame:
    """One row per (zone, grid cell) the zone's box touches, edges included."""
    lo_lat, lo_lon = _grid_cells(F.col("lat_min"), F.col("lon_min"))
    hi_lat, hi_lon = _grid_cells(F.col("lat_max"), F.col("lon_max"))
    return (
        zones.select("*", F.explode(F.sequence(lo_lat, hi_lat)).alias("cell_lat"),
                     lo_lon.alias("_lo_lon"), hi_lon.alias("_hi_lon"))
        .select("*", F.explode(F.sequence("_lo_lon", "_hi_lon")).alias("cell_lon"))
        .drop("_lo_lon", "_hi_lon")
    )


def _match_zones(points: DataFrame, zones: DataFrame, how: str) -> DataFrame:
    """Join points to the zones containing them (``how`` is inner or left_semi).

    A catalogue within the broadcast limit is broadcast and tested box by box;
    a larger one is matched by equi-joining on grid cells first, so no point is
    compared with every zone.
    """
    stats = _catalog_stats(zones)
    p = _catalog_bounds_filter(points, stats).alias("p")
    if stats["n"] <= MAX_BROADCAST_ZONES:
        z = F.broadcast(zones).alias("z")
        return p.join(z, _in_box(p, z), how)
    cell_lat, cell_lon = _grid_cells(F.col("latitude"), F.col("longitude"))
    pc = p.select("*", cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")).alias("p")
    zc = _zone_cells(zones).alias("z")
    cond = (pc["cell_lat"] == zc["cell_lat"]) & (pc["cell_lon"] == zc["cell_lon"]) & _in_box(pc, zc)
    return pc.join(zc, cond, how)


def _in_box(p: DataFrame, z: DataFrame) -> Column:
    return (
        p["latitude"].between(z["lat_min"], z["lat_max"])
        & p["longitude"].between(z["lon_min"], z["lon_max"])
    )


def _catalog_bounds_filter(points: DataFrame, b) -> DataFrame:
    """Cut points to the catalogue's bounding box (a literal, pushed to the scan)."""
    if b is None or b["a"] is None:
        return points.limit(0)
    return points.filter(
        F.col("latitude").between(F.lit(b["a"]), F.lit(b["b"]))
        & F.col("longitude").between(F.lit(b["c"]), F.lit(b["d"]))
    )


def points_in_any_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Points inside at least one zone, each kept once (repeats in the input stay)."""
    boxes = zone_catalog(zones).select("lat_min", "lat_max", "lon_min", "lon_max")
    return _match_zones(points, boxes, "left_semi").select(*[F.col(f"p.{c}") for c in points.columns])


def assign_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Every (point, zone) pair whose box contains the point.

    Output: ``zone_id`` plus the point's columns.  Null coordinates match nothing.
    """
    boxes = zone_catalog(zones).select("zone_id", "lat_min", "lat_max", "lon_min", "lon_max")
    return _match_zones(points, boxes, "inner").select(F.col("z.zone_id"), *[F.col(f"p.{c}") for c in points.columns])


def threshold_params(zones: DataFrame, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """(zone_id, confidence_min) for every zone and threshold."""
    arr = F.array(*[F.lit(float(t)) for t in thresholds])
    return zones.select("zone_id", F.explode(arr).alias("confidence_min"))


def histogram_params(zones: DataFrame, thresholds=DEFAULT_THRESHOLDS, bins=DEFAULT_BINS) -> DataFrame:
    """(zone_id, confidence_min, bins) for every zone, threshold and bucket count."""
    b = F.array(*[F.lit(int(x)) for x in bins])
    return threshold_params(zones, thresholds).select("zone_id", "confidence_min", F.explode(b).alias("bins"))


def _levels(params: DataFrame) -> DataFrame:
    """Per zone, its distinct thresholds in ascending order as an array."""
    return params.groupBy("zone_id").agg(F.array_sort(F.collect_set("confidence_min")).alias("thresholds"))


def _tag_levels(assigned: DataFrame, levels: DataFrame) -> DataFrame:
    """Attach ``level`` = number of the zone's thresholds the point's confidence meets.

    A null confidence meets none, not even 0.0.
    """
    tagged = assigned.join(levels, "zone_id")
    return tagged.withColumn(
        "level", F.size(F.filter("thresholds", lambda t: t <= F.col("confidence")))
    )


def _cumulate(per_level: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Turn counts per exact level into counts at or above each level."""
    w = Window.partitionBy(*keys).orderBy(F.col("level").desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = per_level
    for c in value_cols:
        out = out.withColumn(c, F.sum(c).over(w))
    return out


def level_aggregates(assigned: DataFrame, levels: DataFrame, zone_bins: DataFrame | None = None) -> DataFrame:
    """The one scan behind every zone answer.

    Returns counts per (zone_id, level, bins, bucket): rows with null ``bins``
    carry the point count, area sum and area count per level; rows with a
    bucket count ``bins`` carry the histogram count per level and bucket.
    ``zone_bins`` lists, per zone, the bucket counts wanted (optional).  Both
    travel to the points while they are small, so points are not shuffled
    before they are aggregated.
    """
    tagged = _tag_levels(assigned.select("zone_id", "confidence", "area_in_meters"), _small_arrays(levels, "thresholds"))
    if zone_bins is not None:
        tagged = tagged.join(_small_arrays(zone_bins, "bin_counts"), "zone_id", "left")
        choices = F.concat(F.array(F.lit(None).cast("int")), F.coalesce("bin_counts", F.array().cast("array<int>")))
    else:
        choices = F.array(F.lit(None).cast("int"))
    spread = tagged.select("zone_id", "level", "confidence", "area_in_meters", F.explode(choices).alias("bins"))
    spread = spread.filter(F.col("bins").isNull() | (F.col("level") > 0)).withColumn(
        "bucket", F.when(F.col("bins").isNotNull(), confidence_bucket(F.col("confidence"), F.col("bins")))
    ).filter(F.col("bins").isNull() | F.col("bucket").isNotNull())
    return spread.groupBy("zone_id", "level", "bins", "bucket").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum("area_in_meters").alias("area_sum"),
        F.count("area_in_meters").alias("area_cnt"),
    )


def stats_from_levels(agg: DataFrame, levels: DataFrame) -> DataFrame:
    """Count, area sum and area count per (zone_id, confidence_min) from ``level_aggregates``."""
    grid = levels.select("zone_id", F.posexplode("thresholds").alias("pos", "confidence_min")).withColumn(
        "level", F.col("pos") + F.lit(1)
    )
    plain = agg.filter(F.col("bins").isNull()).select("zone_id", "level", "cnt", "area_sum", "area_cnt")
    per_level = grid.join(plain, ["zone_id", "level"], "left").select(
        "zone_id", "level", "confidence_min",
        F.coalesce("cnt", F.lit(0)).alias("n"),
        F.coalesce("area_sum", F.lit(0.0)).alias("total_area"),
        F.coalesce("area_cnt", F.lit(0)).alias("n_area"),
    )
    return _cumulate(per_level, ["zone_id"], ["n", "total_area", "n_area"]).select(
        "zone_id", "confidence_min", "n", "total_area", "n_area"
    )


def threshold_stats(assigned: DataFrame, params: DataFrame) -> DataFrame:
    """Count, area sum and area count of points per (zone_id, confidence_min).

    ``assigned`` holds (zone_id, confidence, area_in_meters) rows; ``params``
    holds the (zone_id, confidence_min) pairs wanted.  Pairs with no matching
    point get zeros.
    """
    levels = _levels(params)
    return stats_from_levels(level_aggregates(assigned, levels), levels)


def profile_from_stats(stats: DataFrame, zones: DataFrame, params: DataFrame) -> DataFrame:
    """n, avg_area, total_area and density for the wanted (zone_id, confidence_min) pairs."""
    areas = small_lookup(zone_catalog(zones).select("zone_id", "area_km2"))
    return (
        params.select("zone_id", "confidence_min").distinct()
        .join(stats, ["zone_id", "confidence_min"], "left")
        .join(areas, "zone_id", "left")
        .select(
            "zone_id",
            "confidence_min",
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            F.when(F.coalesce("n", F.lit(0)) == 0, F.lit(0.0))
            .when(F.col("n_area") == 0, F.lit(None).cast("double"))
            .otherwise(F.col("total_area") / F.col("n_area")).alias("avg_area"),
            F.coalesce("total_area", F.lit(0.0)).alias("total_area"),
            (F.coalesce("n", F.lit(0)).cast("double") / F.col("area_km2")).alias("density"),
        )
    )


def zone_profile(assigned: DataFrame, zones: DataFrame, params: DataFrame) -> DataFrame:
    """n, avg_area, total_area and density per (zone_id, confidence_min).

    avg_area is 0.0 when nothing is selected and null when selected points have
    no area; density divides by the catalogue's stated ``area_km2``.
    """
    return profile_from_stats(threshold_stats(assigned, params), zones, params)


def zone_compare(density: DataFrame) -> DataFrame:
    """Every ordered pair of distinct zones per threshold, naming the denser one.

    A tie (0 against 0 included) goes to ``zone_b``.  The input is one row per
    (zone, threshold), so the pairs grow with the catalogue, not the data.
    """
    a = density.select(F.col("zone_id").alias("zone_a"), "confidence_min", F.col("density").alias("dens_a"))
    b = density.select(F.col("zone_id").alias("zone_b"), "confidence_min", F.col("density").alias("dens_b"))
    return (
        a.join(b, "confidence_min")
        .filter(F.col("zone_a") != F.col("zone_b"))
        .select(
            "zone_a", "zone_b", "confidence_min", "dens_a", "dens_b",
            F.when(F.col("dens_a") > F.col("dens_b"), F.col("zone_a")).otherwise(F.col("zone_b")).alias("winner"),
        )
    )


def zone_density_rank(density: DataFrame) -> DataFrame:
    """Rank zones by density per threshold (1 = densest; ties share, next skips)."""
    w = Window.partitionBy("confidence_min").orderBy(F.col("density").desc())
    return density.select("zone_id", "confidence_min", "density", F.rank().over(w).cast("int").alias("rank"))


def histogram_from_levels(agg: DataFrame, levels: DataFrame, zone_bins: DataFrame, params: DataFrame) -> DataFrame:
    """Bucket counts for the wanted (zone_id, confidence_min, bins) from ``level_aggregates``."""
    grid = (
        levels.select("zone_id", F.posexplode("thresholds").alias("pos", "confidence_min"))
        .join(zone_bins, "zone_id")
        .select(
            "zone_id", (F.col("pos") + F.lit(1)).alias("level"), "confidence_min",
            F.explode("bin_counts").alias("bins"),
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.col("bins") - F.lit(1))).alias("bucket"))
    )
    buckets = agg.filter(F.col("bins").isNotNull()).select("zone_id", "level", "bins", "bucket", "cnt")
    per_level = grid.join(buckets, ["zone_id", "level", "bins", "bucket"], "left").select(
        "zone_id", "level", "confidence_min", "bins", "bucket", F.coalesce("cnt", F.lit(0)).alias("count")
    )
    counts = _cumulate(per_level, ["zone_id", "bins", "bucket"], ["count"])
    wanted = params.select("zone_id", "confidence_min", "bins").distinct()
    return counts.join(wanted, ["zone_id", "confidence_min", "bins"], "left_semi").select(
        "zone_id",
        "confidence_min",
        F.col("bins").cast("int").alias("bins"),
        F.col("bucket").cast("int").alias("bucket"),
        bucket_lower(F.col("bucket"), F.col("bins")).alias("min"),
        bucket_upper(F.col("bucket"), F.col("bins")).alias("max"),
        F.col("count").cast("long").alias("count"),
    )


def _zone_bins(params: DataFrame) -> DataFrame:
    return params.groupBy("zone_id").agg(F.array_sort(F.collect_set("bins")).alias("bin_counts"))


def confidence_histogram(assigned: DataFrame, params: DataFrame) -> DataFrame:
    """Bucket counts per (zone_id, confidence_min, bins, bucket), empty buckets kept.

    ``params`` holds (zone_id, confidence_min, bins) with bins >= 1.
    """
    levels = _levels(params)
    zone_bins = _zone_bins(params)
    return histogram_from_levels(level_aggregates(assigned, levels, zone_bins), levels, zone_bins, params)


def zone_answers(assigned: DataFrame, zones: DataFrame, thr_params: DataFrame,
                 hist_params: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Profiles for ``thr_params`` and histograms for ``hist_params`` from one scan.

    The per-level aggregate (a table sized by zones x thresholds x buckets) is
    checkpointed, so both answers read it instead of scanning the points twice.
    """
    pairs = thr_params.select("zone_id", "confidence_min").unionByName(hist_params.select("zone_id", "confidence_min"))
    levels = _levels(pairs).checkpoint()
    zone_bins = _zone_bins(hist_params).checkpoint()
    agg = level_aggregates(assigned, levels, zone_bins).checkpoint()
    profile = profile_from_stats(stats_from_levels(agg, levels), zones, thr_params)
    return profile, histogram_from_levels(agg, levels, zone_bins, hist_params)
