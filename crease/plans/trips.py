"""Trip jobs over the ``trips`` table, with DuckDB statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import sequences as seq
from crease.operators import trips as ops
from crease.session import fresh_path
from crease.sources.files import scan_by_extension
from crease.sources.tables import SOURCE_TABLES, TRIP_SCHEMA, read_table, stored


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return ops.standard_trip_columns(read_table(spark, root, "trips"))


def trip_ingest(spark: SparkSession, root: str, source: str | None = None,
                output: str | None = None) -> DataFrame:
    """Clean trips: durations, the one-to-sixty-minute filter and the route key.

    ``source`` may name a CSV or Parquet file instead of the table.  The cleaned rows are
    stored by pickup month in ``output`` (a new folder by default).
    """
    raw = scan_by_extension(spark, source, TRIP_SCHEMA) if source else _trips(spark, root)
    return store_clean_trips(ops.clean_trips(raw), output or fresh_path(spark, "clean_trips"))


def store_clean_trips(cleaned: DataFrame, output: str) -> DataFrame:
    (cleaned.withColumn("pickup_month", F.date_format(ops.PICKUP, "yyyy-MM"))
     .write.mode("errorifexists").partitionBy("pickup_month").parquet(output))
    return cleaned.sparkSession.read.schema(cleaned.schema).parquet(output).select(cleaned.columns)


def monthly_split(spark, root):
    return ops.monthly_split(_trips(spark, root))


def route_baseline_rmse(spark, root):
    return ops.route_baseline_rmse(_trips(spark, root))


def trip_retention_share(spark, root):
    return ops.retention_share(_trips(spark, root))


def raw_duration_stddev(spark, root):
    return ops.duration_spread(_trips(spark, root))


def duration_histogram(spark, root, lo: float = 0.0, hi: float = 60.0, bins: int = 60):
    return ops.duration_histogram(_trips(spark, root), lo, hi, bins)


def route_duration_profile(spark, root):
    return ops.route_profile(_trips(spark, root))


def top_routes(spark, root, k: int = 20):
    return ops.top_routes(_trips(spark, root), k)


def approx_duration_quantiles(spark, root):
    return ops.duration_quantiles(_trips(spark, root))


def trip_quarantine(spark: SparkSession, root: str, quarantine: str | None = None,
                    cleaned: str | None = None) -> DataFrame:
    """Trips that cannot be real, with the first failing reason.

    Failing rows go to the table ``quarantine``, passing rows to the cleaned trip table
    ``cleaned`` (new folders by default).
    """
    trips = _trips(spark, root)
    passing = trips.where(ops.quarantine_reason().isNull())
    store_clean_trips(ops.clean_trips(passing), cleaned or fresh_path(spark, "clean_trips"))
    return stored(ops.quarantined_trips(trips), quarantine or fresh_path(spark, "trip_quarantine"))


def trip_speed_outliers(spark, root, max_mph: float = 100.0):
    """Kept trips with an impossible implied speed: the distances that flatten a
    duration-on-distance fit."""
    return ops.speed_outliers(_trips(spark, root), max_mph)


def location_feature_matrix(spark, root):
    return ops.location_features(_trips(spark, root))


def first_trips(spark, root, n: int = 100_000):
    return ops.first_trips(_trips(spark, root), n)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every source table plus the trip training and validation months."""
    parts = [read_table(spark, root, name).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("name"), "rows") for name in SOURCE_TABLES]
    months = _trips(spark, root).select(ops.split_label().alias("split")).agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("trips_train"),
        F.count(F.when(F.col("split") == "valid", 1)).alias("trips_valid"))
    parts.append(months.select(F.lit("trips_train").alias("name"), F.col("trips_train").alias("rows")))
    parts.append(months.select(F.lit("trips_valid").alias("name"), F.col("trips_valid").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _positioned(trips: DataFrame) -> DataFrame:
    return seq.with_positions(trips.select(*ops.SEQUENCE_ORDER), ops.SEQUENCE_ORDER)


def pickup_occurrence_index(spark, root, k: int = 3):
    """Per pickup zone: occurrences and positions of the first ``k`` in pickup order."""
    return seq.first_k_positions(_positioned(_trips(spark, root)), "PULocationID", "position", k)


def _within_day(trips: DataFrame, search, k: int) -> DataFrame:
    """``search`` per pickup date, on global positions; only the few rows it finds are
    then renumbered from the first position of their day."""
    rows = _positioned(trips).select(F.to_date(ops.PICKUP).alias("pickup_date"),
                                     F.col("PULocationID").alias("zone"), "position")
    found = search(rows, ["pickup_date"], "zone", "position", k)
    days = rows.groupBy("pickup_date").agg(F.min("position").alias("first"))
    return found.join(days, "pickup_date").select(
        "pickup_date", "zone", (F.col("position") - F.col("first") + 1).alias("position"))


def kth_pickup_occurrences(spark, root, k: int = 3):
    return _within_day(_trips(spark, root), seq.kth_occurrences, k)


def first_zone_to_reach_k(spark, root, k: int = 3):
    return _within_day(_trips(spark, root), seq.first_to_reach_k, k)


# ---- DuckDB statements -------------------------------------------------------------

_DUR = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0"
_KEPT = f"({_DUR}) BETWEEN 1 AND 60"
_SPLIT = ("CASE WHEN tpep_pickup_datetime >= TIMESTAMP '2021-01-01' AND tpep_pickup_datetime < TIMESTAMP '2021-02-01' THEN 'train' "
          "WHEN tpep_pickup_datetime >= TIMESTAMP '2021-02-01' AND tpep_pickup_datetime < TIMESTAMP '2021-03-01' THEN 'valid' END")
_ROUTE = "CAST(PULocationID AS VARCHAR) || '_' || CAST(DOLocationID AS VARCHAR)"

TRIP_INGEST_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, {_ROUTE} AS PU_DO, trip_distance, {_DUR} AS duration
FROM trips WHERE {_KEPT}
"""

MONTHLY_SPLIT_SQL = f"""
SELECT {_SPLIT} AS split, count(*) AS n, avg({_DUR}) AS mean_duration
FROM trips WHERE {_KEPT} AND ({_SPLIT}) IS NOT NULL GROUP BY 1
"""

ROUTE_BASELINE_RMSE_SQL = f"""
WITH k AS (SELECT PULocationID, DOLocationID, {_SPLIT} AS split, {_DUR} AS d FROM trips WHERE {_KEPT}),
r AS (SELECT PULocationID, DOLocationID, avg(d) AS m FROM k WHERE split = 'train' GROUP BY 1, 2),
o AS (SELECT avg(d) AS m FROM k WHERE split = 'train')
SELECT count(*) AS n_valid, sqrt(avg(power(k.d - coalesce(r.m, o.m), 2))) AS rmse
FROM k LEFT JOIN r USING (PULocationID, DOLocationID) CROSS JOIN o WHERE k.split = 'valid'
"""

TRIP_RETENTION_SHARE_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE {_KEPT}) AS kept,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_KEPT}) / count(*) END AS share
FROM trips
"""

RAW_DURATION_STDDEV_SQL = f"""
SELECT count(*) AS n, avg({_DUR}) AS mean, CASE WHEN count(*) >= 2 THEN stddev_samp({_DUR}) END AS stddev
FROM trips
"""

DURATION_HISTOGRAM_SQL = f"""
WITH b AS (SELECT CASE WHEN {_DUR} < 0 THEN 0 WHEN {_DUR} >= 60 THEN 61
                       ELSE CAST(floor(({_DUR} - 0.0) / 60.0 * 60) AS INTEGER) + 1 END AS bucket FROM trips)
SELECT bucket, CASE WHEN bucket BETWEEN 1 AND 60 THEN 0.0 + (bucket - 1) * 1.0 END AS lower,
       CASE WHEN bucket BETWEEN 1 AND 60 THEN 0.0 + bucket * 1.0 END AS upper, count(*) AS n
FROM b GROUP BY bucket
"""

ROUTE_DURATION_PROFILE_SQL = f"""
SELECT {_ROUTE} AS PU_DO, count(*) AS n, avg({_DUR}) AS mean_duration,
       stddev_samp({_DUR}) AS sd_duration, avg(trip_distance) AS mean_distance
FROM trips WHERE {_KEPT} GROUP BY 1
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, PU_DO, n FROM (
  SELECT PU_DO, n, row_number() OVER (ORDER BY n DESC, PU_DO) AS rank
  FROM (SELECT {_ROUTE} AS PU_DO, count(*) AS n FROM trips GROUP BY 1)) WHERE rank <= 20
"""

TRIP_QUARANTINE_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
  CASE WHEN tpep_pickup_datetime < TIMESTAMP '2021-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2021-03-01' THEN 'span'
       WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'order' END AS reason
FROM trips
WHERE tpep_pickup_datetime < TIMESTAMP '2021-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2021-03-01'
   OR tpep_dropoff_datetime < tpep_pickup_datetime
"""

LOCATION_FEATURE_MATRIX_SQL = f"""
SELECT [CAST(PULocationID AS DOUBLE), CAST(DOLocationID AS DOUBLE), trip_distance] AS features, {_DUR} AS duration
FROM trips WHERE {_KEPT} AND tpep_pickup_datetime >= TIMESTAMP '2021-01-01'
  AND tpep_pickup_datetime < TIMESTAMP '2021-02-01'
"""

_ORDER = ("tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, "
          "trip_distance, total_amount NULLS FIRST")

FIRST_TRIPS_SQL = f"""
SELECT row_number() OVER (ORDER BY {_ORDER}) AS position, tpep_pickup_datetime, tpep_dropoff_datetime,
       PULocationID, DOLocationID, trip_distance, total_amount
FROM trips ORDER BY {_ORDER} LIMIT 100000
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    [f"SELECT '{t}' AS name, count(*) AS rows FROM {t}" for t in SOURCE_TABLES]
    + [f"SELECT 'trips_train', count(*) FROM trips WHERE ({_SPLIT}) = 'train'",
       f"SELECT 'trips_valid', count(*) FROM trips WHERE ({_SPLIT}) = 'valid'"])

_POS = f"SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS position FROM trips"

PICKUP_OCCURRENCE_INDEX_SQL = f"""
WITH p AS ({_POS}), r AS (SELECT PULocationID, position,
  row_number() OVER (PARTITION BY PULocationID ORDER BY position) AS rn,
  count(*) OVER (PARTITION BY PULocationID) AS n FROM p)
SELECT PULocationID, any_value(n) AS n, list_sort(list(position)) AS positions
FROM r WHERE rn <= 3 AND n >= 3 GROUP BY PULocationID
"""

_DAY_POS = (f"SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID AS zone, "
            f"row_number() OVER (PARTITION BY CAST(tpep_pickup_datetime AS DATE) ORDER BY {_ORDER}) AS position FROM trips")

KTH_PICKUP_OCCURRENCES_SQL = f"""
SELECT pickup_date, zone, position FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_date, zone ORDER BY position) AS rn FROM ({_DAY_POS}))
WHERE rn = 3
"""

FIRST_ZONE_TO_REACH_K_SQL = f"""
WITH d AS (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM trips),
h AS ({KTH_PICKUP_OCCURRENCES_SQL}),
b AS (SELECT pickup_date, arg_min(zone, position) AS zone, min(position) AS position FROM h GROUP BY 1)
SELECT d.pickup_date, coalesce(b.zone, -1) AS zone, b.position FROM d LEFT JOIN b USING (pickup_date)
"""

HOURLY_PICKUP_COUNTS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, PULocationID, count(*) AS n
FROM trips GROUP BY 1, 2
"""

TRIP_SPEED_OUTLIERS_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, trip_distance,
       {_DUR} AS duration, trip_distance / (({_DUR}) / 60.0) AS mph
FROM trips WHERE {_KEPT} AND trip_distance / (({_DUR}) / 60.0) > 100.0
"""
