"""Taxi-trip cleaning and profiling.

Every measure here is an aggregate that Spark combines map-side, so the hot pickup
zone (a tenth of all trips, or more) never lands whole in one task.  Where a
per-trip value must meet a per-route value, both sides are first reduced to one row
per route and combined algebraically instead of joining the raw trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalars import duration_minutes, equal_width_bucket, route_key
from crease.operators.sequences import with_positions

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
MIN_MINUTES, MAX_MINUTES = 1.0, 60.0
TRAIN_MONTH = (dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1))
VALID_MONTH = (dt.datetime(2021, 2, 1), dt.datetime(2021, 3, 1))
# Order of the pickup sequence; rows equal on all six are interchangeable.
SEQUENCE_ORDER = [PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance", "total_amount"]


def standard_trip_columns(trips: DataFrame) -> DataFrame:
    """Rename another fleet's timestamp columns (``lpep_pickup_datetime``, ...) to the
    names the trip jobs use, so every job reads either kind of file."""
    renames = {}
    for c in trips.columns:
        for suffix in ("_pickup_datetime", "_dropoff_datetime"):
            if c.endswith(suffix) and c != f"tpep{suffix}":
                renames[c] = f"tpep{suffix}"
    return trips.withColumnsRenamed(renames) if renames else trips


def duration() -> Column:
    return duration_minutes(PICKUP, DROPOFF)


def is_kept(d: Column | None = None) -> Column:
    d = duration() if d is None else d
    return d.between(F.lit(MIN_MINUTES), F.lit(MAX_MINUTES))


def in_month(month: tuple[dt.datetime, dt.datetime], column: str = PICKUP) -> Column:
    lo, hi = month
    return (F.col(column) >= F.lit(lo).cast("timestamp_ntz")) & (F.col(column) < F.lit(hi).cast("timestamp_ntz"))


def kept_trips(trips: DataFrame, *columns: str) -> DataFrame:
    """Trips lasting one to sixty minutes (both ends inclusive), with ``duration``."""
    cols = columns or tuple(trips.columns)
    return trips.select(*cols, duration().alias("duration")).where(is_kept(F.col("duration")))


def clean_trips(trips: DataFrame) -> DataFrame:
    """Kept trips with zone ids as text and the route key ``PU_DO``."""
    return kept_trips(trips, PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance").select(
        PICKUP, DROPOFF,
        F.col("PULocationID").cast("string").alias("PULocationID"),
        F.col("DOLocationID").cast("string").alias("DOLocationID"),
        route_key("PULocationID", "DOLocationID").alias("PU_DO"),
        "trip_distance", "duration")


def split_label(column: str = PICKUP) -> Column:
    return (F.when(in_month(TRAIN_MONTH, column), F.lit("train"))
            .when(in_month(VALID_MONTH, column), F.lit("valid")))


def monthly_split(trips: DataFrame) -> DataFrame:
    rows = kept_trips(trips, PICKUP).withColumn("split", split_label()).where(F.col("split").isNotNull())
    return rows.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                     F.avg("duration").alias("mean_duration"))


def route_baseline_rmse(trips: DataFrame) -> DataFrame:
    """RMSE on February of predicting each trip by its route's mean January duration.

    Per route, the validation error against a constant p is
    ``n * var_pop + n * (mean - p)^2``; both months reduce to one row per route, so
    the raw trips are never joined.
    """
    rows = (kept_trips(trips, PICKUP, "PULocationID", "DOLocationID")
            .withColumn("split", split_label()).where(F.col("split").isNotNull()))
    per_route = rows.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.sum(F.when(F.col("split") == "train", F.col("duration"))).alias("sum_train"),
        F.count(F.when(F.col("split") == "valid", 1)).alias("n_valid"),
        F.avg(F.when(F.col("split") == "valid", F.col("duration"))).alias("mean_valid"),
        F.var_pop(F.when(F.col("split") == "valid", F.col("duration"))).alias("var_valid"))
    overall = F.sum("sum_train").over(Window.partitionBy()) / F.sum("n_train").over(Window.partitionBy())
    # One row per route: the unpartitioned window only spans the route table.
    scored = per_route.select(
        "n_valid", "mean_valid", "var_valid",
        F.when(F.col("n_train") > 0, F.col("sum_train") / F.col("n_train"))
        .otherwise(overall).alias("prediction"))
    sse = F.col("n_valid") * (F.col("var_valid") + F.pow(F.col("mean_valid") - F.col("prediction"), 2))
    return scored.where(F.col("n_valid") > 0).agg(
        F.sum("n_valid").cast("long").alias("n_valid"),
        F.sqrt(F.sum(sse) / F.sum("n_valid")).alias("rmse"))


def retention_share(trips: DataFrame) -> DataFrame:
    d = duration()
    return trips.agg(F.count(F.lit(1)).alias("total"),
                     F.count(F.when(is_kept(d), 1)).alias("kept")).select(
        "total", "kept", F.when(F.col("total") > 0, F.col("kept") / F.col("total")).alias("share"))


def duration_spread(trips: DataFrame) -> DataFrame:
    d = duration()
    return trips.agg(F.count(F.lit(1)).alias("n"), F.avg(d).alias("mean"),
                     F.stddev_samp(d).alias("stddev")).select(
        "n", "mean", F.when(F.col("n") >= 2, F.col("stddev")).alias("stddev"))


def duration_histogram(trips: DataFrame, lo: float = 0.0, hi: float = 60.0, bins: int = 60) -> DataFrame:
    width = (hi - lo) / bins
    counts = trips.groupBy(equal_width_bucket(duration(), lo, hi, bins).alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"))
    edge = F.col("bucket").between(1, bins)
    return counts.select(
        "bucket",
        F.when(edge, F.lit(lo) + (F.col("bucket") - 1) * F.lit(width)).alias("lower"),
        F.when(edge, F.lit(lo) + F.col("bucket") * F.lit(width)).alias("upper"),
        "n")


def route_profile(trips: DataFrame) -> DataFrame:
    rows = kept_trips(trips, "PULocationID", "DOLocationID", "trip_distance")
    return rows.groupBy(route_key("PULocationID", "DOLocationID").alias("PU_DO")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("duration").alias("mean_duration"),
        F.stddev_samp("duration").alias("sd_duration"), F.avg("trip_distance").alias("mean_distance"))


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    counts = trips.groupBy(route_key("PULocationID", "DOLocationID").alias("PU_DO")).agg(
        F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("PU_DO").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("PU_DO").asc())).alias("rank"),
                      "PU_DO", "n")


def duration_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile per pickup zone from mergeable sketches."""
    rows = kept_trips(trips, "PULocationID")
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return rows.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "PULocationID", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def quarantine_reason() -> Column:
    span = ((F.col(PICKUP) < F.lit(TRAIN_MONTH[0]).cast("timestamp_ntz"))
            | (F.col(PICKUP) >= F.lit(VALID_MONTH[1]).cast("timestamp_ntz")))
    return (F.when(span, F.lit("span"))
            .when(F.col(DROPOFF) < F.col(PICKUP), F.lit("order")))


def quarantined_trips(trips: DataFrame) -> DataFrame:
    return trips.select(PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance",
                        quarantine_reason().alias("reason")).where(F.col("reason").isNotNull())


def location_features(trips: DataFrame) -> DataFrame:
    rows = kept_trips(trips, PICKUP, "PULocationID", "DOLocationID", "trip_distance").where(in_month(TRAIN_MONTH))
    return rows.select(F.array(F.col("PULocationID").cast("double"), F.col("DOLocationID").cast("double"),
                               F.col("trip_distance").cast("double")).alias("features"), "duration")


def first_trips(trips: DataFrame, n: int = 100_000) -> DataFrame:
    """The first ``n`` trips in pickup order, numbered from 1.

    Trips are counted per hour to find the hour in which the total reaches ``n``; only
    those up to it are sorted, spread over many tasks.
    """
    cols = SEQUENCE_ORDER
    hour = F.date_trunc("hour", F.col(cols[0]))
    hours = trips.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    before = hours.withColumn("upto", F.sum("trips").over(Window.orderBy("hour")))  # one row per hour
    last = before.where(F.col("upto") >= n).agg(F.min("hour")).first()[0]
    rows = trips if last is None else trips.where(F.col(cols[0]).isNull() | (hour <= F.lit(last)))
    return with_positions(rows.select(*cols), cols).where(F.col("position") <= n).select("position", *cols)


def speed_outliers(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Kept trips whose distance over duration implies more than ``max_mph`` miles per hour."""
    rows = kept_trips(trips, PICKUP, DROPOFF, "PULocationID", "DOLocationID", "trip_distance")
    mph = F.col("trip_distance") / (F.col("duration") / F.lit(60.0))
    return rows.withColumn("mph", mph).where(F.col("mph") > F.lit(max_mph))
