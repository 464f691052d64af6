"""Named Parquet tables and the typed schemas of the raw season, auction and trip files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATTING_SEASON_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("player", T.StringType()),
    T.StructField("matches", T.IntegerType()),
    T.StructField("innings", T.IntegerType()),
    T.StructField("number_of_not_outs", T.IntegerType()),
    T.StructField("runs", T.IntegerType()),
    T.StructField("highest_score", T.StringType()),
    T.StructField("average", T.DecimalType(18, 9)),
    T.StructField("balls_faced", T.IntegerType()),
    T.StructField("strike_rate", T.DecimalType(18, 9)),
    T.StructField("number_of_hundreds", T.IntegerType()),
    T.StructField("number_of_fifties", T.IntegerType()),
    T.StructField("number_of_fours", T.IntegerType()),
    T.StructField("number_sixes", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])

BOWLING_SEASON_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("player", T.StringType()),
    T.StructField("matches", T.IntegerType()),
    T.StructField("innings", T.IntegerType()),
    T.StructField("number_of_overs", T.DecimalType(18, 1)),
    T.StructField("runs", T.IntegerType()),
    T.StructField("wickets", T.IntegerType()),
    T.StructField("best_bowling_figures", T.StringType()),
    T.StructField("average", T.DecimalType(18, 9)),
    T.StructField("economy", T.DecimalType(18, 9)),
    T.StructField("strike_rate", T.DecimalType(18, 9)),
    T.StructField("number_of_four_fers", T.IntegerType()),
    T.StructField("number_of_five_fers", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])

AUCTION_SCHEMA = T.StructType([
    T.StructField("player", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("player_origin", T.StringType()),
])

TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])

# The source tables the jobs read, one Parquet file or folder each.
SOURCE_TABLES = (
    "batting_seasons", "bowling_seasons", "auction_sales", "auction_results",
    "name_aliases", "role_overrides", "trips", "stat_pages", "tracking_runs",
    "run_metrics", "model_versions", "specimens",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def watched_path(root: str, name: str) -> str:
    """The table's path as a pattern: a stream can then watch a table stored as one file too."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, path: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and read it back, so later steps don't compute it again.

    A task that writes or reads holds a whole row group.  Parquet first looks at a group's size
    after 100 rows, so rows of several megabytes need the limit ``group_rows``.
    """
    writer = df.write.mode("errorifexists")
    (writer if group_rows is None else writer.option("parquet.block.row.count.limit", group_rows)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
