"""Incremental career refresh: append one season's batch to the stored history and
add it to the stored totals of every player.

The history is a Parquet table partitioned by ``season`` below a folder the caller
owns.  A batch appends only the rows its season does not hold yet (a null-safe
anti-join on every column against that season's partition), so running the same
batch twice, or again after a stop part-way through, adds nothing the second time
and never removes stored data.  Totals are stored with the season they reach to; a refresh
starts from the newest that end before its season and reads only the later partitions of
the history, so it does not grow with the seasons stored.  Each refresh writes the career tables as a new
version folder; readers take the newest.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.careers import add_totals, batting_rates, batting_totals, bowling_rates, bowling_totals
from crease.session import fresh_path
from crease.sources.tables import read_table, stored


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _append_missing(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append the distinct ``rows`` that the table at ``path`` lacks."""
    rows = rows.distinct()
    if path_exists(spark, path):
        # A stopped first write may have left a folder without any row.
        stored = spark.read.schema(rows.schema).parquet(path)
        same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(stored[c]) for c in rows.columns])
        # Materialize the new rows before appending to the folder they were compared with.
        rows = rows.join(stored, same, "left_anti").checkpoint(eager=True)
    rows.write.mode("append").partitionBy("season").parquet(path)


def append_season(spark: SparkSession, history_path: str, batch: DataFrame, season: int) -> None:
    """Add the rows of ``batch`` (season ``season``) that the history lacks."""
    _append_missing(spark, history_path, batch.where(F.col("season") == F.lit(season)))


def seed_history(spark: SparkSession, history_path: str, seasons: DataFrame, before: int) -> None:
    """Create the history from all rows with a season before ``before``.

    A finished history is left as it is; one whose first write was stopped is completed.
    """
    if not path_exists(spark, f"{history_path}/_SUCCESS"):
        _append_missing(spark, history_path, seasons.where(F.col("season") < F.lit(before)))


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest ``version=<stamp>`` of a versioned table folder."""
    table = spark.read.parquet(folder)
    newest = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == F.lit(newest)).drop("version")


TOTALS = {"batting": lambda rows: batting_totals(rows, None, ["player"]),
          "bowling": lambda rows: bowling_totals(rows, None, (), ["player"])}
RATES = {"batting": batting_rates, "bowling": bowling_rates}


def totals_through(spark: SparkSession, folder: str, name: str, season: int) -> DataFrame:
    """Totals per player through ``season``: the newest stored ones that end before it, and the seasons since."""
    history, path = spark.read.parquet(f"{folder}/{name}_history"), f"{folder}/{name}_totals"
    newest = None
    if path_exists(spark, f"{path}/_SUCCESS"):
        kept = spark.read.parquet(path)
        # Both are partition columns, so only folder names are read.
        newest = kept.where(F.col("through") < season).agg(F.max(F.struct("through", "version"))).first()[0]
    since = history.where(F.col("season") <= season)
    if newest is None:
        return TOTALS[name](since)
    before = kept.where((F.col("through") == newest["through"]) & (F.col("version") == newest["version"])).drop("through", "version")
    return add_totals(before.unionByName(TOTALS[name](since.where(F.col("season") > newest["through"]))))


def store_totals(spark: SparkSession, folder: str, name: str, season: int, version: str) -> DataFrame:
    """Store the totals through ``season`` for later refreshes; returns them."""
    totals = stored(totals_through(spark, folder, name, season), fresh_path(spark, "career_totals"))
    (totals.withColumns({"through": F.lit(season), "version": F.lit(version)})
     .write.mode("append").partitionBy("through", "version").parquet(f"{folder}/{name}_totals"))
    return totals


def refresh_careers(spark: SparkSession, folder: str, batting: DataFrame, bowling: DataFrame,
                    season: int) -> DataFrame:
    """Append ``season`` to both histories under ``folder`` and write new career versions.

    Returns the refreshed bowling careers (read back from the version just written).
    """
    for name, rows in (("batting", batting), ("bowling", bowling)):
        append_season(spark, f"{folder}/{name}_history", rows, season)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    for name, rates in RATES.items():
        totals = store_totals(spark, folder, name, season, stamp)
        rates(totals).orderBy("player").write.parquet(f"{folder}/{name}_careers/version={stamp}")
    return spark.read.parquet(f"{folder}/bowling_careers/version={stamp}")


def career_incremental_refresh(spark: SparkSession, root: str, season: int = 2022,
                               folder: str | None = None) -> DataFrame:
    """Seed histories with seasons before ``season``, append ``season`` and refresh careers.

    The batch is applied twice to show the refresh is idempotent; the result is the
    bowling careers through ``season``.
    """
    folder = folder or fresh_path(spark, "career_refresh")
    batting = read_table(spark, root, "batting_seasons")
    bowling = read_table(spark, root, "bowling_seasons")
    seed_history(spark, f"{folder}/batting_history", batting, season)
    seed_history(spark, f"{folder}/bowling_history", bowling, season)
    for name in RATES:
        if not path_exists(spark, f"{folder}/{name}_totals/_SUCCESS"):
            store_totals(spark, folder, name, season - 1, "seed")
    refresh_careers(spark, folder, batting, bowling, season)
    return refresh_careers(spark, folder, batting, bowling, season)
