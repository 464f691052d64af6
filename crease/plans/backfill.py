"""Derived bowling columns for newly appended seasons only.

The stored history is a Parquet table partitioned by season below a folder the caller owns.
A record lists the seasons whose derived columns are settled.  The job reads only seasons
that are not on it, writes their rows with the missing values filled in, and puts them on
the record last; a run that was stopped before that is simply done again.  Nothing stored is
ever changed: readers take a season's rows from where the record says.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.scalars import overs_to_balls
from crease.operators.careers import best_match_wickets
from crease.plans.refresh import append_season, path_exists

DERIVED = ["number_of_balls_bowled", "max_number_of_wickets_per_match"]
RECORD_SCHEMA = "season int, rows string"


def _record(spark: SparkSession, folder: str) -> dict[int, str | None]:
    """Settled seasons and where their filled rows are (None: in the history as they came)."""
    path = f"{folder}/settled"
    if not path_exists(spark, path):
        return {}
    # One row per season.
    return {r["season"]: r["rows"] for r in spark.read.schema(RECORD_SCHEMA).parquet(path).collect()}


def settle(spark: SparkSession, folder: str, seasons: dict[int, str | None]) -> None:
    """Put seasons on the record; without rows of their own they keep the values they came with."""
    spark.createDataFrame(list(seasons.items()), RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/settled")


def add_season(spark: SparkSession, folder: str, rows: DataFrame, season: int) -> None:
    """Append the rows of ``season`` that the history lacks; derived columns that ``rows`` lack are NULL."""
    for c in DERIVED:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast("int"))
    append_season(spark, f"{folder}/history", rows, season)


def fill_new_seasons(spark: SparkSession, folder: str, exempt: Iterable[str] = ()) -> list[int]:
    """Fill the derived columns of all seasons that are not settled; returns these seasons.

    Values that a row already has stay; what cannot be computed stays NULL.
    """
    history = spark.read.parquet(f"{folder}/history")
    done = _record(spark, folder)
    # Distinct values of the partition column, read from folder names.
    new = sorted(r["season"] for r in history.select("season").distinct().collect() if r["season"] not in done)
    for season in new:
        rows = history.where(F.col("season") == season)
        values = dict(zip(DERIVED, (overs_to_balls("number_of_overs"), best_match_wickets(
            F.col("best_bowling_figures"), F.col("season"), F.col("player"), exempt))))
        gained = F.lit(False)
        for c, value in values.items():
            gained |= F.col(c).isNull() & value.isNotNull()
        path = f"{folder}/filled/{season}-{uuid.uuid4().hex}"
        rows.withColumns({"filled": gained, **{c: F.coalesce(c, v) for c, v in values.items()}}).write.parquet(path)
        settle(spark, folder, {season: path})
    return new


def season_history(spark: SparkSession, folder: str) -> DataFrame:
    """All seasons' rows with their derived columns; ``filled`` tells which rows got a value here."""
    done = {season: path for season, path in _record(spark, folder).items() if path}
    rows = spark.read.parquet(f"{folder}/history").where(~F.col("season").isin(list(done))).withColumn("filled", F.lit(False))
    return rows.unionByName(spark.read.schema(rows.schema).parquet(*done.values())) if done else rows
