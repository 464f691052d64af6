"""Idempotent upserts from ``foreachBatch`` without a transactional table format.

Each micro-batch writes its rows to a new folder ``<table>/batch_id=<n>/attempt=<id>``;
nothing is ever replaced.  A batch replayed after a failure (same id, same rows)
adds a second attempt with the same values.  Readers keep, per key, the row from
the greatest batch id, so repeated attempts change nothing.  ``compact`` folds the
log into one snapshot when it grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.ranking import desc, first_by


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    import uuid

    rows.write.mode("errorifexists").parquet(f"{table}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_latest(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    log = spark.read.parquet(table)
    others = [c for c in log.columns if c not in keys and c not in ("batch_id", "attempt")]
    return first_by(log, keys, [desc("batch_id")], others)


def compact(spark: SparkSession, table: str, keys: list[str], into: str) -> None:
    read_latest(spark, table, keys).write.mode("errorifexists").parquet(into)
