"""Positions in an ordered sequence and k-th occurrence searches.

A global ``row_number()`` with no partition runs in one task.  Instead the rows are
range-partitioned on the sort keys and sorted within partitions; each row's
position is its index inside its partition plus the number of rows in earlier
partitions.  The numbered rows are checkpointed to the shared checkpoint folder so
a lost executor cannot renumber them, and the per-partition counts (one row per
partition, a bound fixed by the plan) are broadcast back.

Occurrence searches keep at most ``k`` rows per group with
``row_number() <= k``, which Spark evaluates as a group limit before the shuffle,
so a zone holding a third of all trips still ships only ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order: list[str], position: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """``df`` with ``position`` = 1, 2, ... in ``order`` (ties in any order)."""
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    pid = F.spark_partition_id().cast("long")
    numbered = (ranged.sortWithinPartitions(*order)
                .withColumn("_pid", pid)
                .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
                .checkpoint(eager=True))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(position, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def _limit_groups(df: DataFrame, k: int) -> None:
    """Let Spark cut groups to ``k`` rows before the shuffle; it does so up to a set number only."""
    conf, name = df.sparkSession.conf, "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(conf.get(name)) < k:
        conf.set(name, k)


def first_k_positions(df: DataFrame, key: str, position: str, k: int) -> DataFrame:
    """Per ``key``: ``n`` occurrences and the ascending positions of the first ``k``,
    for keys occurring at least ``k`` times."""
    _limit_groups(df, k)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    rn = F.row_number().over(Window.partitionBy(key).orderBy(position))
    firsts = (df.select(key, position).withColumn("_rn", rn).where(F.col("_rn") <= k)
              .groupBy(key).agg(F.sort_array(F.collect_list(position)).alias("positions")))
    return counts.join(firsts, key).select(key, "n", "positions")


def kth_occurrences(df: DataFrame, by: list[str], value: str, position: str, k: int) -> DataFrame:
    """Every ``value`` within each ``by`` group at the position of its k-th occurrence."""
    _limit_groups(df, k)
    rn = F.row_number().over(Window.partitionBy(*by, value).orderBy(position))
    return (df.select(*by, value, position).withColumn("_rn", rn)
            .where(F.col("_rn") <= k).where(F.col("_rn") == k).drop("_rn"))


def first_to_reach_k(df: DataFrame, by: list[str], value: str, position: str, k: int,
                     missing: int = -1) -> DataFrame:
    """Per group, the value whose k-th occurrence comes first, or ``missing``."""
    hits = kth_occurrences(df, by, value, position, k)
    best = (hits.groupBy(*by).agg(F.min(F.struct(position, value)).alias("_b"))
            .select(*by, F.col(f"_b.{value}").alias(value), F.col(f"_b.{position}").alias(position)))
    groups = df.select(*by).distinct()
    return (groups.join(best, by, "left")
            .select(*by, F.coalesce(F.col(value), F.lit(missing).cast(df.schema[value].dataType)).alias(value),
                    position))
