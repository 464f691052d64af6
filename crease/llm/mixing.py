"""Mix sources to target weights with a proportionate fair (Pfair) schedule.

Each source's documents form a sequence of blocks.  Time is cut into slots of one
block.  With weight ``w`` a source's block ``k`` is released at slot ``floor(k / w)``
and due by ``ceil((k + 1) / w)``; every slot goes to the released block that is due
first.  All deadlines are met, so at any moment each source has had less than one
block more or less than its weight times the slots so far.

Releases and deadlines are worked out from the exact weights in whole numbers.  The driver
schedules one block after the other, and the documents then look up their block's slot.
"""

from __future__ import annotations

from array import array
from fractions import Fraction
from heapq import heapify, heappop, heappush, heapreplace
from math import lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.common import text_column
from crease.sources.tables import read_table

# Characters of text in a block.
BLOCK_SIZE = 20_000
# Rows numbered together in one task, on average.
ROWS_PER_BUCKET = 100_000
# Blocks of a source whose slots are sent in one row.
BLOCKS_PER_ROW = 1000


def schedule(weights: list, blocks: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Earliest deadline first over the first ``blocks[i]`` blocks of each source ``i``.

    Returns the source, slot, release and deadline of every block, in the order of slots.
    A slot in which no block is released stays empty.
    """
    if any(w <= 0 for w in weights):
        raise ValueError("weights must be positive")
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    parts = [int(w * scale) for w in exact]
    whole = sum(parts)
    waiting = [(0, -(-whole // parts[i]), i, 0) for i, n in enumerate(blocks) if n]
    heapify(waiting)
    ready: list[tuple] = []
    out = [array("q") for _ in range(4)]
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, deadline, i, k = waiting[0]
            heappush(ready, (deadline, i, k, release))
            if k + 1 < blocks[i]:
                heapreplace(waiting, ((k + 1) * whole // parts[i], -(-(k + 2) * whole // parts[i]), i, k + 1))
            else:
                heappop(waiting)
        deadline, i, _, release = heappop(ready)
        for column, value in zip(out, (i, slot, release, deadline)):
            column.append(value)
        slot += 1
    return tuple(np.frombuffer(column, dtype=np.int64) if column else np.zeros(0, np.int64) for column in out)


def source_weights(docs: DataFrame, source_col: str = "source", power: float = 0.5) -> dict:
    """Target weights: each source's number of rows to ``power``, which lifts small sources."""
    return {r[0]: r[1] ** power for r in docs.groupBy(source_col).count().collect()}


def _slot_table(spark: SparkSession, weights: list, blocks: list[int]) -> DataFrame:
    """``number, part, slots, releases, deadlines``: up to ``BLOCKS_PER_ROW`` blocks of a source a row."""
    owner, *times = schedule(weights, blocks)
    order = np.argsort(owner, kind="stable")
    sizes = np.array(blocks, dtype=np.int64)
    rows = -(-sizes // BLOCKS_PER_ROW)
    number = np.repeat(np.arange(len(sizes)), rows)
    part = np.arange(len(number)) - np.repeat(np.cumsum(rows) - rows, rows)
    ends = np.minimum((part + 1) * BLOCKS_PER_ROW, sizes[number]) + (np.cumsum(sizes) - sizes)[number]
    offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(t[order])) for t in times]
    return spark.createDataFrame(pa.table(
        [pa.array(number, pa.int64()), pa.array(part, pa.int64()), *lists],
        names=["number", "part", "slots", "releases", "deadlines"]))


def mix_sources(docs: DataFrame, weights: dict, id_col: str = "doc_id", source_col: str = "source",
                size_col: str | None = None, block_size: int = BLOCK_SIZE,
                carry: list[str] | None = None) -> DataFrame:
    """The slot of every document in a mix of sources by ``weights``.

    A source's documents are lined up in a random but repeatable order (by a hash of
    the id) and cut into blocks of ``block_size`` units of ``size_col`` (NULL or less
    than one counts as one; without the column every document is one unit).  A document
    belongs to the block it starts in.  All documents get a slot: when a source runs out, its later
    slots stay empty and the others keep their proportions.  NULL is a source of its
    own; a source without a weight is an error.  ``carry`` names columns to return.

    Returns ``<carry or id and source>, block, release, deadline, slot``; read the mix in
    the order of ``slot``.
    """
    spark = docs.sparkSession
    front = carry if carry is not None else [id_col, source_col]
    size = F.lit(1) if size_col is None else F.greatest(F.coalesce(docs[size_col], F.lit(1)), F.lit(1))
    rows = docs.select(F.struct(*(docs[c] for c in front)).alias("row"), docs[source_col].alias("source"),
                       size.cast("long").alias("size"), F.xxhash64(docs[id_col]).alias("order"),
                       docs[id_col].alias("id"))
    # A source is lined up bucket by bucket, so none is ever sorted in one task.
    n = docs.count()
    buckets = max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_BUCKET))
    spread = F.when(F.col("id").isNull(), F.floor(F.rand(7) * buckets)).otherwise(
        F.pmod(F.shiftright("order", 20), F.lit(buckets)))
    rows = rows.withColumn("bucket", spread.cast("long"))
    if n and docs.where(docs[id_col].isNull()).limit(1).count():
        rows = rows.checkpoint()  # the random spread of rows without id must not be drawn twice
    totals = rows.groupBy("source", "bucket").agg(F.sum("size").alias("total"))
    lengths = {r[0]: r[1] for r in totals.groupBy("source").agg(F.sum("total")).collect()}
    before = totals.select("source", "bucket", (F.sum("total").over(
        Window.partitionBy("source").orderBy("bucket")) - F.col("total")).alias("before"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    lined = rows.withColumn("upto", F.sum("size").over(inside)).alias("r").join(
        before.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.bucket") == F.col("b.bucket")))
    blocks = lined.select("row", F.col("r.source").alias("source"),
                          F.floor((F.col("upto") - F.col("size") + F.col("before")) / block_size).alias("block"))

    missing = [source for source in lengths if source not in weights]
    if missing:
        raise ValueError(f"no weight for source {missing[0]}")
    names = sorted(weights, key=lambda s: (s is None, str(s)))
    numbers = spark.createDataFrame(list(zip(names, range(len(names)))),
                                    f"p_source {docs.schema[source_col].dataType.simpleString()}, p_number long")
    table = _slot_table(spark, [weights[s] for s in names], [-(-lengths.get(s, 0) // block_size) for s in names])
    placed = blocks.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("p_source")))
    timed = placed.join(F.broadcast(table), (F.col("p_number") == F.col("number")) &
                        (F.expr(f"block div {BLOCKS_PER_ROW}") == F.col("part")))
    at = (F.col("block") % BLOCKS_PER_ROW).cast("int")
    return timed.select("row.*", "block", F.get("releases", at).alias("release"),
                        F.get("deadlines", at).alias("deadline"), F.get("slots", at).alias("slot"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the whole ``documents`` table by characters, weights from the sources' sizes."""
    docs = read_table(spark, root, "documents")
    sized = docs.select("doc_id", "source", F.length(text_column(docs, "text")).alias("chars"))
    return mix_sources(sized, source_weights(docs), size_col="chars", carry=["doc_id", "source", "chars"])
