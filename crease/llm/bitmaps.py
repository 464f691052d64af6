"""Fixed-size bitmaps as SQL values.

A bitmap is an array of binary rows, built by aggregation and read through a scalar
subquery, so testing a bit is an ordinary expression: no join and no Python.  Its size
is fixed by its number of bits, whatever the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits that one call of bitmap_construct_agg covers.
ROW_BITS = 32768


def bitmap(positions: DataFrame, column: str, bits: int, stored: bool = False) -> Column:
    """A bitmap of ``bits`` bits with those at the (non-negative) ``positions`` set.

    ``stored`` writes it to the checkpoint folder, for expressions that use it often.
    """
    found = positions.select(F.floor(F.col(column) / ROW_BITS).alias("row"), (F.col(column) % ROW_BITS).alias("bit"))
    # Every row exists, if only with no bit set.
    empty = positions.sparkSession.range(0, -(-bits // ROW_BITS), 1, 1).select(
        F.col("id").alias("row"), F.lit(None).cast("long").alias("bit"))
    rows = found.union(empty).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    whole = rows.agg(F.sort_array(F.collect_list(F.struct("row", "bits"))).getField("bits").alias("bits"))
    return (whole.checkpoint() if stored else whole).scalar()


def has_bit(rows: Column, position: Column) -> Column:
    """Whether the bit at ``position`` is set."""
    row = F.get(rows, F.floor(position / ROW_BITS).cast("int"))
    byte = F.substring(row, F.floor(position % ROW_BITS / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
