"""Pick one row per key by an ordering, as an aggregate rather than a window.

``row_number() over (partition by key order by ...) = 1`` sends every row of a key to
one task; a key holding a third of the table would then be sorted by a single core.
Taking the minimum of a struct whose leading fields encode the ordering is an
ordinary aggregate, so Spark combines map-side and each task ships at most one row
per key into the shuffle, however skewed the keys are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



@dataclass(frozen=True)
class Order:
    """One sort key: ascending or descending, NULLs first or last."""
    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def _sort_value(df: DataFrame, order: Order) -> Column:
    c = F.col(order.column)
    if not order.descending:
        return c
    dtype = df.schema[order.column].dataType
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return -c.cast("long")
    if isinstance(dtype, (T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return -c
    if isinstance(dtype, T.TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.BooleanType):
        return ~c
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported")


def first_by(df: DataFrame, keys: list[str], order: list[Order],
             columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first row under ``order``, with ``columns`` copied.

    Rows that tie on every order key are interchangeable; pass enough keys to make
    the choice deterministic when it matters.
    """
    columns = columns if columns is not None else [c for c in df.columns if c not in keys]
    sort_fields = []
    for i, o in enumerate(order):
        null_flag = F.col(o.column).isNull()
        sort_fields.append((null_flag if o.nulls_last else ~null_flag).alias(f"n{i}"))
        sort_fields.append(_sort_value(df, o).alias(f"v{i}"))
    payload = F.struct(*[F.col(c).alias(c) for c in columns]).alias("row")
    best = F.min(F.struct(*sort_fields, payload)).alias("best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col("best.row")[c].alias(c) for c in columns]))
