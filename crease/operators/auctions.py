"""Auction sales: latest sale per player, the prediction-year sale, group maxima and role counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalars import fold_case
from crease.operators.ranking import asc, desc, first_by

PREDICTION_YEAR = 2022
SALE_COLUMNS = ["player", "role", "amount", "team", "year", "player_origin"]
# Ties between sales of one player: greater amount, then team, role and origin
# ascending in byte order with NULLs last.
SALE_TIE_BREAK = [desc("amount"), asc("team"), asc("role"), asc("player_origin")]


def latest_sales(sales: DataFrame, key: str = "player",
                 exclude_year: int | None = PREDICTION_YEAR) -> DataFrame:
    """Each key's most recent sale, leaving out NULL years and ``exclude_year``.

    Exact repeats are one sale: ties are broken on every column, so duplicates
    never change the answer.
    """
    rows = sales.where(F.col("year").isNotNull())
    if exclude_year is not None:
        rows = rows.where(F.col("year") != F.lit(exclude_year))
    cols = [c for c in SALE_COLUMNS if c != key]
    picked = first_by(rows, [key], [desc("year"), *SALE_TIE_BREAK], cols)
    return picked.select(*SALE_COLUMNS) if key == "player" else picked


def latest_sales_by_folded_name(sales: DataFrame, before_year: int | None = None,
                                exclude_year: int | None = PREDICTION_YEAR) -> DataFrame:
    """Latest sale per lower-cased name, as ``name`` plus the sale's columns."""
    rows = sales.withColumn("name", fold_case("player"))
    if before_year is not None:
        rows = rows.where(F.col("year") < F.lit(before_year))
    return latest_sales(rows, key="name", exclude_year=exclude_year)


def sales_by_year(sales: DataFrame) -> DataFrame:
    """One sale per year and lower-cased ``name`` (greater amount first); sales without a year are left out."""
    rows = sales.where(F.col("year").isNotNull()).withColumn("name", fold_case("player"))
    return first_by(rows, ["year", "name"], SALE_TIE_BREAK, ["player", "role", "amount", "team", "player_origin"])


def sales_in_year(sales: DataFrame, year: int = PREDICTION_YEAR) -> DataFrame:
    """One sale per lower-cased name within ``year`` (greater amount first)."""
    rows = (sales.where(F.col("year") == F.lit(year))
            .withColumn("name", fold_case("player")))
    return first_by(rows, ["name"], SALE_TIE_BREAK,
                    ["player", "role", "amount", "team", "year", "player_origin"])


def group_max(sales: DataFrame, keys: tuple[str, ...] = ("player", "role", "player_origin"),
              ) -> DataFrame:
    """Per key group, each other column's maximum taken on its own (NULL keys dropped)."""
    keys = list(keys)
    rows = sales.dropna(subset=keys)
    others = [c for c in sales.columns if c not in keys]
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others])


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-NULL value, ranked most frequent first (ties by value)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # The counted table has one row per distinct value; ranking it is a small sort.
    w = Window.orderBy(F.col("n").desc(), F.col(column).asc())
    return counts.select(column, "n", F.row_number().over(w).alias("rank"))
