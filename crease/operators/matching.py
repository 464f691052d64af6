"""Career merges and name reconciliation between statistics and sales.

All joins are equi-joins on a name.  Both sides are one row per name after their
aggregates, so a hot player cannot skew them; Spark (with AQE) chooses between a
broadcast and a sort-merge join from the sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.scalars import fold_case
from crease.operators.ranking import asc, first_by

ZERO_FILLED_NUMERIC = (
    "number_of_not_outs", "tot_runs", "highest_score", "tot_balls_faced",
    "number_of_hundreds", "number_of_fifties", "number_of_fours", "number_of_sixes",
    "batting_average", "batting_strike_rate", "number_of_overs", "runs", "wickets",
    "number_of_four_fers", "number_of_five_fers", "max_number_of_wickets_per_match",
    "number_of_balls_bowled", "bowling_average", "bowling_strike_rate",
    "total_matches", "total_innings",
)


def merge_careers(batting: DataFrame, bowling: DataFrame, keys: tuple[str, ...] = ("player",)) -> DataFrame:
    """Full outer merge of batting and bowling careers on the exact spelling (and further ``keys``).

    Colliding names are prefixed (``batting_average``, ``bowling_strike_rate``),
    every numeric NULL becomes 0, overs become a double, and ``total_matches`` /
    ``total_innings`` take the larger of the two sides.  ``in_batting`` and
    ``in_bowling`` say which careers exist.
    """
    bat = batting.select(
        *keys,
        F.col("matches").alias("bat_matches"), F.col("innings").alias("bat_innings"),
        "number_of_not_outs", "tot_runs", "highest_score", "tot_balls_faced",
        "number_of_hundreds", "number_of_fifties", "number_of_fours", "number_of_sixes",
        F.col("average").alias("batting_average"),
        F.col("strike_rate").alias("batting_strike_rate"),
        F.lit(True).alias("in_batting"))
    bowl = bowling.select(
        *keys,
        F.col("matches").alias("bowl_matches"), F.col("innings").alias("bowl_innings"),
        F.col("number_of_overs").cast("double").alias("number_of_overs"),
        "runs", "wickets", "number_of_four_fers", "number_of_five_fers",
        "max_number_of_wickets_per_match", "number_of_balls_bowled",
        F.col("average").alias("bowling_average"),
        F.col("strike_rate").alias("bowling_strike_rate"),
        F.lit(True).alias("in_bowling"))
    merged = bat.join(bowl, list(keys), "full")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast(merged.schema[c].dataType))
    filled = [zero(c).alias(c) for c in ZERO_FILLED_NUMERIC
              if c not in ("total_matches", "total_innings")]
    return merged.select(
        *keys,
        F.coalesce("in_batting", F.lit(False)).alias("in_batting"),
        F.coalesce("in_bowling", F.lit(False)).alias("in_bowling"),
        *filled,
        F.greatest(F.coalesce("bat_matches", F.lit(0)),
                   F.coalesce("bowl_matches", F.lit(0))).cast("long").alias("total_matches"),
        F.greatest(F.coalesce("bat_innings", F.lit(0)),
                   F.coalesce("bowl_innings", F.lit(0))).cast("long").alias("total_innings"),
    )


def attach_by_folded_name(careers: DataFrame, sales_by_name: DataFrame) -> DataFrame:
    """Left-join sales (keyed by lower-cased ``name``) to careers by lower-cased spelling."""
    sale_cols = [F.col(c).alias(f"sale_{c}") for c in sales_by_name.columns if c != "name"]
    right = sales_by_name.select("name", *sale_cols)
    return careers.withColumn("name", fold_case("player")).join(right, "name", "left")


def match_with_aliases(careers: DataFrame, sales_by_name: DataFrame,
                       aliases: DataFrame) -> DataFrame:
    """Match each spelling to a sale by folded name, retrying through the alias table.

    Adds ``matched_name`` (the lower-cased sale name, NULL if none), ``via_alias``
    and the sale's columns prefixed ``sale_``.
    """
    alias_map = (aliases.select(fold_case("alias").alias("name"),
                                fold_case("canonical").alias("alias_name"))
                 .groupBy("name").agg(F.min("alias_name").alias("alias_name")))
    keyed = careers.withColumn("name", fold_case("player")).join(alias_map, "name", "left")
    names = sales_by_name.select(F.col("name").alias("sale_name"))
    direct = F.col("direct.sale_name")
    retried = F.col("alias.sale_name")
    # Two lookups against the same one-row-per-name table: the direct spelling and the
    # alias canonical.  Each is an equi-join, never a join on a disjunction.
    joined = (keyed
              .join(names.alias("direct"), F.col("name") == direct, "left")
              .join(names.alias("alias"), F.col("alias_name") == retried, "left"))
    matched = joined.select(
        *[c for c in careers.columns], "name",
        F.coalesce(direct, retried).alias("matched_name"),
        (direct.isNull() & retried.isNotNull()).alias("via_alias"))
    sale_cols = [F.col(c).alias(f"sale_{c}") for c in sales_by_name.columns if c != "name"]
    right = sales_by_name.select(F.col("name").alias("matched_name"), *sale_cols)
    return matched.join(right, "matched_name", "left")


def apply_role_overrides(rows: DataFrame, overrides: DataFrame,
                         role: str = "role", origin: str = "player_origin") -> DataFrame:
    """Overwrite role and origin for spellings listed in ``overrides`` (folded match).

    A NULL override value leaves the current value; ``overridden`` records whether
    an override row applied.
    """
    # Of entries that differ only by case, the first in byte order counts.
    ov = first_by(overrides.select(fold_case("player").alias("override_name"), "player",
                                   F.col("role").alias("override_role"),
                                   F.col("player_origin").alias("override_origin")),
                  ["override_name"], [asc("player")], ["override_role", "override_origin"])
    joined = rows.join(ov, fold_case("player") == F.col("override_name"), "left")
    return (joined
            .withColumn(role, F.coalesce("override_role", role))
            .withColumn(origin, F.coalesce("override_origin", origin))
            .withColumn("overridden", F.col("override_name").isNotNull())
            .drop("override_name", "override_role", "override_origin"))
