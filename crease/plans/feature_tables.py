"""Price-model feature tables: careers matched to auction sales.

Training rows are careers through 2021 labelled with the latest earlier sale;
scoring rows are careers through 2022 matched to 2022 sales by folded name, the
alias table and fixed role overrides.  A spelling keeps its own row and id even
when another spelling differs only in case.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.scalars import fold_case, player_id
from crease.operators.auctions import latest_sales_by_folded_name, sales_in_year
from crease.operators.careers import batting_careers, bowling_careers
from crease.operators.matching import (apply_role_overrides, attach_by_folded_name,
                                       match_with_aliases, merge_careers)
from crease.plans.careers import spelling_ids
from crease.session import fresh_path
from crease.sources.files import stored_csv
from crease.sources.tables import read_table

FEATURE_COLUMNS = [
    "player", "number_of_not_outs", "tot_runs", "highest_score", "tot_balls_faced",
    "number_of_hundreds", "number_of_fifties", "number_of_fours", "number_of_sixes",
    "batting_average", "batting_strike_rate", "number_of_overs", "runs", "wickets",
    "number_of_four_fers", "number_of_five_fers", "max_number_of_wickets_per_match",
    "number_of_balls_bowled", "bowling_average", "bowling_strike_rate",
    "total_matches", "total_innings", "role",
]
TRAINING_COLUMNS = [*FEATURE_COLUMNS, "amount", "player_origin", "player_id"]
PREDICTION_COLUMNS = [*FEATURE_COLUMNS, "player_origin", "player_id"]


def merged_careers(batting_seasons: DataFrame, bowling_seasons: DataFrame,
                   through: int, exempt: Iterable[str] = ()) -> DataFrame:
    return merge_careers(batting_careers(batting_seasons, through),
                         bowling_careers(bowling_seasons, through, exempt))


def build_training_table(batting_seasons: DataFrame, bowling_seasons: DataFrame,
                         sales: DataFrame, through: int = 2021) -> DataFrame:
    """Careers through ``through`` labelled with the latest sale outside 2022."""
    careers = merged_careers(batting_seasons, bowling_seasons, through)
    labelled = attach_by_folded_name(careers, latest_sales_by_folded_name(sales))
    return (labelled.where(F.col("sale_amount").isNotNull())
            .select(*[c for c in careers.columns if c != "player"],
                    fold_case("player").alias("player_lc"),
                    player_id("player").alias("player_id"),
                    F.col("sale_role").alias("role"),
                    F.col("sale_amount").alias("amount"),
                    F.col("sale_player_origin").alias("player_origin"))
            .withColumnRenamed("player_lc", "player")
            .select(*TRAINING_COLUMNS))


def build_prediction_rows(batting_seasons: DataFrame, bowling_seasons: DataFrame,
                          sales: DataFrame, aliases: DataFrame, overrides: DataFrame,
                          year: int = 2022, exempt: Iterable[str] = ()) -> DataFrame:
    """Scoring rows for ``year`` with the matched sale's amount and year still attached."""
    careers = merged_careers(batting_seasons, bowling_seasons, year, exempt)
    matched = match_with_aliases(careers, sales_in_year(sales, year), aliases)
    rows = matched.select(
        *careers.columns,
        F.col("sale_role").alias("role"),
        F.col("sale_player_origin").alias("player_origin"),
        F.col("sale_amount").cast("double").alias("sale_amount"),
        F.col("sale_year").cast("double").alias("sale_year"))
    rows = apply_role_overrides(rows, overrides)
    return (rows.where(F.col("role").isNotNull())
            .withColumn("player_id", player_id("player"))
            .withColumn("player", fold_case("player")))


def build_prediction_table(batting_seasons: DataFrame, bowling_seasons: DataFrame,
                           sales: DataFrame, aliases: DataFrame, overrides: DataFrame,
                           year: int = 2022, exempt: Iterable[str] = ()) -> DataFrame:
    rows = build_prediction_rows(batting_seasons, bowling_seasons, sales, aliases,
                                 overrides, year, exempt)
    return rows.select(*PREDICTION_COLUMNS)


def held_out_actuals_of(prediction_rows: DataFrame) -> DataFrame:
    """The matched sale's amount and year per scoring row, keyed by ``player_id``."""
    return prediction_rows.select("player_id", "player",
                                  F.col("sale_amount").alias("amount"),
                                  F.col("sale_year").alias("year"))


def store_features(spark: SparkSession, root: str, table: DataFrame, output: str | None,
                   kind: str, year: int) -> DataFrame:
    """Store a feature table as headed CSV named ``<kind>_data_<year>.csv``, and next to it
    the ids of its players by their original spelling; returns the stored rows."""
    folder = (output or fresh_path(spark, "features")).rstrip("/")
    rows = stored_csv(table, f"{folder}/{kind}_data_{year}.csv")
    (spelling_ids(spark, root).join(rows.select("player_id"), "player_id", "left_semi").select("player", "player_id")
     .write.mode("errorifexists").parquet(f"{folder}/{kind}_player_ids_{year}.parquet"))
    return rows


# ---- jobs over a folder of tables -------------------------------------------------

def _inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def training_rows(spark: SparkSession, root: str, through: int = 2021) -> DataFrame:
    return build_training_table(*_inputs(spark, root, "batting_seasons", "bowling_seasons", "auction_sales"), through)


def training_table(spark: SparkSession, root: str, through: int = 2021,
                   output: str | None = None) -> DataFrame:
    """The price model's training table, stored with its id table in ``output`` (a new folder by default)."""
    return store_features(spark, root, training_rows(spark, root, through), output, "training", through)


def scoring_rows(spark: SparkSession, root: str, year: int = 2022, exempt: Iterable[str] = ()) -> DataFrame:
    """The scoring table of ``year`` with the actual sale still attached."""
    return build_prediction_rows(*_inputs(spark, root, "batting_seasons", "bowling_seasons", "auction_sales",
                                          "name_aliases", "role_overrides"), year, exempt)


def prediction_table(spark: SparkSession, root: str, year: int = 2022,
                     exempt: Iterable[str] = (), output: str | None = None) -> DataFrame:
    """The scoring table of ``year``, stored with its id table and its held-out actual prices."""
    output = output or fresh_path(spark, "features")
    rows = scoring_rows(spark, root, year, exempt)
    stored_csv(held_out_actuals_of(rows), f"{output.rstrip('/')}/actuals_data_{year}.csv")
    return store_features(spark, root, rows.select(*PREDICTION_COLUMNS), output, "prediction", year)


def held_out_actuals(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    return held_out_actuals_of(scoring_rows(spark, root, year))


# ---- DuckDB statements -------------------------------------------------------------

def _merged_sql(through: int) -> str:
    from crease.plans.careers import batting_sql, bowling_sql
    return f"""
SELECT coalesce(bat.player, bowl.player) AS player,
  coalesce(bat.number_of_not_outs, 0) AS number_of_not_outs,
  coalesce(bat.tot_runs, 0) AS tot_runs, coalesce(bat.highest_score, 0) AS highest_score,
  coalesce(bat.tot_balls_faced, 0) AS tot_balls_faced,
  coalesce(bat.number_of_hundreds, 0) AS number_of_hundreds,
  coalesce(bat.number_of_fifties, 0) AS number_of_fifties,
  coalesce(bat.number_of_fours, 0) AS number_of_fours,
  coalesce(bat.number_of_sixes, 0) AS number_of_sixes,
  coalesce(bat.average, 0) AS batting_average,
  coalesce(bat.strike_rate, 0) AS batting_strike_rate,
  coalesce(CAST(bowl.number_of_overs AS DOUBLE), 0) AS number_of_overs,
  coalesce(bowl.runs, 0) AS runs, coalesce(bowl.wickets, 0) AS wickets,
  coalesce(bowl.number_of_four_fers, 0) AS number_of_four_fers,
  coalesce(bowl.number_of_five_fers, 0) AS number_of_five_fers,
  coalesce(bowl.max_number_of_wickets_per_match, 0) AS max_number_of_wickets_per_match,
  coalesce(bowl.number_of_balls_bowled, 0) AS number_of_balls_bowled,
  coalesce(bowl.average, 0) AS bowling_average,
  coalesce(bowl.strike_rate, 0) AS bowling_strike_rate,
  greatest(coalesce(bat.matches, 0), coalesce(bowl.matches, 0)) AS total_matches,
  greatest(coalesce(bat.innings, 0), coalesce(bowl.innings, 0)) AS total_innings
FROM ({batting_sql(through)}) bat FULL OUTER JOIN ({bowling_sql(through)}) bowl
  ON bat.player = bowl.player
"""


_FEATURES_SQL = ", ".join(f"m.{c}" for c in FEATURE_COLUMNS[1:-1])


def _training_sql() -> str:
    from crease.plans.sales import LATEST_BY_NAME_SQL
    return f"""
SELECT lower(m.player) AS player, {_FEATURES_SQL}, s.role, s.amount, s.player_origin,
       sha256(m.player) AS player_id
FROM ({_merged_sql(2021)}) m JOIN ({LATEST_BY_NAME_SQL}) s ON lower(m.player) = s.name
"""


def _prediction_rows_sql() -> str:
    from crease.plans.sales import SALES_2022_BY_NAME_SQL
    return f"""
WITH m AS ({_merged_sql(2022)}),
     s AS ({SALES_2022_BY_NAME_SQL}),
     a AS (SELECT lower(alias) AS name, min(lower(canonical)) AS canonical FROM name_aliases GROUP BY 1),
     j AS (
       SELECT m.*, coalesce(d.role, r.role) AS role,
              coalesce(d.player_origin, r.player_origin) AS player_origin,
              CAST(coalesce(d.amount, r.amount) AS DOUBLE) AS sale_amount,
              CAST(coalesce(d.year, r.year) AS DOUBLE) AS sale_year
       FROM m LEFT JOIN s d ON d.name = lower(m.player)
       LEFT JOIN a ON a.name = lower(m.player)
       LEFT JOIN s r ON r.name = a.canonical AND d.name IS NULL),
     o AS (
       SELECT j.* REPLACE (coalesce(o.role, j.role) AS role,
                           coalesce(o.player_origin, j.player_origin) AS player_origin)
       FROM j LEFT JOIN role_overrides o ON lower(o.player) = lower(j.player))
SELECT * FROM o WHERE role IS NOT NULL
"""


def _prediction_sql() -> str:
    feats = ", ".join(f"m.{c}" for c in FEATURE_COLUMNS[1:])
    return f"""
SELECT lower(m.player) AS player, {feats}, m.player_origin, sha256(m.player) AS player_id
FROM ({_prediction_rows_sql()}) m
"""


def _held_out_sql() -> str:
    return f"""
SELECT sha256(player) AS player_id, lower(player) AS player, sale_amount AS amount,
       sale_year AS year
FROM ({_prediction_rows_sql()})
"""


TRAINING_TABLE_SQL = _training_sql()
PREDICTION_TABLE_SQL = _prediction_sql()
HELD_OUT_ACTUALS_SQL = _held_out_sql()
