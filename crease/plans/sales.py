"""Sale jobs: latest sales, group maxima, role counts and name reconciliation
between the statistics and the auction records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.scalars import fold_case
from crease.operators import auctions as ops
from crease.operators.careers import batting_careers, bowling_careers
from crease.operators.matching import (apply_role_overrides, attach_by_folded_name,
                                       match_with_aliases, merge_careers)
from crease.plans.careers import batting_sql, bowling_sql
from crease.session import fresh_path
from crease.sources.tables import read_table, stored


def latest_auctions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Each player's most recent sale outside 2022, stored in ``output`` (a new folder by default)."""
    latest = ops.latest_sales(read_table(spark, root, "auction_sales"))
    return stored(latest, output or fresh_path(spark, "latest_auctions"))


def auction_group_max(spark: SparkSession, root: str) -> DataFrame:
    return ops.group_max(read_table(spark, root, "auction_sales"))


def role_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.value_counts(read_table(spark, root, "auction_sales"), "role")


def _spellings(spark: SparkSession, root: str, through: int) -> DataFrame:
    return merge_careers(batting_careers(read_table(spark, root, "batting_seasons"), through),
                         bowling_careers(read_table(spark, root, "bowling_seasons"), through)
                         ).select("player", "in_batting", "in_bowling")


def casefold_auction_join(spark: SparkSession, root: str) -> DataFrame:
    """Every 2021 career spelling with its latest pre-2022 sale by folded name."""
    sales = ops.latest_sales_by_folded_name(read_table(spark, root, "auction_sales"))
    joined = attach_by_folded_name(_spellings(spark, root, 2021), sales)
    return joined.select("player", F.col("sale_role").alias("role"),
                         F.col("sale_amount").alias("amount"), F.col("sale_year").alias("year"))


def unmatched_players(spark: SparkSession, root: str) -> DataFrame:
    sales = ops.latest_sales_by_folded_name(read_table(spark, root, "auction_sales"))
    careers = _spellings(spark, root, 2021).withColumn("name", fold_case("player"))
    return careers.join(sales.select("name"), "name", "left_anti").select(
        "player", "in_batting", "in_bowling")


def matched_players(spark: SparkSession, root: str) -> DataFrame:
    """Spellings with at least one non-2022 sale under their folded name, and how many."""
    sales = read_table(spark, root, "auction_sales")
    counts = (sales.where(F.col("year").isNotNull() & (F.col("year") != ops.PREDICTION_YEAR))
              .groupBy(fold_case("player").alias("name")).agg(F.count(F.lit(1)).alias("sales")))
    careers = _spellings(spark, root, 2021).withColumn("name", fold_case("player"))
    return careers.join(counts, "name", "inner").select("player", "sales")


def _alias_matches(spark: SparkSession, root: str) -> DataFrame:
    sales = ops.sales_in_year(read_table(spark, root, "auction_sales"))
    return match_with_aliases(_spellings(spark, root, 2022), sales,
                              read_table(spark, root, "name_aliases"))


def alias_auction_join(spark: SparkSession, root: str) -> DataFrame:
    return _alias_matches(spark, root).select(
        "player", "matched_name",
        F.when(F.col("matched_name").isNotNull(), F.col("via_alias"))
        .otherwise(F.lit(False)).alias("via_alias"),
        F.col("sale_amount").alias("amount"))


def role_overrides_applied(spark: SparkSession, root: str) -> DataFrame:
    matched = _alias_matches(spark, root).select(
        "player", F.col("sale_role").alias("role"),
        F.col("sale_player_origin").alias("player_origin"))
    return apply_role_overrides(matched, read_table(spark, root, "role_overrides")).select(
        "player", "role", "player_origin", "overridden")


def name_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Normalized names (trimmed, lower-cased) spelled in at least two distinct ways."""
    texts = None
    for source in ("batting_seasons", "bowling_seasons", "auction_sales", "auction_results"):
        part = (read_table(spark, root, source).select(F.col("player").alias("text"))
                .where(F.col("text").isNotNull()).distinct()
                .withColumn("source", F.lit(source)))
        texts = part if texts is None else texts.unionByName(part)
    norm = F.lower(F.regexp_replace("text", r"^\s+|\s+$", ""))
    grouped = texts.groupBy(norm.alias("norm")).agg(
        F.array_sort(F.collect_set("text")).alias("spellings"),
        F.array_sort(F.collect_set("source")).alias("sources"))
    return grouped.where(F.size("spellings") >= 2)


# ---- DuckDB statements -------------------------------------------------------------

_RANKED_SALES = """
SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY year DESC, amount DESC,
          team ASC NULLS LAST, role ASC NULLS LAST, player_origin ASC NULLS LAST) AS rn
FROM auction_sales WHERE year IS NOT NULL AND year <> 2022
"""

LATEST_AUCTIONS_SQL = f"""
SELECT player, role, amount, team, year, player_origin
FROM ({_RANKED_SALES.format(key='player')}) WHERE rn = 1
"""

LATEST_BY_NAME_SQL = f"""
SELECT lower(player) AS name, role, amount, team, year, player_origin
FROM ({_RANKED_SALES.format(key='lower(player)')}) WHERE rn = 1
"""

SALES_2022_BY_NAME_SQL = """
SELECT name, player, role, amount, team, year, player_origin FROM (
  SELECT *, lower(player) AS name,
         row_number() OVER (PARTITION BY lower(player) ORDER BY amount DESC,
           team ASC NULLS LAST, role ASC NULLS LAST, player_origin ASC NULLS LAST) AS rn
  FROM auction_sales WHERE year = 2022) WHERE rn = 1
"""

AUCTION_GROUP_MAX_SQL = """
SELECT player, role, player_origin, max(amount) AS amount, max(team) AS team, max(year) AS year
FROM auction_sales
WHERE player IS NOT NULL AND role IS NOT NULL AND player_origin IS NOT NULL
GROUP BY player, role, player_origin
"""

ROLE_COUNTS_SQL = """
SELECT role, n, CAST(row_number() OVER (ORDER BY n DESC, role) AS INTEGER) AS rank
FROM (SELECT role, count(*) AS n FROM auction_sales WHERE role IS NOT NULL GROUP BY role)
"""


def spellings_sql(through: int) -> str:
    return f"""
SELECT coalesce(bat.player, bowl.player) AS player,
       bat.player IS NOT NULL AS in_batting, bowl.player IS NOT NULL AS in_bowling
FROM ({batting_sql(through)}) bat FULL OUTER JOIN ({bowling_sql(through)}) bowl
  ON bat.player = bowl.player
"""


CASEFOLD_AUCTION_JOIN_SQL = f"""
SELECT c.player, s.role, s.amount, s.year
FROM ({spellings_sql(2021)}) c LEFT JOIN ({LATEST_BY_NAME_SQL}) s ON lower(c.player) = s.name
"""

UNMATCHED_PLAYERS_SQL = f"""
SELECT c.player, c.in_batting, c.in_bowling
FROM ({spellings_sql(2021)}) c
WHERE NOT EXISTS (SELECT 1 FROM ({LATEST_BY_NAME_SQL}) s WHERE s.name = lower(c.player))
"""

MATCHED_PLAYERS_SQL = f"""
SELECT c.player, s.sales
FROM ({spellings_sql(2021)}) c
JOIN (SELECT lower(player) AS name, count(*) AS sales FROM auction_sales
      WHERE year IS NOT NULL AND year <> 2022 GROUP BY 1) s ON lower(c.player) = s.name
"""

ALIAS_MATCH_SQL = f"""
WITH c AS ({spellings_sql(2022)}),
     s AS ({SALES_2022_BY_NAME_SQL}),
     a AS (SELECT lower(alias) AS name, min(lower(canonical)) AS canonical
           FROM name_aliases GROUP BY 1)
SELECT c.player,
       coalesce(d.name, r.name) AS matched_name,
       d.name IS NULL AND r.name IS NOT NULL AS via_alias,
       coalesce(d.amount, r.amount) AS amount,
       coalesce(d.role, r.role) AS role,
       coalesce(d.player_origin, r.player_origin) AS player_origin,
       coalesce(d.year, r.year) AS year
FROM c
LEFT JOIN s d ON d.name = lower(c.player)
LEFT JOIN a ON a.name = lower(c.player)
LEFT JOIN s r ON r.name = a.canonical
"""

ALIAS_AUCTION_JOIN_SQL = f"""
SELECT player, matched_name, via_alias, amount FROM ({ALIAS_MATCH_SQL})
"""

ROLE_OVERRIDES_APPLIED_SQL = f"""
SELECT m.player, coalesce(o.role, m.role) AS role,
       coalesce(o.player_origin, m.player_origin) AS player_origin,
       o.player IS NOT NULL AS overridden
FROM ({ALIAS_MATCH_SQL}) m
LEFT JOIN role_overrides o ON lower(o.player) = lower(m.player)
"""

NAME_RECONCILIATION_SQL = """
WITH t AS (
  SELECT DISTINCT player AS text, 'batting_seasons' AS source FROM batting_seasons WHERE player IS NOT NULL
  UNION SELECT DISTINCT player, 'bowling_seasons' FROM bowling_seasons WHERE player IS NOT NULL
  UNION SELECT DISTINCT player, 'auction_sales' FROM auction_sales WHERE player IS NOT NULL
  UNION SELECT DISTINCT player, 'auction_results' FROM auction_results WHERE player IS NOT NULL
)
SELECT lower(regexp_replace(text, '^\\s+|\\s+$', '', 'g')) AS norm,
       list_sort(list(DISTINCT text)) AS spellings,
       list_sort(list(DISTINCT source)) AS sources
FROM t GROUP BY 1 HAVING count(DISTINCT text) >= 2
"""
