"""Player histories that combine statistics, sales and stored pages: form across seasons,
one profile per real player, sales brought in line with results, and international records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.scalars import fold_case
from crease.operators.auctions import latest_sales_by_folded_name
from crease.operators.ranking import asc, desc, first_by
from crease.plans import feature_tables as ft
from crease.session import fresh_path
from crease.sources.html_tables import extract_tables, typed_records
from crease.sources.tables import read_table, stored

RESULT_YEAR = 2022
# The alias table is kept by hand; its links are followed on the driver.
MAX_ALIASES = 100_000


def bare_name(name: str | Column) -> Column:
    """A name without outer white space, in lower case."""
    text = F.col(name) if isinstance(name, str) else name
    return fold_case(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def season_totals(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Per spelling and season appeared in: runs scored and wickets taken, 0 if unknown."""
    none = F.lit(None).cast("long")
    rows = (batting.distinct().select("player", "season", F.col("runs").cast("long"), none.alias("wickets"))
            .unionByName(bowling.distinct().select("player", "season", none.alias("runs"), F.col("wickets").cast("long"))))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c)
    return rows.groupBy("player", "season").agg(total("runs"), total("wickets"))


def career_season_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Each player's change in runs and wickets since the season they appeared in before."""
    totals = season_totals(read_table(spark, root, "batting_seasons"), read_table(spark, root, "bowling_seasons"))
    before = Window.partitionBy("player").orderBy("season")  # one row per season of a player
    return (totals.where(F.col("player").isNotNull() & F.col("season").isNotNull())
            .select("player", "season", "runs", "wickets",
                    F.lag("season").over(before).alias("previous_season"),
                    (F.col("runs") - F.lag("runs").over(before)).alias("runs_change"),
                    (F.col("wickets") - F.lag("wickets").over(before)).alias("wickets_change")))


def alias_groups(aliases: DataFrame) -> DataFrame:
    """Every name of the alias table with the smallest name it is linked to, over any number of links."""
    links = (aliases.select(bare_name("alias").alias("a"), bare_name("canonical").alias("b"))
             .where("a IS NOT NULL AND b IS NOT NULL").distinct().limit(MAX_ALIASES + 1).collect())
    if len(links) > MAX_ALIASES:
        raise ValueError(f"the alias table has more than {MAX_ALIASES} links")
    parent: dict[str, str] = {}

    def top(name: str) -> str:
        while parent.setdefault(name, name) != name:
            parent[name] = name = parent[parent[name]]
        return name

    for a, b in links:
        first, second = sorted((top(a), top(b)))
        parent[second] = first
    return aliases.sparkSession.createDataFrame([(n, top(n)) for n in list(parent)], "name string, person string")


def unified_player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile of career and sales per real player.

    Spellings belong together if they differ only by letter case or outer spaces, or if
    the alias table links them.  Sales and season rows that repeat exactly count once.
    """
    groups = F.broadcast(alias_groups(read_table(spark, root, "name_aliases")))  # at most 2 * MAX_ALIASES names
    seasons = season_totals(read_table(spark, root, "batting_seasons"), read_table(spark, root, "bowling_seasons"))
    sales = read_table(spark, root, "auction_sales").distinct()
    rows = (seasons.select("player", "season", "runs", "wickets")
            .unionByName(sales.select("player", F.lit(1).alias("sale"), "amount", F.col("year").alias("sale_year")),
                         allowMissingColumns=True)
            .where(F.col("player").isNotNull()).withColumn("name", bare_name("player"))
            .join(groups, "name", "left").withColumn("person", F.coalesce("person", "name")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return rows.groupBy("person").agg(
        F.sort_array(F.collect_set("player")).alias("spellings"),
        F.count_distinct("season").alias("seasons"),
        total("runs").alias("tot_runs"), total("wickets").alias("wickets"), F.count("sale").alias("sales"),
        F.max("amount").cast("long").alias("best_price"), F.max("sale_year").cast("int").alias("last_sale_year"),
    ).select(F.col("spellings")[0].alias("player"), "spellings", "seasons", "tot_runs", "wickets", "sales",
             "best_price", "last_sale_year")


def merge_results(sales: DataFrame, results: DataFrame, overrides: DataFrame, year: int = RESULT_YEAR) -> DataFrame:
    """``sales`` with the prices of ``year`` taken from ``results``; ``change`` says what happened.

    Prices are corrected, sales of players who stayed unsold are removed, and sold players
    without a sale in ``year`` are added.  Players match without regard to letter case.
    """
    known = F.col("amount").isNotNull() & ~F.isnan("amount")
    # Rounded half up as a decimal, so large prices stay exact.
    price = F.round(F.max(F.when(known, F.col("amount"))).cast("decimal(28,6)"), 0).cast("long")
    actual = (results.select(fold_case("player").alias("name"), F.col("amount").cast("double").alias("amount"))
              .where(F.col("name").isNotNull()).groupBy("name").agg(price.alias("price"))
              .withColumn("has_result", F.lit(True)))
    columns = ["player", "role", "amount", "team", "year", "player_origin"]
    history = sales.select(columns).distinct().withColumn("name", fold_case("player"))
    in_year = F.col("year").eqNullSafe(F.lit(year))

    joined = history.where(in_year).join(actual, "name", "left").where("has_result IS NULL OR price IS NOT NULL")
    same = F.col("price").isNull() | F.col("amount").eqNullSafe(F.col("price"))
    checked = joined.select(
        "player", "role", F.coalesce("price", F.col("amount").cast("long")).alias("amount"), "team", "year",
        "player_origin", F.when(same, F.lit("kept")).otherwise(F.lit("corrected")).alias("change"))

    latest = latest_sales_by_folded_name(sales).select(
        "name", F.lit(True).alias("was_sold"), F.col("role").alias("sale_role"), F.col("player_origin").alias("sale_origin"))
    fixed = first_by(overrides.select(fold_case("player").alias("name"), "player", "role", "player_origin"),
                     ["name"], [asc("player")], ["role", "player_origin"])
    pick = lambda sale, other: F.when(F.col("was_sold"), F.col(sale)).otherwise(F.col(other))
    added = (actual.where("price IS NOT NULL").join(history.where(in_year).select("name"), "name", "left_anti")
             .join(latest, "name", "left").join(fixed, "name", "left")
             .select(F.col("name").alias("player"), pick("sale_role", "role").alias("role"),
                     F.col("price").alias("amount"), F.lit(None).cast("string").alias("team"),
                     F.lit(year).alias("year"), pick("sale_origin", "player_origin").alias("player_origin"),
                     F.lit("added").alias("change")))
    kept = history.where(~in_year).select(*columns, F.lit("kept").alias("change"))
    return kept.unionByName(checked).unionByName(added)


def auction_results_merge(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The sales history in line with the actual results, stored in ``output`` (a new folder by default)."""
    tables = (read_table(spark, root, name) for name in ("auction_sales", "auction_results", "role_overrides"))
    return stored(merge_results(*tables), output or fresh_path(spark, "merged_sales"))


def international_record_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every training row with the player's newest international batting record, if a page has one."""
    pages = read_table(spark, root, "stat_pages")
    records = (typed_records(extract_tables(pages)).where(F.col("player").isNotNull())
               .join(pages.select("page_id", "fetched_at"), "page_id").withColumn("name", bare_name("player")))
    values = ["span", "matches", "runs", "average", "strike_rate"]
    newest = first_by(records, ["name"], [desc("fetched_at"), desc("page_id"), asc("row_no")], values)
    found = newest.select("name", F.lit(True).alias("found"), "span",
                          *(F.col(c).alias(f"intl_{c}") for c in values[1:]))
    return (ft.training_rows(spark, root).select("player_id", "player", bare_name("player").alias("name"))
            .join(found, "name", "left")
            .select("player_id", "player", F.coalesce("found", F.lit(False)).alias("has_record"), "span",
                    *(f"intl_{c}" for c in values[1:])))


# ---- DuckDB statements -------------------------------------------------------------

CAREER_SEASON_DELTAS_SQL = """
WITH r AS (
  SELECT player, season, runs, NULL AS wickets FROM (SELECT DISTINCT * FROM batting_seasons)
  UNION ALL SELECT player, season, NULL, wickets FROM (SELECT DISTINCT * FROM bowling_seasons)),
t AS (SELECT player, season, CAST(coalesce(sum(runs), 0) AS BIGINT) AS runs,
             CAST(coalesce(sum(wickets), 0) AS BIGINT) AS wickets
      FROM r WHERE player IS NOT NULL AND season IS NOT NULL GROUP BY ALL)
SELECT *, lag(season) OVER w AS previous_season, runs - lag(runs) OVER w AS runs_change,
       wickets - lag(wickets) OVER w AS wickets_change
FROM t WINDOW w AS (PARTITION BY player ORDER BY season)
"""
