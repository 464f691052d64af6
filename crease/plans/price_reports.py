"""Price reports that need no fitted model: the stand-in (latest earlier sale)
prediction, its summary and histogram, plus the hold-out split and the encoded
feature vectors of the scoring rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.scalars import fold_case
from crease.operators import evaluation as ev
from crease.operators.auctions import latest_sales_by_folded_name
from crease.operators.splits import holdout_split as split_rows
from crease.plans import feature_tables as ft
from crease.plans.price_features import feature_arrays, fit_encoder
from crease.session import fresh_path
from crease.sources.tables import read_table


def _prediction(spark, root) -> DataFrame:
    return ft.scoring_rows(spark, root).select(*ft.PREDICTION_COLUMNS)


def naive_price_report_of(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "auction_sales")
    prior = latest_sales_by_folded_name(sales, before_year=2022).select(
        F.col("name").alias("player"), F.col("amount").cast("double").alias("prior"))
    scored = (_prediction(spark, root).select("player_id", "player").join(prior, "player", "left")
              .withColumn("predicted_auction_amount", F.coalesce("prior", F.lit(0.0))))
    actuals = ev.actual_prices(read_table(spark, root, "auction_results"))
    return ev.price_report(scored, actuals)


def naive_price_report(spark, root):
    """2022 prices predicted by each player's latest earlier sale, against actual prices."""
    return naive_price_report_of(spark, root)


def naive_price_hit_share(spark, root):
    return ev.band_summary(naive_price_report_of(spark, root))


def price_histogram_compare(spark, root, lo: float = 0.0, hi: float = 25.0, bins: int = 50):
    return ev.series_histogram(naive_price_report_of(spark, root), lo, hi, bins)


def price_density_compare(spark, root, lo: float = 0.0, hi: float = 25.0, points: int = 101):
    """Kernel density of actual and predicted 2022 prices in crore on a shared grid."""
    report = naive_price_report_of(spark, root)
    long = report.select(F.explode(F.array(
        F.struct(F.lit("actual").alias("series"), (F.col("amount") / F.lit(1e7)).alias("x")),
        F.struct(F.lit("predicted").alias("series"),
                 (F.col("predicted_auction_amount") / F.lit(1e7)).alias("x")))).alias("p")).select("p.*")
    return ev.density_curve(long, "x", lo, hi, points, by="series")


def naive_price_error_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Where the stand-in misses: count, mean and spread of its error and its hit rate
    per role and origin of the scoring rows."""
    report = naive_price_report_of(spark, root)
    roles = _prediction(spark, root).select("player_id", "role", "player_origin")
    return report.join(roles, "player_id").groupBy("role", "player_origin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("difference").alias("mean_difference"),
        F.stddev_samp("difference").alias("sd_difference"),
        F.avg(F.col("prediction_result").cast("double")).alias("hit_rate"))


def holdout_split(spark, root, fraction: float = 0.2, seed: int = 1):
    """Exact-size seeded train/validation split of the training table by player id."""
    return split_rows(ft.training_rows(spark, root).select("player_id"), "player_id", fraction, seed)


def price_feature_vectors(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The scoring rows encoded with the vocabulary learned from the training table;
    the encoder is saved in ``output`` (a new folder by default)."""
    vocabulary, encoder = fit_encoder(ft.training_rows(spark, root))
    encoder.write().save(output or fresh_path(spark, "price_encoder"))
    return feature_arrays(_prediction(spark, root), encoder)


# ---- DuckDB statements -------------------------------------------------------------

def _report_sql() -> str:
    return f"""
WITH p AS ({ft.PREDICTION_TABLE_SQL}),
prior AS (SELECT lower(player) AS name, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(player) ORDER BY year DESC, amount DESC,
    team ASC NULLS LAST, role ASC NULLS LAST, player_origin ASC NULLS LAST) AS rn
  FROM auction_sales WHERE year IS NOT NULL AND year < 2022) WHERE rn = 1),
act AS (SELECT player_id, amount, year FROM (
  SELECT sha256(player) AS player_id, amount, year,
         row_number() OVER (PARTITION BY sha256(player) ORDER BY amount DESC NULLS LAST, year DESC NULLS LAST) AS rn
  FROM auction_results) WHERE rn = 1),
r AS (SELECT p.player_id, p.player, coalesce(act.amount, 0.0) AS amount, coalesce(act.year, 0.0) AS year,
             coalesce(CAST(prior.amount AS DOUBLE), 0.0) AS predicted_auction_amount
      FROM p LEFT JOIN prior ON prior.name = p.player LEFT JOIN act ON act.player_id = p.player_id)
SELECT *, predicted_auction_amount - amount AS difference,
       abs(predicted_auction_amount - amount) BETWEEN 50000 AND 20000000 AS prediction_result
FROM r
"""


NAIVE_PRICE_REPORT_SQL = _report_sql()

NAIVE_PRICE_HIT_SHARE_SQL = f"""
SELECT count(*) AS n, count(*) FILTER (WHERE prediction_result) AS hits,
       count(*) FILTER (WHERE prediction_result) / count(*) AS hit_rate,
       round_even(greatest(count(*) FILTER (WHERE prediction_result),
                           count(*) FILTER (WHERE NOT prediction_result)) / count(*), 3) AS majority_share,
       sqrt(avg(power((predicted_auction_amount - amount) / 10000000.0, 2))) AS rmse_crore
FROM ({NAIVE_PRICE_REPORT_SQL})
"""

PRICE_HISTOGRAM_COMPARE_SQL = f"""
WITH r AS ({NAIVE_PRICE_REPORT_SQL}),
l AS (SELECT 'actual' AS series, amount / 10000000.0 AS x FROM r
      UNION ALL SELECT 'predicted', predicted_auction_amount / 10000000.0 FROM r)
SELECT series, CASE WHEN x < 0 THEN 0 WHEN x >= 25 THEN 51
                    ELSE CAST(floor((x - 0.0) / 25.0 * 50) AS INTEGER) + 1 END AS bucket, count(*) AS n
FROM l GROUP BY 1, 2
"""

NAIVE_PRICE_ERROR_BY_ROLE_SQL = f"""
SELECT p.role, p.player_origin, count(*) AS n, avg(r.difference) AS mean_difference,
       stddev_samp(r.difference) AS sd_difference, avg(CAST(r.prediction_result AS DOUBLE)) AS hit_rate
FROM ({NAIVE_PRICE_REPORT_SQL}) r JOIN ({ft.PREDICTION_TABLE_SQL}) p ON p.player_id = r.player_id
GROUP BY p.role, p.player_origin
"""
