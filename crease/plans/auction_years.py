"""Training rows from every auction year, and how the price model would have done in each.

A price of year Y is set beside the player's career before season Y, so later seasons can
never change a row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.scalars import CRORE, fold_case, player_id
from crease.operators import models
from crease.operators.auctions import sales_by_year
from crease.operators.careers import running_careers
from crease.operators.matching import merge_careers
from crease.operators.splits import holdout_split
from crease.plans import price_model
from crease.plans.careers import FIRST_PART, SECOND_PART, SCORE
from crease.plans.feature_tables import FEATURE_COLUMNS, TRAINING_COLUMNS
from crease.plans.price_features import encoder_for, fit_vocabulary
from crease.session import fresh_path
from crease.sources.files import csv_files, read_csv_by_header, write_csv
from crease.sources.tables import read_table, stored


def build_year_rows(batting_seasons: DataFrame, bowling_seasons: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per sale year and matching career spelling, with the career before that year.

    A career is that of the player's last season before the year: the running totals hold
    from the year after their season to the player's next season.
    """
    careers = merge_careers(*running_careers(batting_seasons, bowling_seasons), keys=("player", "season"))
    careers = careers.withColumn("next_season", F.lead("season").over(Window.partitionBy("player").orderBy("season")))
    sold = sales_by_year(sales).drop("player", "team")
    holds = (F.col("year") > F.col("season")) & (F.col("next_season").isNull() | (F.col("year") <= F.col("next_season")))
    rows = careers.withColumn("name", fold_case("player")).join(sold, "name").where(holds)
    return rows.withColumns({"player_id": player_id("player"), "player": F.col("name")}).select("year", *TRAINING_COLUMNS)


def year_rows(spark: SparkSession, root: str) -> DataFrame:
    return build_year_rows(*(read_table(spark, root, t) for t in ("batting_seasons", "bowling_seasons", "auction_sales")))


def auction_year_training_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Training rows of every auction year, stored as ``training_data_<year>.csv`` in ``output``
    (a new folder by default) and stacked again by column name."""
    folder = (output or fresh_path(spark, "auction_years")).rstrip("/")
    rows = stored(year_rows(spark, root), fresh_path(spark, "auction_year_rows"))
    years = [r["year"] for r in rows.select("year").distinct().collect()]
    if not years:
        return rows
    # Years are few; their files are small jobs that can run side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda y: write_csv(rows.where(F.col("year") == y), f"{folder}/training_data_{y}.csv"), years))
    return stacked_years(spark, folder, rows.schema)


def stacked_years(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The rows of all ``training_data_<year>.csv`` of ``folder``, bound by each file's own header.

    Columns may come in any order; one that a file lacks is NULL in its rows.
    """
    return read_csv_by_header(spark, csv_files(spark, f"{folder}/training_data_*.csv"), schema, optional=True)


# ---- testing the price model on past auctions -----------------------------------------------

BACKTEST_EXPERIMENT = "auction-price-backtest"


def labelled_years(spark: SparkSession, root: str) -> DataFrame:
    """Stored training rows of every auction year with their price in crore and a unique ``row_key``."""
    rows = year_rows(spark, root).withColumns({"label": F.col("amount") / F.lit(CRORE),
                                               "row_key": F.concat_ws(":", "year", "player_id")})
    return stored(rows, fresh_path(spark, "auction_year_rows"))


def train_on(rows: DataFrame, n: int) -> tuple[PipelineModel, int]:
    """The price model of all ``n`` ``rows``, and its number of trees.

    One row in five is first held out to find the best round; then all rows train that many.
    Category values and the round come from these rows alone, and their order does not matter.
    """
    encoder = encoder_for(fit_vocabulary(rows))
    encoded = models.packed(encoder.transform(holdout_split(rows, "row_key", 0.2, 1)).select(
        "row_key", "features", "label", "split"), n, key="row_key")
    params, _ = models.boosted_settings(**price_model.PRICE_BOOSTER)
    held_out = encoded.where("split = 'valid'")
    fit = lambda data, valid, rounds, patience: models.fit_boosted(
        data, valid, params, rounds, patience, seed=price_model.SEED, refit=False)
    # A single row can only train.
    trees = 1 if n < 2 else fit(encoded.where("split = 'train'"), held_out, price_model.ROUNDS, price_model.PATIENCE).best_round + 1
    model = fit(encoded, held_out, trees, None).model
    encoded.unpersist()
    return PipelineModel(stages=[*encoder.stages, model]), trees


def price_model_backtest(spark: SparkSession, root: str, store: str | None = None, parallelism: int = 4) -> DataFrame:
    """For every auction year with earlier ones, the error of a price model that knew only those.

    Beside it stands the error of always predicting the mean of the earlier prices.  Each
    year's run is recorded.
    """
    rows = labelled_years(spark, root)
    counts = {r["year"]: r["count"] for r in rows.groupBy("year").count().collect()}

    def test(year: int) -> tuple:
        earlier, own = rows.where(F.col("year") < year), rows.where(F.col("year") == year)
        n_train = sum(n for y, n in counts.items() if y < year)
        model, trees = train_on(earlier, n_train)
        mean = F.lit(earlier.agg(F.avg("label")).first()[0])
        found = model.transform(own).agg(*(F.sqrt(F.avg((guess - F.col("label")) ** 2)) for guess in (F.col("prediction"), mean))).first()
        return year, n_train, counts[year], found[0], found[1], trees

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(test, sorted(counts)[1:]))
    if results:
        price_model.price_store(spark, root, store).log_runs(BACKTEST_EXPERIMENT, [
            ({**price_model.PRICE_BOOSTER, "test_year": year, "trees": trees}, {"rmse": error, "mean_rmse": plain}, {"model": "boosted-trees"})
            for year, _, _, error, plain, trees in results])
    return spark.createDataFrame([r[:5] for r in results],
                                 "year int, n_train long, n_test long, model_rmse double, mean_rmse double")


def price_model_challenge(spark: SparkSession, root: str, test_year: int = 2022, store: str | None = None) -> DataFrame:
    """Retrain on all auctions before ``test_year`` and promote the result if it beats the Production model there.

    Both predict every sale of ``test_year``.  Without rows on either side nothing happens.
    """
    runs = price_model.price_store(spark, root, store)
    rows = labelled_years(spark, root)
    earlier, own = rows.where(F.col("year") < test_year), rows.where(F.col("year") == test_year)
    n_train, n_test = earlier.count(), own.count()
    schema = ("run_id string, champion_run_id string, n_train long, n_test long, challenger_rmse double, "
              "champion_rmse double, promoted boolean")
    if not n_train or not n_test:
        return spark.createDataFrame([], schema)
    champion, champion_run = price_model.stored_model(spark, root, runs)
    challenger, trees = train_on(earlier, n_train)
    errors = [models.rmse(m.transform(own), "label") for m in (challenger, champion)]
    run_id = runs.log_run(BACKTEST_EXPERIMENT, {**price_model.PRICE_BOOSTER, "test_year": test_year, "trees": trees},
                          {"rmse": errors[0], "champion_rmse": errors[1]}, {"model": "boosted-trees", "champion": champion_run})
    challenger.write().save(runs.artifact_uri(run_id) + "/model")
    better = errors[0] < errors[1]
    if better:
        price_model.promote_run(spark, root, runs, run_id)
    return spark.createDataFrame([(run_id, champion_run, n_train, n_test, *errors, better)], schema)


# ---- DuckDB statement --------------------------------------------------------------------

AUCTION_YEAR_ROWS_SQL = f"""
WITH years AS (SELECT DISTINCT year FROM auction_sales WHERE year IS NOT NULL),
bat AS (
  SELECT year, player, sum(matches) AS matches, sum(innings) AS innings, sum(number_of_not_outs) AS number_of_not_outs,
         sum(runs) AS tot_runs, sum(balls_faced) AS tot_balls_faced, sum(number_of_hundreds) AS number_of_hundreds,
         sum(number_of_fifties) AS number_of_fifties, sum(number_of_fours) AS number_of_fours, sum(number_sixes) AS number_of_sixes,
         max(CASE WHEN regexp_full_match({SCORE}, '[0-9]+') THEN TRY_CAST({SCORE} AS INTEGER) END) AS highest_score
  FROM years JOIN (SELECT DISTINCT * FROM batting_seasons) s ON s.season < years.year GROUP BY ALL
), parts AS (
  SELECT *, {FIRST_PART} AS a, {SECOND_PART} AS b, CAST(round(number_of_overs * 6) AS INTEGER) AS balls
  FROM (SELECT DISTINCT * FROM bowling_seasons)
), best AS (
  SELECT *, CASE WHEN season = 2022 THEN b ELSE a END AS read FROM parts
), bowl AS (
  SELECT year, player, sum(matches) AS matches, sum(innings) AS innings, CAST(sum(number_of_overs) AS DOUBLE) AS number_of_overs,
         sum(runs) AS runs, sum(wickets) AS wickets, max(number_of_four_fers) AS number_of_four_fers,
         max(number_of_five_fers) AS number_of_five_fers, max(CASE WHEN read > 5 THEN b ELSE read END) AS max_number_of_wickets_per_match,
         sum(balls) AS number_of_balls_bowled
  FROM years JOIN best ON season < year GROUP BY ALL
), career AS (
  SELECT coalesce(bat.year, bowl.year) AS year, coalesce(bat.player, bowl.player) AS spelling,
         number_of_not_outs, tot_runs, highest_score, tot_balls_faced, number_of_hundreds, number_of_fifties, number_of_fours, number_of_sixes,
         CASE WHEN bat.matches <> 0 THEN CAST(tot_runs AS DOUBLE) / bat.matches END AS batting_average,
         CASE WHEN tot_balls_faced <> 0 THEN CAST(tot_runs AS DOUBLE) / tot_balls_faced * 100 END AS batting_strike_rate,
         number_of_overs, runs, wickets, number_of_four_fers, number_of_five_fers, max_number_of_wickets_per_match, number_of_balls_bowled,
         CASE WHEN wickets <> 0 THEN CAST(runs AS DOUBLE) / wickets END AS bowling_average,
         CASE WHEN wickets <> 0 THEN CAST(number_of_balls_bowled AS DOUBLE) / wickets END AS bowling_strike_rate,
         greatest(coalesce(bat.matches, 0), coalesce(bowl.matches, 0)) AS total_matches,
         greatest(coalesce(bat.innings, 0), coalesce(bowl.innings, 0)) AS total_innings
  FROM bat FULL JOIN bowl ON bat.player = bowl.player AND bat.year = bowl.year
), sold AS (
  SELECT *, row_number() OVER (PARTITION BY year, lower(player) ORDER BY amount DESC, team NULLS LAST, role NULLS LAST,
                               player_origin NULLS LAST) AS place
  FROM auction_sales WHERE year IS NOT NULL
)
SELECT career.year, lower(spelling) AS player, {", ".join(f"coalesce({c}, 0) AS {c}" for c in FEATURE_COLUMNS[1:-1])},
       role, amount, player_origin, sha256(spelling) AS player_id
FROM career JOIN sold ON sold.year = career.year AND lower(sold.player) = lower(spelling) AND place = 1
"""
