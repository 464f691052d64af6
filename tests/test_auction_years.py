"""Training rows of every auction year and the price model's tests on past auctions."""

import os
import random

import pytest
from pyspark.sql import functions as F

from crease.plans import auction_years
from crease.sources.tables import (AUCTION_SCHEMA, BATTING_SEASON_SCHEMA, BOWLING_SEASON_SCHEMA, SOURCE_TABLES)
from crease.testing import compare


def batting(player, season, matches, runs, score, i=1):
    return (i, player, matches, matches, 1, runs, score, None, runs, None, 0, 1, 2, 3, season, f"batting_stats_{season}.csv")


def bowling(player, season, overs, runs, wickets, figures, i=1):
    return (i, player, 9, 9, overs, runs, wickets, figures, None, None, None, 1, 0, season, f"bowling_stats_{season}.csv")


def tables(spark, bat, bowl, sales):
    return (spark.createDataFrame(bat, BATTING_SEASON_SCHEMA), spark.createDataFrame(bowl, BOWLING_SEASON_SCHEMA),
            spark.createDataFrame(sales, AUCTION_SCHEMA))


def test_careers_before_each_auction_by_hand(spark):
    from decimal import Decimal

    bat = [batting("Asha Rao", 2016, 10, 300, "80*"), batting("Asha Rao", 2016, 10, 300, "80*"),  # loaded twice
           batting("Asha Rao", 2018, 5, 100, "99"), batting("ASHA RAO", 2017, 2, 7, "7", 2)]
    bowl = [bowling("Asha Rao", 2017, Decimal("10.0"), 60, 4, "3/20"), bowling("Ben Ode", 2019, Decimal("2.0"), 9, 0, None)]
    sales = [("asha rao", "Bowler", 100, "T", y, "Indian") for y in (2016, 2017, 2018, 2019, 2023)]
    sales += [("asha rao", "Batsman", 50, "T", 2018, "Indian"), ("Ben Ode", "Bowler", 9, None, 2019, "Overseas"), ("Asha Rao", "Bowler", 1, "T", None, "Indian")]
    found = auction_years.build_year_rows(*tables(spark, bat, bowl, sales)).collect()
    spelling = {r["player_id"]: name for name in ("Asha Rao", "ASHA RAO") for r in spark.range(1).select(F.sha2(F.lit(name), 256).alias("player_id")).collect()}
    got = {(r["year"], spelling[r["player_id"]]): (r["tot_runs"], r["highest_score"], r["total_matches"], r["wickets"],
                                                  r["number_of_balls_bowled"], r["batting_average"], r["role"], r["amount"]) for r in found}
    first, second = (300, 80, 10, 0, 0, 30.0, "Bowler", 100), (300, 80, 10, 4, 60, 30.0, "Bowler", 100)
    last = (400, 99, 15, 4, 60, 400 / 15, "Bowler", 100)
    other = (7, 7, 2, 0, 0, 3.5, "Bowler", 100)
    assert got == {(2017, "Asha Rao"): first, (2018, "Asha Rao"): second, (2019, "Asha Rao"): last, (2023, "Asha Rao"): last,
                   (2018, "ASHA RAO"): other, (2019, "ASHA RAO"): other, (2023, "ASHA RAO"): other}
    assert len(found) == len(got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    problems = compare(auction_years.auction_year_training_table(spark, root), root, auction_years.AUCTION_YEAR_ROWS_SQL, list(SOURCE_TABLES))
    assert not problems, problems


@pytest.mark.parametrize("season", [2018, 2021])
def test_a_new_season_changes_no_earlier_row(spark, data_dir, season):
    bat, bowl, sales = (spark.read.parquet(os.path.join(data_dir, "odd", f"{t}.parquet")) for t in ("batting_seasons", "bowling_seasons", "auction_sales"))
    rows = lambda through: sorted(map(str, auction_years.build_year_rows(
        bat.where(F.col("season") <= through), bowl.where(F.col("season") <= through), sales).where(F.col("year") <= season).collect()))
    assert rows(season - 1) == rows(season) == rows(2022) != []


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Tables in which a price follows the runs scored before the auction."""
    rng, root = random.Random(2), str(tmp_path_factory.mktemp("planted"))
    bat, sales = [], []
    for i in range(120):
        total, skill = 0, rng.randint(50, 600)
        for season in range(2016, 2019):
            runs = max(0, skill + rng.randint(-40, 40))
            total += runs
            bat.append(batting(f"Player {i}", season, 10, runs, "50", i))
            sales.append((f"player {i}", ["Batsman", "Bowler"][i % 2], 50_000 * total, "T", season + 1, "Indian"))
    for name, table in zip(("batting_seasons", "bowling_seasons", "auction_sales"), tables(spark, bat, [], sales)):
        table.write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([], "name string, version int, run_id string, current_stage string, creation_time timestamp_ntz, "
                              "last_updated_time timestamp_ntz, description string, source string").write.parquet(f"{root}/model_versions.parquet")
    return root
