"""Filling the derived bowling columns of new seasons, on rows made up for the tests."""

from decimal import Decimal

from crease.plans import backfill
from crease.sources.tables import BOWLING_SEASON_SCHEMA


def bowling(i, season, overs, figures):
    return (i, f"Player {i}", 1, 1, overs and Decimal(overs), 10, 2, figures, None, None, None, 0, 0, season, f"bowling_stats_{season}.csv")


def state(spark, folder):
    return {(r["season"], r["id"]): (r["number_of_balls_bowled"], r["max_number_of_wickets_per_match"], r["filled"])
            for r in backfill.season_history(spark, folder).collect()}


def test_only_new_seasons_are_filled(spark, workdir):
    old = spark.createDataFrame([bowling(1, 2019, "2.0", "6/12"), bowling(2, 2019, "3.0", "1/9")], BOWLING_SEASON_SCHEMA)
    # Values that were stored long ago, one of them missing and one that a repair would change.
    given = old.selectExpr("*", "CASE WHEN id = 1 THEN 12 END AS number_of_balls_bowled", "CASE WHEN id = 1 THEN 6 END AS max_number_of_wickets_per_match")
    backfill.add_season(spark, workdir, given, 2019)
    backfill.settle(spark, workdir, {2019: None})
    new = spark.createDataFrame([bowling(1, 2022, "1.3", "12/3"), bowling(2, 2022, None, "-"), bowling(3, 2022, "4.0", "20/2")], BOWLING_SEASON_SCHEMA)
    backfill.add_season(spark, workdir, new.selectExpr("*", "CASE WHEN id = 3 THEN 99 END AS number_of_balls_bowled"), 2022)
    wanted = {(2019, 1): (12, 6, False), (2019, 2): (None, None, False)}
    assert state(spark, workdir) == wanted | {(2022, 1): (None, None, False), (2022, 2): (None, None, False), (2022, 3): (99, None, False)}
    assert backfill.fill_new_seasons(spark, workdir) == [2022]
    wanted |= {(2022, 1): (8, 3, True), (2022, 2): (None, None, False), (2022, 3): (99, 2, True)}
    assert state(spark, workdir) == wanted
    assert backfill.fill_new_seasons(spark, workdir) == []
    assert state(spark, workdir) == wanted


def test_a_stopped_run_is_done_again(spark, workdir, monkeypatch):
    rows = spark.createDataFrame([bowling(1, 2022, "1.0", "5/2")], BOWLING_SEASON_SCHEMA)
    backfill.add_season(spark, workdir, rows, 2022)
    # The run stops after it wrote its rows.
    monkeypatch.setattr(backfill, "settle", lambda *_: None)
    backfill.fill_new_seasons(spark, workdir)
    monkeypatch.undo()
    assert state(spark, workdir) == {(2022, 1): (None, None, False)}
    backfill.add_season(spark, workdir, rows, 2022)
    assert backfill.fill_new_seasons(spark, workdir) == [2022]
    assert state(spark, workdir) == {(2022, 1): (6, 2, True)}
