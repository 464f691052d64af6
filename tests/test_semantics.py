"""Hand-computed cases for the rules the jobs must keep."""

import datetime as dt
from decimal import Decimal

from crease.functions.scalars import within_band
from crease.operators import careers, registry, sequences
from crease.operators.auctions import latest_sales
from crease.operators.matching import merge_careers
from crease.plans.feature_tables import build_prediction_rows, build_training_table
from crease.sources.tables import AUCTION_SCHEMA, BATTING_SEASON_SCHEMA, BOWLING_SEASON_SCHEMA

BAT_COLS = [f.name for f in BATTING_SEASON_SCHEMA.fields]
BOWL_COLS = [f.name for f in BOWLING_SEASON_SCHEMA.fields]


def bat_row(id_, player, season, runs=0, matches=1, balls=1, hs="0", innings=1):
    return (id_, player, matches, innings, 0, runs, hs, None, balls, None, 0, 0, 0, 0, season,
            f"batting_stats_{season}.csv")


def bowl_row(id_, player, season, overs="1.0", wickets=1, figures="1/10", runs=10, four=0, matches=1):
    return (id_, player, matches, 1, Decimal(overs), runs, wickets, figures, None, None, None, four, 0,
            season, f"bowling_stats_{season}.csv")


def bats(spark, rows):
    return spark.createDataFrame(rows, BATTING_SEASON_SCHEMA)


def bowls(spark, rows):
    return spark.createDataFrame(rows, BOWLING_SEASON_SCHEMA)


def test_high_score_compares_as_number_and_ratios(spark):
    rows = bats(spark, [bat_row(1, "A", 2020, runs=60, matches=2, balls=40, hs="99"),
                        bat_row(2, "A", 2021, runs=60, matches=2, balls=40, hs="101*"),
                        bat_row(2, "A", 2021, runs=60, matches=2, balls=40, hs="101*")])  # a file loaded twice
    c = careers.batting_careers(rows, 2021).first()
    assert c["highest_score"] == 101
    assert c["tot_runs"] == 120 and c["matches"] == 4
    assert c["average"] == 30.0 and c["strike_rate"] == 150.0


def test_overs_are_plain_decimals_rounded_per_row(spark):
    one = careers.bowling_careers(bowls(spark, [bowl_row(1, "B", 2020, "45.3")]), 2022).first()
    assert one["number_of_balls_bowled"] == 272
    two = careers.bowling_careers(bowls(spark, [bowl_row(1, "B", 2020, "0.1"), bowl_row(2, "B", 2021, "0.1")]),
                                  2022).first()
    assert two["number_of_balls_bowled"] == 2


def test_hauls_take_best_season(spark):
    c = careers.bowling_careers(bowls(spark, [bowl_row(1, "B", 2020, four=1), bowl_row(2, "B", 2021, four=2)])).first()
    assert c["number_of_four_fers"] == 2


def test_best_figures_repair(spark):
    rows = bowls(spark, [bowl_row(1, "P", 2021, figures="24/3"), bowl_row(2, "Q", 2021, figures="7/2"),
                         bowl_row(3, "X", 2021, figures="6/12"), bowl_row(4, "R", 2021, figures="4/1"),
                         bowl_row(5, "S", 2022, figures="30/2"), bowl_row(6, "T", 2021, figures="-"),
                         bowl_row(7, "U", 2021, figures=None)])
    got = {r["player"]: r["max_number_of_wickets_per_match"]
           for r in careers.repaired_figures(rows, exempt=["X"]).collect()}
    assert got == {"P": 3, "Q": 2, "X": 6, "R": 4, "S": 2, "T": None, "U": None}


def test_latest_sale_tie_break_and_excluded_years(spark):
    sales = spark.createDataFrame([
        ("A", "Batsman", 100, "T1", 2019, "Indian"),
        ("A", "Batsman", 300, "T2", 2021, "Indian"),
        ("A", "Bowler", 300, "T1", 2021, "Indian"),
        ("A", "Batsman", 900, "T1", 2022, "Indian"),
        ("A", "Batsman", 999, None, None, "Indian"),
    ], AUCTION_SCHEMA)
    row = latest_sales(sales).first()
    assert (row["year"], row["amount"], row["team"], row["role"]) == (2021, 300, "T1", "Bowler")


def test_zero_wicket_career_has_null_ratios_then_zero(spark):
    bowl = careers.bowling_careers(bowls(spark, [bowl_row(1, "Z", 2020, wickets=0, figures="0/20")]))
    c = bowl.first()
    assert c["average"] is None and c["strike_rate"] is None
    merged = merge_careers(careers.batting_careers(bats(spark, [bat_row(1, "Z", 2020)])), bowl).first()
    assert merged["bowling_average"] == 0.0 and merged["total_matches"] == 1


def test_case_variants_keep_two_ids_and_rows(spark):
    bat = bats(spark, [bat_row(1, "Ravi Kumar", 2020, runs=10), bat_row(2, "ravi kumar", 2021, runs=20)])
    bowl = bowls(spark, [])
    sales = spark.createDataFrame([("RAVI KUMAR", "Batsman", 500, "T", 2021, "Indian")], AUCTION_SCHEMA)
    table = build_training_table(bat, bowl, sales).collect()
    assert len(table) == 2
    assert len({r["player_id"] for r in table}) == 2
    assert {r["player"] for r in table} == {"ravi kumar"}


def test_first_2022_player_and_override(spark):
    bat = bats(spark, [bat_row(1, "New Guy", 2022, runs=5), bat_row(2, "Unsold", 2021, runs=5)])
    sales = spark.createDataFrame([("New Guy", "Bowler", 700, "T", 2022, "Overseas")], AUCTION_SCHEMA)
    aliases = spark.createDataFrame([], "alias string, canonical string")
    overrides = spark.createDataFrame([("Unsold", "Batsman", None)], "player string, role string, player_origin string")
    empty_bowl = bowls(spark, [])
    assert build_training_table(bat, empty_bowl, sales).count() == 0
    rows = {r["player"]: r for r in build_prediction_rows(bat, empty_bowl, sales, aliases, overrides).collect()}
    assert set(rows) == {"new guy", "unsold"}
    assert rows["unsold"]["role"] == "Batsman" and rows["unsold"]["sale_amount"] is None
    assert rows["new guy"]["sale_amount"] == 700.0


def test_error_band_is_inclusive_and_excludes_perfect(spark):
    df = spark.createDataFrame([(0.0,), (49_999.0,), (50_000.0,), (20_000_000.0,), (20_000_001.0,)], "d double")
    assert [r[0] for r in df.select(within_band("d")).collect()] == [False, False, True, True, False]


def test_first_to_reach_k(spark):
    seq = spark.createDataFrame([(1, 1, 5), (1, 2, 8), (1, 3, 8), (1, 4, 5)], "g int, position long, value long")
    assert sequences.first_to_reach_k(seq, ["g"], "value", "position", 2).first()["value"] == 8
    r = sequences.first_to_reach_k(seq, ["g"], "value", "position", 3).first()
    assert r["value"] == -1 and r["position"] is None


def test_positions_match_a_sort(spark):
    rows = [(i % 7, (i * 37) % 11, i) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int, c int").repartition(5)
    got = sequences.with_positions(df, ["a", "b", "c"], partitions=4).orderBy("position").collect()
    expected = sorted(rows)
    assert [(r["a"], r["b"], r["c"]) for r in got] == expected
    assert [r["position"] for r in got] == list(range(1, 201))


def test_promotion_scope_and_rejection(spark):
    versions = spark.createDataFrame([
        ("m1", 1, "r1", "Production", "s1", None), ("m1", 2, "r2", "None", "s2", None),
        ("m2", 1, "r1", "Production", "s3", None)],
        "name string, version int, run_id string, current_stage string, source string, description string")
    runs = spark.createDataFrame([("r9", "s3://b/e/r9/artifacts")], "run_id string, artifact_uri string")
    out = {(r["name"], r["version"]): r for r in registry.promote(versions, runs, "m1", "r9").collect()}
    assert set(out) == {("m1", 1), ("m1", 2), ("m1", 3)}
    assert out[("m1", 1)]["current_stage"] == "Staging"
    assert out[("m1", 3)]["current_stage"] == "Production"
    assert out[("m1", 3)]["source"] == "s3://b/e/r9/artifacts/model"
    assert registry.promote(versions, runs, "m1", "unknown").count() == 0


def test_trip_duration_filter_bounds(spark):
    from crease.operators.trips import kept_trips
    base = dt.datetime(2021, 1, 5, 10, 0, 0)
    rows = [(base, base + dt.timedelta(seconds=s)) for s in (59, 60, 3600, 3630)]
    df = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    assert sorted(r["duration"] for r in kept_trips(df).collect()) == [1.0, 60.0]


def test_other_fleet_columns_are_renamed(spark):
    from crease.operators.trips import clean_trips, standard_trip_columns
    t = dt.datetime(2021, 1, 4, 9, 0)
    df = spark.createDataFrame([(t, t + dt.timedelta(minutes=3), 4, 5, 1.2)],
                               "lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                               "PULocationID long, DOLocationID long, trip_distance double")
    row = clean_trips(standard_trip_columns(df)).first()
    assert row["PU_DO"] == "4_5" and row["duration"] == 3.0
