"""Player histories on small inputs with answers worked out by hand; all names are made up."""

from crease.plans import players

SALE = "player string, role string, amount long, team string, year int, player_origin string"
BAT, BOWL = "player string, season int, runs int", "player string, season int, wickets int"


def save(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_results_correct_remove_and_add_sales(spark):
    sales = spark.createDataFrame([
        ("Ann", "Bowler", 10, "T", 2022, "Indian"), ("ANN", "Bowler", 11, "T", 2022, "Indian"),
        ("Bob", "Batsman", 5, "T", 2022, "Indian"), ("Cy", "Batsman", 7, "T", 2020, "Overseas"),
        ("Cy", "Batsman", 7, "T", 2020, "Overseas"), ("Eve", None, 3, None, None, None)], SALE)
    results = spark.createDataFrame([("ann", 10.5), ("Bob", None), ("CY", 20.0), ("Dee", 9.0), ("Fay", float("nan"))],
                                    "player string, amount double")
    overrides = spark.createDataFrame([("DEE", "Bowler", None)], "player string, role string, player_origin string")
    once = players.merge_results(sales, results, overrides)
    assert {tuple(r) for r in once.collect()} == {
        ("Ann", "Bowler", 11, "T", 2022, "Indian", "corrected"), ("ANN", "Bowler", 11, "T", 2022, "Indian", "kept"),
        ("Cy", "Batsman", 7, "T", 2020, "Overseas", "kept"), ("Eve", None, 3, None, None, None, "kept"),
        ("cy", "Batsman", 20, None, 2022, "Overseas", "added"), ("dee", "Bowler", 9, None, 2022, None, "added")}
    twice = players.merge_results(once.drop("change"), results, overrides)
    assert {r.change for r in twice.collect()} == {"kept"}


def test_profiles_follow_alias_chains(spark, workdir):
    save(spark, workdir,
         batting_seasons=([("Ann ", 2020, 5), ("ann", 2021, 6), ("ann", 2021, 6), ("A. Li", 2021, None)], BAT),
         bowling_seasons=([("ANN", 2020, 2), ("Bob", 2020, None)], BOWL),
         auction_sales=([("Annie", "Bowler", 9, "T", 2020, "Indian"), ("Zed", None, None, None, None, None)], SALE),
         name_aliases=([("annie", "a. li"), ("A. LI", "Ann"), (None, "Bob")], "alias string, canonical string"))
    found = {tuple(r.spellings): tuple(r)[2:] for r in players.unified_player_profiles(spark, workdir).collect()}
    assert found == {("A. Li", "ANN", "Ann ", "Annie", "ann"): (2, 11, 2, 1, 9, 2020),
                     ("Bob",): (1, 0, 0, 0, None, None), ("Zed",): (0, 0, 0, 1, None, None)}
