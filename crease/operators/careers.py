"""Season rows rolled up into careers, and the per-season repairs they rely on.

Careers are one row per exact spelling of ``player``.  A season row repeated
exactly (a season file loaded twice) counts once: rows are deduplicated on the
full projection that carries their identity ``(source_file, id)``, which keeps the
scan pruned to the columns the career needs.  The deduplication and the career
aggregate both combine map-side, so a player holding a third of all rows costs one
row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalars import (clean_score, figure_part, is_not_out,
                                      overs_to_balls, safe_ratio)

# Season in which the figures are published as runs/wickets instead of wickets/runs.
REVERSED_FIGURES_SEASON = 2022

BATTING_SUMS = [
    ("matches", "matches"),
    ("innings", "innings"),
    ("number_of_not_outs", "number_of_not_outs"),
    ("runs", "tot_runs"),
    ("balls_faced", "tot_balls_faced"),
    ("number_of_hundreds", "number_of_hundreds"),
    ("number_of_fifties", "number_of_fifties"),
    ("number_of_fours", "number_of_fours"),
    ("number_sixes", "number_of_sixes"),
]


def _dedup(seasons: DataFrame, through: int | None, columns: list[str]) -> DataFrame:
    rows = seasons
    if through is not None:
        rows = rows.where(F.col("season") <= F.lit(through))
    return rows.select("source_file", "id", *columns).dropDuplicates()


def batting_totals(seasons: DataFrame, through: int | None, keys: list[str]) -> DataFrame:
    """Batting sums and best score per ``keys``."""
    rows = _dedup(seasons, through, [*keys, "highest_score", *[c for c, _ in BATTING_SUMS]])
    aggs = [F.sum(src).cast("long").alias(dst) for src, dst in BATTING_SUMS]
    aggs.append(F.max(clean_score("highest_score")).alias("highest_score"))
    return rows.groupBy(*keys).agg(*aggs)


def batting_careers(seasons: DataFrame, through: int | None = 2021) -> DataFrame:
    """One career per exact player spelling from batting seasons up to ``through``.

    Sums ignore NULLs; ``highest_score`` is the best score with its not-out stars
    removed; ``average`` divides runs by matches (not dismissals) and
    ``strike_rate`` is runs per hundred balls.  Ratios are NULL on a zero divisor.
    """
    return batting_rates(batting_totals(seasons, through, ["player"]))


def batting_rates(totals: DataFrame) -> DataFrame:
    """Batting careers from their totals."""
    return totals.select(
        "player", "matches", "innings", "number_of_not_outs", "tot_runs",
        "highest_score", "tot_balls_faced", "number_of_hundreds",
        "number_of_fifties", "number_of_fours", "number_of_sixes",
        safe_ratio("tot_runs", "matches").alias("average"),
        safe_ratio("tot_runs", "tot_balls_faced", 100.0).alias("strike_rate"),
    )


def best_match_wickets(figures: Column, season: Column, player: Column,
                       exempt: Iterable[str] = ()) -> Column:
    """Best single-match wickets from ``a/b`` figures.

    The reversed season reads part 2, others part 1.  A value over 10, or over 5 for
    a player outside ``exempt``, is taken to be runs, so part 2 is used instead.
    """
    first, second = figure_part(figures, 1), figure_part(figures, 2)
    best = F.when(season == F.lit(REVERSED_FIGURES_SEASON), second).otherwise(first)
    exempt = list(exempt)
    not_exempt = ~player.isin(exempt) if exempt else F.lit(True)
    return F.when((best > 10) | ((best > 5) & not_exempt), second).otherwise(best)


def bowling_totals(seasons: DataFrame, through: int | None, exempt: Iterable[str], keys: list[str]) -> DataFrame:
    """Bowling sums and best values per ``keys``."""
    needed = ["player", "season", "matches", "innings", "number_of_overs", "runs",
              "wickets", "best_bowling_figures", "number_of_four_fers",
              "number_of_five_fers"]
    rows = _dedup(seasons, through, needed).select(
        "*",
        overs_to_balls("number_of_overs").alias("balls"),
        best_match_wickets(F.col("best_bowling_figures"), F.col("season"),
                           F.col("player"), exempt).alias("best"),
    )
    return rows.groupBy(*keys).agg(
        F.sum("matches").cast("long").alias("matches"),
        F.sum("innings").cast("long").alias("innings"),
        F.sum("number_of_overs").cast("decimal(28,1)").alias("number_of_overs"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("wickets").cast("long").alias("wickets"),
        F.max("number_of_four_fers").alias("number_of_four_fers"),
        F.max("number_of_five_fers").alias("number_of_five_fers"),
        F.max("best").alias("max_number_of_wickets_per_match"),
        F.sum("balls").cast("long").alias("number_of_balls_bowled"),
    )


def bowling_careers(seasons: DataFrame, through: int | None = 2022,
                    exempt: Iterable[str] = ()) -> DataFrame:
    """One career per exact player spelling from bowling seasons up to ``through``.

    Balls are overs times six read as a plain decimal, rounded per season row.
    Four- and five-wicket hauls and best-match wickets take the best season.
    ``average`` is runs per wicket and ``strike_rate`` balls per wicket.
    """
    return bowling_rates(bowling_totals(seasons, through, exempt, ["player"]))


def bowling_rates(totals: DataFrame) -> DataFrame:
    """Bowling careers from their totals."""
    return totals.select(
        "*",
        safe_ratio("runs", "wickets").alias("average"),
        safe_ratio("number_of_balls_bowled", "wickets").alias("strike_rate"),
    )


# Career columns that take the best season; the others add up.
BEST_VALUES = {"highest_score", "number_of_four_fers", "number_of_five_fers", "max_number_of_wickets_per_match"}


def add_totals(parts: DataFrame) -> DataFrame:
    """One row per player from totals of different seasons."""
    total = lambda c: (F.max if c in BEST_VALUES else F.sum)(c).cast(parts.schema[c].dataType).alias(c)
    return parts.groupBy("player").agg(*(total(c) for c in parts.columns if c != "player"))


def running_careers(batting_seasons: DataFrame, bowling_seasons: DataFrame,
                    exempt: Iterable[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Batting and bowling careers as they stood after each season a player appeared in.

    Both have the columns of ``batting_careers`` and ``bowling_careers`` with ``season``.
    Totals are taken per season first, so the running sums go over one row per player and
    season, and one pass over the seasons serves every year.
    """
    keys = ["player", "season"]
    sides = [batting_totals(batting_seasons, None, keys), bowling_totals(bowling_seasons, None, exempt, keys)]
    columns = [[c for c in side.columns if c not in keys] for side in sides]
    # A season in one table only still carries the other career on.
    both = sides[0].select(*keys, F.struct(*columns[0]).alias("side0")).join(
        sides[1].select(*keys, F.struct(*columns[1]).alias("side1")), keys, "full")
    so_far = Window.partitionBy("player").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    careers = []
    for i, names in enumerate(columns):
        total = [(F.max if c in BEST_VALUES else F.sum)(f"side{i}.{c}").over(so_far).cast(sides[i].schema[c].dataType).alias(c) for c in names]
        careers.append(both.select(*keys, F.max(F.col(f"side{i}").isNotNull()).over(so_far).alias("begun"), *total)
                       .where("begun").drop("begun"))
    return (careers[0].select("*", safe_ratio("tot_runs", "matches").alias("average"),
                              safe_ratio("tot_runs", "tot_balls_faced", 100.0).alias("strike_rate")),
            careers[1].select("*", safe_ratio("runs", "wickets").alias("average"),
                              safe_ratio("number_of_balls_bowled", "wickets").alias("strike_rate")))


def balls_bowled(seasons: DataFrame) -> DataFrame:
    """Balls per bowling season row, one row per ``(source_file, id)``."""
    return (seasons.select("source_file", "id", "number_of_overs")
            .dropDuplicates(["source_file", "id"])
            .select("source_file", "id", "number_of_overs",
                    overs_to_balls("number_of_overs").alias("number_of_balls_bowled")))


def high_scores(seasons: DataFrame) -> DataFrame:
    """Each batting season's highest score as a number and a not-out flag."""
    return (seasons.select("source_file", "id", "player", "highest_score")
            .dropDuplicates(["source_file", "id"])
            .select("source_file", "id", "player",
                    F.col("highest_score").alias("highest_score_text"),
                    clean_score("highest_score").alias("highest_score"),
                    is_not_out("highest_score").alias("not_out")))


def repaired_figures(seasons: DataFrame, exempt: Iterable[str] = ()) -> DataFrame:
    """Each bowling season's figures split into parts, with the repaired best wickets."""
    rows = (seasons.select("source_file", "id", "player", "season", "best_bowling_figures")
            .dropDuplicates(["source_file", "id"]))
    return rows.select(
        "source_file", "id", "player", "season", "best_bowling_figures",
        figure_part("best_bowling_figures", 1).alias("first_part"),
        figure_part("best_bowling_figures", 2).alias("second_part"),
        best_match_wickets(F.col("best_bowling_figures"), F.col("season"),
                           F.col("player"), exempt).alias("max_number_of_wickets_per_match"),
    )


def wicket_anomalies(bowling: DataFrame) -> DataFrame:
    """Careers whose best match shows more wickets than the whole career."""
    return (bowling.where(F.col("max_number_of_wickets_per_match") > F.col("wickets"))
            .select("player", "wickets", "max_number_of_wickets_per_match"))


