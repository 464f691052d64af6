"""A stopped season refresh can be run again; feature tables share a folder."""

import os
import re

from crease.operators.careers import batting_careers, bowling_careers
from crease.plans import feature_tables, refresh


def test_refresh_reads_only_new_seasons_and_equals_a_rebuild(spark, data_dir, workdir):
    root = os.path.join(data_dir, "odd")
    batting, bowling = (spark.read.parquet(f"{root}/{t}_seasons.parquet") for t in ("batting", "bowling"))
    for name, rows in (("batting", batting), ("bowling", bowling)):
        refresh.seed_history(spark, f"{workdir}/{name}_history", rows, 2019)
        refresh.store_totals(spark, workdir, name, 2018, "seed")
    # 2020 is appended with 2021, and 2021 twice.
    refresh.refresh_careers(spark, workdir, batting, bowling, 2019)
    for name, rows in (("batting", batting), ("bowling", bowling)):
        refresh.append_season(spark, f"{workdir}/{name}_history", rows, 2020)
    for _ in range(2):
        found = refresh.refresh_careers(spark, workdir, batting, bowling, 2021)
        assert sorted(map(str, found.collect())) == sorted(map(str, bowling_careers(bowling, 2021).collect()))
    found = refresh.latest_version(spark, f"{workdir}/batting_careers")
    assert sorted(map(str, found.collect())) == sorted(map(str, batting_careers(batting, 2021).collect()))
    # What a refresh of 2022 reads of the history: the added season only.
    refresh.append_season(spark, f"{workdir}/bowling_history", bowling, 2022)
    plan = refresh.totals_through(spark, workdir, "bowling", 2022)._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[([^]]*)", plan)
    assert any("season" in f and "> 2021" in f for f in filters)


def test_training_and_prediction_tables_share_a_folder(spark, data_dir, workdir):
    root = os.path.join(data_dir, "sf0.001")
    for kind, job, year in (("training", feature_tables.training_table, 2021), ("prediction", feature_tables.prediction_table, 2022)):
        rows = job(spark, root, output=workdir)
        stored = spark.read.parquet(f"{workdir}/{kind}_player_ids_{year}.parquet")
        assert stored.count() == rows.count() > 0
