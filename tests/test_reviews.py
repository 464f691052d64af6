"""Production models beside better ones, and trips scored by a saved model, worked out on small rows."""

import datetime as dt
import os
import shutil

import pytest

from crease.operators.registry import review_production


def test_production_models_beside_better_ones(spark):
    day = lambda n: dt.datetime(2021, 1, n)
    versions = [("a", 1, "r1", "Production"), ("a", 2, "r2", "Production"), ("a", 3, "r3", "None"), ("a", 4, "r4", "Archived"), ("a", 5, "gone", "None"),
                ("b", 1, "r5", "Production"), ("c", 1, "r1", "Staging"), ("d", 1, "gone", "Production"), ("d", 2, "r1", "None")]
    metrics = [("r1", "rmse", 1.0, 0, day(1)), ("r2", "rmse", 9.0, 0, day(2)), ("r2", "rmse", 5.0, 1, day(1)), ("r2", "other", 0.1, 2, day(3)),
               ("r3", "rmse", 2.0, 0, day(1)), ("r3", "rmse", 0.5, 0, day(2)), ("r4", "rmse", 0.5, 0, day(1)), ("r4", "rmse", float("nan"), 3, day(1)),
               ("gone", "rmse", 0.01, 0, day(1))]
    found = review_production(
        spark.createDataFrame(versions, "name string, version int, run_id string, current_stage string"),
        spark.createDataFrame([(f"r{i}",) for i in range(1, 6)], "run_id string"),
        spark.createDataFrame(metrics, "run_id string, key string, value double, step long, logged_at timestamp_ntz"))
    assert {tuple(r) for r in found.collect()} == {("a", 2, 5.0, 4, 0.5, 4.5), ("b", 1, None, None, None, None), ("d", 1, None, 2, 1.0, None)}
