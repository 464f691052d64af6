"""Boosted trip models: route codes without own labels, and models that outlive a move."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from crease.operators.route_means import FOLDS, LEAN, RouteMeans, fit_route_means


def test_codes_by_hand(spark, workdir):
    # Made-up trips: route, zones, minutes and fold.
    data = [("1_2", "1", "2", 10.0, 0), ("1_2", "1", "2", 20.0, 1), ("1_3", "1", "3", 40.0, 1), ("4_2", "4", "2", 30.0, 2)]
    trips = spark.createDataFrame(data, "PU_DO string, PU string, DO string, y double, fold int")
    means = fit_route_means(trips, "y", F.col("fold"))

    def code(pu, do, left_out):
        rest = [r for r in data if r[4] != left_out]
        lean = lambda own, prior: (sum(own) + LEAN * prior) / (len(own) + LEAN)
        whole = sum(r[3] for r in rest) / len(rest)
        zones = (lean([r[3] for r in rest if r[1] == pu], whole) + lean([r[3] for r in rest if r[2] == do], whole)) / 2
        return lean([r[3] for r in rest if r[0] == f"{pu}_{do}"], zones)

    coded = {(r["PU_DO"], r["y"]): r["route_mean"] for r in means.encode(trips, F.col("fold")).collect()}
    assert coded == pytest.approx({(r[0], r[3]): code(r[1], r[2], r[4]) for r in data})
    # A trip's own minutes have no part in its code.
    changed = trips.withColumn("y", F.when(F.col("fold") == 0, F.lit(500.0)).otherwise(F.col("y")))
    again = {r["fold"]: r["route_mean"] for r in fit_route_means(changed, "y", F.col("fold")).encode(changed, F.col("fold")).collect() if r["fold"] == 0}
    assert again[0] == pytest.approx(coded["1_2", 10.0])
    new = spark.createDataFrame([("1_2", "1", "2"), ("4_3", "4", "3"), ("8_9", "8", "9"), (None, None, "2")], "PU_DO string, PU string, DO string")
    means.save(f"{workdir}/codes")
    found = {r["PU_DO"]: r["route_mean"] for r in RouteMeans.load(spark, f"{workdir}/codes").encode(new).collect()}
    assert found["1_2"] == pytest.approx(code("1", "2", None)) and found["8_9"] == pytest.approx(25.0)
    assert found["4_3"] == pytest.approx(((30 + LEAN * 25) / (1 + LEAN) + (40 + LEAN * 25) / (1 + LEAN)) / 2)
    assert len(found) == 4 and FOLDS > 2
