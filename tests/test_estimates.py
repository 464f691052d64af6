"""Sketch-based answers stay within their stated error of the exact ones."""

import os

from crease.plans import trips
from crease.testing import duckdb_rows


def test_duration_quantiles_rank_within_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    dur = "(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60000000.0"
    _, rows = duckdb_rows(root, f"SELECT PULocationID, list_sort(list({dur})) FROM trips "
                                f"WHERE {dur} BETWEEN 1 AND 60 GROUP BY 1", ["trips"])
    sorted_by_zone = {z: v for z, v in rows}
    for r in trips.approx_duration_quantiles(spark, root).collect():
        values = sorted_by_zone[r["PULocationID"]]
        n = len(values)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo = sum(1 for v in values if v < est)
            hi = sum(1 for v in values if v <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
