"""Streaming jobs resume from their checkpoints without losing or repeating rows."""

import datetime as dt
import os

from crease.streaming import trips as st
from crease.sources.tables import TRIP_SCHEMA


def _trip(pick, minutes, pu=1, do=2):
    drop = pick + dt.timedelta(minutes=minutes)
    return (1, pick, drop, 1.0, 1.5, 1.0, "N", pu, do, 1, 5.0, 0.0, 6.0)


def _write(spark, folder, name, rows):
    """One Parquet file per arriving batch, written straight into the watched folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    columns = list(zip(*rows))
    types = {"tpep_pickup_datetime": pa.timestamp("us"), "tpep_dropoff_datetime": pa.timestamp("us"),
             "store_and_fwd_flag": pa.string(), "VendorID": pa.int64(), "PULocationID": pa.int64(),
             "DOLocationID": pa.int64(), "payment_type": pa.int64()}
    arrays = [pa.array(col, type=types.get(f.name, pa.float64())) for f, col in zip(TRIP_SCHEMA.fields, columns)]
    pq.write_table(pa.table(arrays, names=[f.name for f in TRIP_SCHEMA.fields]), os.path.join(folder, f"{name}.parquet"))


def test_ingest_resumes_exactly_once(spark, workdir):
    src = os.path.join(workdir, "incoming")
    os.makedirs(src)
    t = dt.datetime(2021, 1, 3, 8, 0)
    first = [_trip(t, 5), _trip(t, 5), _trip(t, 0.5), _trip(t, 90)]  # a repeat, too short, too long
    second = [_trip(t + dt.timedelta(hours=1), 12)]
    sink, ck = os.path.join(workdir, "table"), os.path.join(workdir, "ck")
    _write(spark, src, "part1", first)
    st.start_trip_ingest(spark, src, sink, ck, glob="*.parquet").awaitTermination()
    st.start_trip_ingest(spark, src, sink, ck, glob="*.parquet").awaitTermination()  # restart, nothing new
    assert st.read_ingested(spark, sink).count() == 2
    _write(spark, src, "part2", second)
    st.start_trip_ingest(spark, src, sink, ck, glob="*.parquet").awaitTermination()
    assert sorted(r["duration"] for r in st.read_ingested(spark, sink).collect()) == [5.0, 5.0, 12.0]


def test_pickup_counts_take_late_rows(spark, workdir):
    src = os.path.join(workdir, "incoming")
    os.makedirs(src)
    t = dt.datetime(2021, 1, 3, 8, 15)
    table, ck = os.path.join(workdir, "counts"), os.path.join(workdir, "ck")
    _write(spark, src, "part1", [_trip(t, 5, pu=7), _trip(t + dt.timedelta(hours=5), 5, pu=7)])
    st.start_pickup_counts(spark, src, table, ck, glob="*.parquet").awaitTermination()
    _write(spark, src, "part2", [_trip(t + dt.timedelta(minutes=20), 5, pu=7)])  # hours late
    st.start_pickup_counts(spark, src, table, ck, glob="*.parquet").awaitTermination()
    got = {(r["window_start"], r["n"]) for r in st.read_pickup_counts(spark, table).collect()}
    assert got == {(dt.datetime(2021, 1, 3, 8), 2), (dt.datetime(2021, 1, 3, 13), 1)}


def test_metric_alerts_follow_the_latest_value_once(spark, workdir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from crease.streaming import alerts

    src = os.path.join(workdir, "metrics")
    os.makedirs(src)
    work = os.path.join(workdir, "alerts")
    runs = spark.createDataFrame(
        [("a", "auction-price-scoring", "active"), ("b", "auction-price-scoring", "active"),
         ("c", "auction-price-training", "active")],
        "run_id string, experiment_name string, lifecycle_stage string")
    t = dt.datetime(2023, 5, 1, 12, 0)

    def write(name, rows):
        cols = list(zip(*rows))
        table = pa.table([pa.array(cols[0]), pa.array(cols[1]), pa.array(cols[2], pa.float64()),
                          pa.array(cols[3], pa.int64()), pa.array(cols[4], pa.timestamp("us"))],
                         names=["run_id", "key", "value", "step", "logged_at"])
        pq.write_table(table, os.path.join(src, f"{name}.parquet"))

    write("one", [("a", "hit_rate", 0.30, 0, t), ("b", "hit_rate", 0.90, 0, t), ("c", "hit_rate", 0.1, 0, t)])
    alerts.start_metric_alerts(spark, src, runs, work).awaitTermination()
    assert {r["run_id"] for r in alerts.current_alerts(spark, work).collect()} == {"a"}
    # Late rows: b drops at a later step, a repeats its value, and an older a row arrives.
    write("two", [("b", "hit_rate", 0.20, 1, t), ("a", "hit_rate", 0.30, 0, t),
                  ("a", "hit_rate", 0.95, 0, t - dt.timedelta(days=1))])
    alerts.start_metric_alerts(spark, src, runs, work).awaitTermination()
    alerts.start_metric_alerts(spark, src, runs, work).awaitTermination()  # restart, nothing new
    final = {r["run_id"]: r["hit_rate"] for r in alerts.current_alerts(spark, work).collect()}
    assert final == {"a": 0.30, "b": 0.20}
    delivered = [r["run_id"] for r in spark.read.parquet(os.path.join(work, "alerts")).collect()]
    assert sorted(delivered) == ["a", "b"]


def test_streams_read_tables_stored_as_one_file_or_several(spark, data_dir, workdir):
    from crease.plans import trips as batch
    from crease.streaming import alerts

    single = os.path.join(data_dir, "sf0.001")
    for name in ("trips", "run_metrics", "tracking_runs"):
        spark.read.parquet(f"{single}/{name}.parquet").repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    expected = batch.trip_ingest(spark, single).count()
    assert expected > 0
    for root in (single, workdir):
        assert st.streaming_trip_ingest(spark, root).count() == expected
        counted = st.streaming_pickup_counts(spark, root).groupBy().sum("n").first()[0]
        assert counted == spark.read.parquet(f"{single}/trips.parquet").count()
    found = [sorted(r["run_id"] for r in alerts.streaming_metric_alerts(spark, root).collect()) for root in (single, workdir)]
    assert found[0] and found[0] == found[1]


def test_replayed_alert_batch_delivers_nothing_twice(spark, workdir):
    from crease.streaming import alerts

    low = spark.createDataFrame([("a", 0.1), ("b", 0.9)], "run_id string, hit_rate double")
    for _ in range(2):
        alerts.deliver_alerts(low, 0, workdir, 0.4)
    assert [r["run_id"] for r in spark.read.parquet(f"{workdir}/alerts").collect()] == ["a"]
