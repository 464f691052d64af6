"""Streaming quality alerts over logged metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.operators.registry import alert_rows
from crease.plans.tracking import METRIC_SCHEMA
from crease.session import fresh_path
from crease.sources.tables import read_table, watched_path
from crease.streaming import upsert

SCORING_EXPERIMENT = "auction-price-scoring"


def start_metric_alerts(spark: SparkSession, folder: str, runs: DataFrame, work: str,
                        threshold: float = 0.40, glob: str = "*.parquet",
                        available_now: bool = True) -> StreamingQuery:
    """Keep each active scoring run's latest hit rate and deliver alerts once.

    The latest value per run (greatest step, then latest ``logged_at``, then
    greatest value) is streaming state, so late, repeated or out-of-order rows
    update it.  After each micro-batch the changed runs are upserted into
    ``<work>/latest``; a run newly below ``threshold`` is appended to
    ``<work>/alerts`` unless an earlier batch already delivered it.
    """
    scoring = runs.where((F.col("experiment_name") == SCORING_EXPERIMENT)
                         & (F.col("lifecycle_stage") == "active")).select("run_id")
    metrics = (spark.readStream.schema(METRIC_SCHEMA).option("pathGlobFilter", glob).parquet(folder)
               .where((F.col("key") == "hit_rate") & ~F.isnan("value") & F.col("value").isNotNull())
               .join(scoring, "run_id", "left_semi"))
    latest = metrics.groupBy("run_id").agg(F.max(F.struct("step", "logged_at", "value")).alias("m")).select(
        "run_id", F.col("m.value").alias("hit_rate"))

    writer = (latest.writeStream.outputMode("update").option("checkpointLocation", f"{work}/checkpoint")
              .foreachBatch(lambda rows, batch_id: deliver_alerts(rows, batch_id, work, threshold)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def deliver_alerts(rows: DataFrame, batch_id: int, work: str, threshold: float) -> None:
    """Store the changed runs of one micro-batch and deliver the alerts not delivered before."""
    spark = rows.sparkSession
    upsert.write_batch(rows, f"{work}/latest", batch_id)
    fresh = alert_rows(rows, threshold)
    try:
        # An earlier attempt of this batch counts too: a replay delivers nothing twice.
        sent = spark.read.parquet(f"{work}/alerts").select("run_id")
        fresh = fresh.join(sent, "run_id", "left_anti")
    except Exception as exc:  # no alert delivered yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
    upsert.write_batch(fresh, f"{work}/alerts", batch_id)


def current_alerts(spark: SparkSession, work: str, threshold: float = 0.40) -> DataFrame:
    """Alerts implied by the latest hit rate of every run seen so far."""
    return alert_rows(upsert.read_latest(spark, f"{work}/latest", ["run_id"]), threshold)


def streaming_metric_alerts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the metric table, stop, resume from the checkpoint, and return the alerts."""
    work = folder or fresh_path(spark, "streaming", "metric_alerts")
    runs = read_table(spark, root, "tracking_runs")
    for _ in range(2):
        start_metric_alerts(spark, watched_path(root, "run_metrics"), runs, work).awaitTermination()
    return current_alerts(spark, work)
