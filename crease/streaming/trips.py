"""Streaming trip jobs over a folder where trip files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.operators import trips as ops
from crease.session import fresh_path
from crease.sources.tables import TRIP_SCHEMA, watched_path
from crease.streaming import upsert

CLEAN_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
                 "PU_DO", "trip_distance", "duration"]


def trip_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TRIP_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_trip_ingest(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                      glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Clean arriving trip files into a Parquet table partitioned by pickup month.

    The file sink commits each micro-batch in its metadata log together with the
    checkpointed source offsets, so every input row lands exactly once.
    """
    cleaned = ops.clean_trips(trip_stream(spark, folder, glob, max_files_per_trigger)).withColumn(
        "pickup_month", F.date_format(ops.PICKUP, "yyyy-MM"))
    writer = (cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .partitionBy("pickup_month").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


INGESTED_SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                   "PULocationID string, DOLocationID string, PU_DO string, trip_distance double, "
                   "duration double, pickup_month string")


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """Committed rows of the ingest sink (the sink's log hides partial writes)."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(sink).select(*CLEAN_COLUMNS)


def start_pickup_counts(spark: SparkSession, folder: str, table: str, checkpoint: str,
                        glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Hourly pickup counts per zone, upserted into ``table`` after every micro-batch.

    No watermark: a row arriving hours late still updates its window.  The state is
    one count per (hour, zone).
    """
    stream = trip_stream(spark, folder, glob, max_files_per_trigger)
    counts = (stream.groupBy(F.window(ops.PICKUP, "1 hour").start.alias("window_start"), "PULocationID")
              .agg(F.count(F.lit(1)).alias("n")))
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: upsert.write_batch(rows, table, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_pickup_counts(spark: SparkSession, table: str) -> DataFrame:
    return upsert.read_latest(spark, table, ["window_start", "PULocationID"]).select(
        "window_start", "PULocationID", "n")


def _run_twice(start) -> None:
    """Run a query to the end of its input, stop it, and restart it from its checkpoint."""
    for _ in range(2):
        query = start()
        query.awaitTermination()


def streaming_trip_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Ingest the trip table as a stream, stop, resume from the checkpoint, return the table."""
    work = folder or fresh_path(spark, "streaming", "trip_ingest")
    _run_twice(lambda: start_trip_ingest(spark, watched_path(root, "trips"), f"{work}/table", f"{work}/checkpoint"))
    return read_ingested(spark, f"{work}/table")


def streaming_pickup_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    work = folder or fresh_path(spark, "streaming", "pickup_counts")
    _run_twice(lambda: start_pickup_counts(spark, watched_path(root, "trips"), f"{work}/table", f"{work}/checkpoint"))
    return read_pickup_counts(spark, f"{work}/table")
