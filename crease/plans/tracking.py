"""Run-tracking jobs and the registry store used by model training and scoring.

The store is a folder of Parquet tables (``runs``, ``metrics``, ``model_versions``)
below the shared root.  Tables are never updated in place: a promotion writes a new
snapshot of the version table, and readers take the newest snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators import registry as ops
from crease.session import fresh_path
from crease.sources.tables import read_table, stored

PRICE_MODEL_PREFIX = "auction-price-model"
PATIENCE = {"auction-price-training": 15, "trip-duration-training": 25}

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("experiment_name", T.StringType()),
    T.StructField("lifecycle_stage", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()), T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("artifact_uri", T.StringType()),
    T.StructField("params", T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                                       T.StructField("value", T.StringType())]))),
    T.StructField("tags", T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                                     T.StructField("value", T.StringType())]))),
])
METRIC_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("step", T.LongType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])
VERSION_COLUMNS = ["name", "version", "run_id", "current_stage", "creation_time",
                   "last_updated_time", "description", "source"]


class RunStore:
    """Append-only run, metric and model-version tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    @staticmethod
    def new_run_id() -> str:
        return uuid.uuid4().hex

    def log_run(self, experiment: str, params: dict, metrics: dict | list, tags: dict,
                artifact_uri: str | None = None, run_id: str | None = None) -> str:
        """Record one finished run; ``metrics`` is a dict or a list of (key, value, step)."""
        return self.log_runs(experiment, [(params, metrics, tags, artifact_uri, run_id)])[0]

    def log_runs(self, experiment: str, records: list[tuple]) -> list[str]:
        """Record several finished runs in one append per table.

        Each record is ``(params, metrics, tags[, artifact_uri[, run_id]])``.  Appends
        to one folder must not run concurrently, so callers fitting in parallel
        collect their records and log them together.
        """
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        as_list = lambda d: [(str(k), str(v)) for k, v in d.items()]
        runs, rows, ids = [], [], []
        for record in records:
            params, metrics, tags = record[:3]
            artifact_uri = record[3] if len(record) > 3 else None
            run_id = (record[4] if len(record) > 4 else None) or self.new_run_id()
            ids.append(run_id)
            runs.append((run_id, experiment, "active", "FINISHED", now, now,
                         artifact_uri or f"{self.folder}/artifacts/{run_id}", as_list(params), as_list(tags)))
            rows += ([(run_id, k, float(v), 0, now) for k, v in metrics.items()]
                     if isinstance(metrics, dict) else
                     [(run_id, k, float(v), int(st), now) for k, v, st in metrics])
        self.spark.createDataFrame(runs, RUN_SCHEMA).write.mode("append").parquet(f"{self.folder}/runs")
        if rows:
            self.spark.createDataFrame(rows, METRIC_SCHEMA).write.mode("append").parquet(f"{self.folder}/metrics")
        return ids

    def runs(self) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).parquet(f"{self.folder}/runs")

    def metrics(self) -> DataFrame:
        return self.spark.read.schema(METRIC_SCHEMA).parquet(f"{self.folder}/metrics")

    def artifact_uri(self, run_id: str) -> str:
        return f"{self.folder}/artifacts/{run_id}"

    def save_versions(self, versions: DataFrame) -> str:
        """Write a new snapshot of the version table; returns its path."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.folder}/model_versions/snapshot={stamp}"
        versions.select(*VERSION_COLUMNS).write.mode("errorifexists").parquet(path)
        return path

    def versions(self) -> DataFrame | None:
        """The newest snapshot of the version table, or None before the first one."""
        try:
            stored = self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.folder}/model_versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        newest = stored.select(F.max(F.regexp_extract("_metadata.file_path", r"snapshot=([^/]+)", 1))).first()[0]
        return self.spark.read.parquet(f"{self.folder}/model_versions/snapshot={newest}")

    def register(self, versions: DataFrame, runs: DataFrame, name: str, run_id: str) -> DataFrame:
        """Register ``run_id`` under ``name`` as Production and persist the new snapshot.

        Continues from the store's newest snapshot; ``versions`` only starts a store that
        has none.  Only versions whose stage changes get a new time and note.  An unknown
        run is an error and writes nothing.  Returns the snapshot just written (all names).
        """
        if not runs.where(F.col("run_id") == F.lit(run_id)).limit(1).count():
            raise LookupError(f"unknown run {run_id!r}")
        stored = self.versions()
        old = (versions if stored is None else stored).select(*VERSION_COLUMNS)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        time = F.lit(now).cast("timestamp_ntz")
        note = F.lit(f"Promoted to {ops.PRODUCTION} on {now:%Y-%m-%d}")
        before = old.select("name", "version", F.col("current_stage").alias("stage"), "creation_time", "last_updated_time")
        changed = (ops.promote(old, runs, name, run_id, note).join(before, ["name", "version"], "left")
                   .withColumn("last_updated_time", F.when(F.col("stage").eqNullSafe(F.col("current_stage")),
                                                           F.col("last_updated_time")).otherwise(time))
                   .withColumn("creation_time", F.when(F.col("stage").isNull() & F.col("creation_time").isNull(), time)
                               .otherwise(F.col("creation_time"))))
        path = self.save_versions(old.where(~F.col("name").eqNullSafe(F.lit(name))).unionByName(changed.select(*VERSION_COLUMNS)))
        return self.spark.read.parquet(path)


def price_model_name(versions: DataFrame) -> str:
    """The registered price-model name (smallest name with the price-model prefix)."""
    row = (versions.where(F.col("name").startswith(PRICE_MODEL_PREFIX))
           .agg(F.min("name").alias("n")).first())
    return row["n"] if row and row["n"] else PRICE_MODEL_PREFIX


# ---- jobs over a folder of tables -------------------------------------------------

def run_summary(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One summary per run, appended to the run table ``output`` (a new one by default)."""
    summary = ops.run_summary(read_table(spark, root, "tracking_runs"), read_table(spark, root, "run_metrics"))
    if output is None:
        return stored(summary, fresh_path(spark, "run_summaries"))
    summary.write.mode("append").parquet(output)
    return spark.read.schema(summary.schema).parquet(output)


def production_model_review(spark: SparkSession, root: str) -> DataFrame:
    """Each model's Production version beside its best other version by RMSE."""
    return ops.review_production(*(read_table(spark, root, t) for t in ("model_versions", "tracking_runs", "run_metrics")))


def run_search(spark, root, experiment: str = "trip-duration-training", cut: float = 9.0, k: int = 10):
    return ops.search_runs(read_table(spark, root, "tracking_runs"), read_table(spark, root, "run_metrics"),
                           experiment, cut, k)


def early_stopping_rounds(spark, root):
    return ops.early_stopping(read_table(spark, root, "tracking_runs"),
                              read_table(spark, root, "run_metrics"), PATIENCE)


def production_model_lookup(spark, root):
    return ops.latest_versions(read_table(spark, root, "model_versions")).select(
        "name", "current_stage", "version", "run_id", "source")


def registry_consistency_check(spark, root):
    return ops.consistency_problems(read_table(spark, root, "model_versions"),
                                    read_table(spark, root, "tracking_runs"))


def artifact_path_parts(spark, root):
    return ops.artifact_parts(read_table(spark, root, "tracking_runs"))


def prediction_quality_alerts(spark, root, threshold: float = 0.40):
    return ops.quality_alerts(read_table(spark, root, "tracking_runs"),
                              read_table(spark, root, "run_metrics"), threshold)


def latest_training_run(runs: DataFrame, experiment: str = "auction-price-training") -> str | None:
    row = (runs.where((F.col("experiment_name") == experiment) & (F.col("status") == "FINISHED")
                      & (F.col("lifecycle_stage") == "active"))
           .agg(F.max_by("run_id", F.struct("start_time", "run_id")).alias("r")).first())
    return row["r"] if row else None


def model_promotion(spark: SparkSession, root: str, name: str | None = None,
                    run_id: str | None = None, store: str | None = None) -> DataFrame:
    """Versions of ``name`` after promoting ``run_id`` to Production.

    Defaults: the registered price-model name and the latest finished training run.
    The new snapshot (with a dated description) is stored in ``store``, a new folder if
    not given; an unknown run is rejected without writing.
    """
    versions = read_table(spark, root, "model_versions")
    runs = read_table(spark, root, "tracking_runs")
    name = name or price_model_name(versions)
    run_id = run_id or latest_training_run(runs)
    known = run_id is not None and runs.where(F.col("run_id") == F.lit(run_id)).limit(1).count() == 1
    columns = ["name", "version", "run_id", "current_stage", "source"]
    if not known:
        return versions.where("false").select(*columns)
    registry = RunStore(spark, store or fresh_path(spark, "tracking"))
    return registry.register(versions, runs, name, run_id).where(F.col("name") == F.lit(name)).select(*columns)


# ---- DuckDB statements -------------------------------------------------------------

_LATEST_METRIC = """
SELECT run_id, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY step DESC, logged_at DESC, value {tie}) AS rn
  FROM run_metrics WHERE CAST(value AS VARCHAR) NOT IN ('nan', '-nan')) WHERE rn = 1
"""

PREDICTION_QUALITY_ALERTS_SQL = f"""
SELECT m.run_id, m.value AS hit_rate,
       printf('Run %s violated the auction percentage: %.3f', m.run_id, round_even(m.value, 3)) AS message
FROM ({_LATEST_METRIC.format(tie='DESC')}) m
JOIN tracking_runs r ON r.run_id = m.run_id
WHERE m.key = 'hit_rate' AND r.experiment_name = 'auction-price-scoring'
  AND r.lifecycle_stage = 'active' AND m.value < 0.40
"""

RUN_SEARCH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY m.value, r.run_id) AS INTEGER) AS rank, r.run_id,
       m.value AS rmse, r.start_time
FROM tracking_runs r JOIN ({_LATEST_METRIC.format(tie='ASC')}) m ON m.run_id = r.run_id AND m.key = 'rmse'
WHERE r.experiment_name = 'trip-duration-training' AND r.lifecycle_stage = 'active' AND m.value < 9
ORDER BY m.value, r.run_id LIMIT 10
"""

_KV = """(SELECT map_from_entries(list(struct_pack(k := k, v := v)))
          FROM (SELECT e.key AS k, arg_max(e.value, i) AS v
                FROM (SELECT unnest({col}) AS e, unnest(range(len({col}))) AS i) GROUP BY e.key))"""

RUN_SUMMARY_SQL = f"""
WITH m AS ({_LATEST_METRIC.format(tie='DESC')}),
mm AS (SELECT run_id, map_from_entries(list(struct_pack(k := key, v := value))) AS metrics FROM m GROUP BY run_id)
SELECT r.run_id, r.experiment_name, r.status,
       coalesce({_KV.format(col='r.params')}, MAP {{}}) AS params,
       coalesce(mm.metrics, MAP {{}}) AS metrics,
       coalesce({_KV.format(col='r.tags')}, MAP {{}}) AS tags
FROM tracking_runs r LEFT JOIN mm ON mm.run_id = r.run_id
"""

EARLY_STOPPING_ROUNDS_SQL = """
WITH c AS (
  SELECT m.run_id, m.step, min(m.value) AS value,
         any_value(CASE r.experiment_name WHEN 'auction-price-training' THEN 15 ELSE 25 END) AS patience
  FROM run_metrics m JOIN tracking_runs r ON r.run_id = m.run_id
  WHERE m.key = 'validation-rmse' AND CAST(m.value AS VARCHAR) NOT IN ('nan', '-nan')
    AND r.experiment_name IN ('auction-price-training', 'trip-duration-training')
  GROUP BY m.run_id, m.step),
s AS (SELECT *, min({'v': value, 's': step}) OVER (PARTITION BY run_id ORDER BY step
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best FROM c),
p AS (SELECT run_id, count(*) AS n_steps,
        coalesce(min(step) FILTER (WHERE step - best.s >= patience), max(step)) AS stop_step
      FROM s GROUP BY run_id)
SELECT p.run_id, p.n_steps, s.best.s AS best_step, s.best.v AS best_value, p.stop_step
FROM p JOIN s ON s.run_id = p.run_id AND s.step = p.stop_step
"""

PRODUCTION_MODEL_LOOKUP_SQL = """
SELECT name, current_stage, version, run_id, source FROM (
  SELECT *, row_number() OVER (PARTITION BY name, current_stage ORDER BY version DESC) AS rn
  FROM model_versions) WHERE rn = 1
"""

REGISTRY_CONSISTENCY_CHECK_SQL = """
SELECT name, count(*) FILTER (WHERE current_stage = 'Production') AS production_versions,
       count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM tracking_runs)) AS unknown_runs
FROM model_versions GROUP BY name
HAVING count(*) FILTER (WHERE current_stage = 'Production') > 1
    OR count(*) FILTER (WHERE run_id NOT IN (SELECT run_id FROM tracking_runs)) > 0
"""

ARTIFACT_PATH_PARTS_SQL = """
WITH a AS (SELECT run_id, artifact_uri AS u, strpos(artifact_uri, '://') AS p FROM tracking_runs),
b AS (SELECT *, CASE WHEN p > 0 THEN substr(u, p + 3) END AS rest FROM a),
c AS (SELECT run_id,
        CASE WHEN p > 0 THEN split_part(rest, '/', 1) END AS bucket,
        CASE WHEN p > 0 THEN CASE WHEN strpos(rest, '/') > 0 THEN substr(rest, strpos(rest, '/') + 1) END
             ELSE regexp_replace(u, '^/', '') END AS key FROM b)
SELECT run_id, bucket, key, split_part(key, '/', -1) AS file_name,
       TRY_CAST(split_part(split_part(split_part(key, '/', -1), '_', 3), '.', 1) AS INTEGER) AS year
FROM c
"""

APPROX_DISTINCT_EXACT_SQL = """
SELECT season, count(DISTINCT player) AS distinct_players, count(*) AS exact_rows FROM (
  SELECT season, player FROM batting_seasons UNION ALL SELECT season, player FROM bowling_seasons)
GROUP BY season
"""

MODEL_PROMOTION_SQL = """
WITH n AS (SELECT coalesce(min(name), 'auction-price-model') AS name FROM model_versions
           WHERE starts_with(name, 'auction-price-model')),
r AS (SELECT run_id, artifact_uri FROM tracking_runs
      WHERE experiment_name = 'auction-price-training' AND status = 'FINISHED' AND lifecycle_stage = 'active'
      ORDER BY start_time DESC, run_id DESC LIMIT 1)
SELECT v.name, v.version, v.run_id,
       CASE WHEN v.current_stage = 'Production' THEN 'Staging' ELSE v.current_stage END AS current_stage,
       v.source
FROM model_versions v JOIN n ON v.name = n.name WHERE EXISTS (SELECT 1 FROM r)
UNION ALL
SELECT n.name, CAST(coalesce((SELECT max(version) FROM model_versions v WHERE v.name = n.name), 0) + 1 AS INTEGER),
       r.run_id, 'Production', r.artifact_uri || '/model'
FROM n, r
"""
