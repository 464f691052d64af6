"""Queries over experiment-tracking tables: runs, logged metrics and registered
model versions.

``tracking_runs`` holds one row per run with ``params`` and ``tags`` as key/value
lists; ``run_metrics`` one row per logged value; ``model_versions`` one row per
registered version and stage.  Metric selection per run and key is an aggregate
(``first_by``), so a run that logged millions of values is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.scalars import year_token
from crease.operators.ranking import asc, desc, first_by

PRODUCTION, STAGING = "Production", "Staging"


def kv_map(entries: str) -> Column:
    """A map from a list of key/value structs; for a repeated key the last entry wins."""
    return F.expr(
        f"map_from_entries(filter({entries}, (e, i) -> NOT exists("
        f"slice({entries}, i + 2, greatest(size({entries}), 1)), x -> x.key = e.key)))")


def latest_metric_values(metrics: DataFrame, keys: list[str] | None = None,
                         tie: str = "greatest") -> DataFrame:
    """One value per ``(run_id, key)``: greatest step, then latest ``logged_at``, then
    the greatest (or smallest, ``tie='smallest'``) value; NaN values are skipped."""
    rows = metrics.where(~F.isnan("value") & F.col("value").isNotNull())
    if keys:
        rows = rows.where(F.col("key").isin(keys))
    value_order = desc("value") if tie == "greatest" else asc("value")
    return first_by(rows.select("run_id", "key", "value", "step", "logged_at"),
                    ["run_id", "key"], [desc("step"), desc("logged_at"), value_order],
                    ["value", "step", "logged_at"])


def run_summary(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every run with its params, tags and the latest value of each logged metric."""
    latest = latest_metric_values(metrics).join(runs.select("run_id"), "run_id", "left_semi")
    per_run = latest.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("metrics"))
    empty = F.create_map().cast("map<string,double>")
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "experiment_name", "status",
                    kv_map("params").alias("params"),
                    F.coalesce("metrics", empty).alias("metrics"),
                    kv_map("tags").alias("tags")))


def search_runs(runs: DataFrame, metrics: DataFrame, experiment: str,
                cut: float = 9.0, k: int = 10) -> DataFrame:
    """The ``k`` active runs of ``experiment`` with the smallest RMSE below ``cut``."""
    rmse = latest_metric_values(metrics, ["rmse"], tie="smallest").select(
        "run_id", F.col("value").alias("rmse"))
    candidates = (runs.where((F.col("experiment_name") == experiment) & (F.col("lifecycle_stage") == "active"))
                  .select("run_id", "start_time").join(rmse, "run_id")
                  .where(F.col("rmse") < F.lit(cut)))
    best = candidates.orderBy("rmse", "run_id").limit(k)
    # The window spans only the k rows the limit kept.
    return best.select(F.row_number().over(Window.orderBy("rmse", "run_id")).alias("rank"),
                       "run_id", "rmse", "start_time")


def stopping_rounds(curves: DataFrame, patience: Column) -> DataFrame:
    """Best and stopping step of each run's per-step validation curve.

    ``curves`` has ``run_id, step, value`` (one value per step).  Scanning steps
    upward, the best step is the lowest value so far (earliest on ties); the run
    stops at the first step at least ``patience`` steps after its best so far,
    else at its last step.
    """
    w = Window.partitionBy("run_id").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    scanned = curves.withColumn("_best", F.min(F.struct("value", "step")).over(w))
    stop = (F.col("step") - F.col("_best.step")) >= patience
    per_run = scanned.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.min(F.when(stop, F.col("step"))).alias("_first_stop"),
        F.max("step").alias("_last"))
    stops = per_run.select("run_id", "n_steps", F.coalesce("_first_stop", "_last").alias("stop_step"))
    at_stop = scanned.join(stops, "run_id").where(F.col("step") == F.col("stop_step"))
    return at_stop.select("run_id", "n_steps", F.col("_best.step").alias("best_step"),
                          F.col("_best.value").alias("best_value"), "stop_step")


def early_stopping(runs: DataFrame, metrics: DataFrame, patience_by_experiment: dict[str, int],
                   key: str = "validation-rmse") -> DataFrame:
    pat = F.create_map(*[x for e, p in patience_by_experiment.items() for x in (F.lit(e), F.lit(p))])
    wanted = runs.where(F.col("experiment_name").isin(list(patience_by_experiment))).select(
        "run_id", pat[F.col("experiment_name")].alias("patience"))
    curves = (metrics.where((F.col("key") == key) & ~F.isnan("value") & F.col("value").isNotNull())
              .groupBy("run_id", "step").agg(F.min("value").alias("value"))
              .join(wanted, "run_id"))
    return stopping_rounds(curves, F.col("patience"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per ``(name, current_stage)``, the version with the greatest number."""
    return first_by(versions, ["name", "current_stage"], [desc("version")], ["version", "run_id", "source"])


def promote(versions: DataFrame, runs: DataFrame, name: str, run_id: str,
            description: Column | None = None) -> DataFrame:
    """All versions of ``name`` after registering ``run_id`` as a new Production version.

    The previous Production versions move to Staging.  An unknown ``run_id`` yields
    no rows (the request is rejected).  The new row's ``source`` is the run's
    artifact location plus ``/model``.
    """
    run = (runs.where(F.col("run_id") == F.lit(run_id)).select("run_id", "artifact_uri").limit(1)
           .withColumn("name", F.lit(name)))
    existing = versions.where(F.col("name") == F.lit(name))
    top = existing.groupBy("name").agg((F.max("version") + 1).alias("next_version"))
    new_row = run.join(top, "name", "left").select(
        "name", F.coalesce("next_version", F.lit(1)).cast("int").alias("version"), "run_id",
        F.lit(PRODUCTION).alias("current_stage"),
        F.concat("artifact_uri", F.lit("/model")).alias("source"),
        (description if description is not None else F.lit(None).cast("string")).alias("description"))
    demoted = existing.select(
        "name", "version", "run_id",
        F.when(F.col("current_stage") == PRODUCTION, F.lit(STAGING))
        .otherwise(F.col("current_stage")).alias("current_stage"),
        "source", "description")
    # Rejecting an unknown run: the semi-join keeps the old versions only when the run exists.
    gated = demoted.join(run.select(F.lit(name).alias("name")), "name", "left_semi")
    return gated.unionByName(new_row)


def review_production(versions: DataFrame, runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per name with a Production version: that version's RMSE and the best other version's."""
    rmse = latest_metric_values(metrics, ["rmse"], tie="smallest").join(runs.select("run_id").distinct(), "run_id", "left_semi")
    scored = versions.select("name", "version", "run_id", "current_stage").join(
        rmse.select("run_id", F.col("value").alias("rmse")), "run_id", "left")
    current = first_by(scored.where(F.col("current_stage") == PRODUCTION), ["name"], [desc("version")], ["version", "rmse"])
    current = current.select("name", F.col("version").alias("production_version"), F.col("rmse").alias("production_rmse"))
    others = scored.where("rmse IS NOT NULL").join(current.select("name", "production_version"), "name").where(
        "version <> production_version")
    best = first_by(others, ["name"], [asc("rmse"), desc("version")], ["version", "rmse"])
    return (current.join(best.select("name", F.col("version").alias("best_version"), F.col("rmse").alias("best_rmse")),
                         "name", "left")
            .withColumn("gain", F.col("production_rmse") - F.col("best_rmse")))


def consistency_problems(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Names with several Production versions or versions pointing at unknown runs."""
    known = runs.select(F.col("run_id").alias("_known")).distinct()
    checked = versions.join(known, versions["run_id"] == known["_known"], "left")
    per_name = checked.groupBy("name").agg(
        F.count(F.when(F.col("current_stage") == PRODUCTION, 1)).alias("production_versions"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_runs"))
    return per_name.where((F.col("production_versions") > 1) | (F.col("unknown_runs") > 0))


def artifact_parts(runs: DataFrame) -> DataFrame:
    uri = F.col("artifact_uri")
    sep = F.instr(uri, "://")
    rest = uri.substr(sep + 3, F.lit(1 << 30))
    slash = F.instr(rest, "/")
    key = (F.when(sep > 0, F.when(slash > 0, rest.substr(slash + 1, F.lit(1 << 30))))
           .otherwise(F.regexp_replace(uri, "^/", "")))
    file_name = F.substring_index(key, "/", -1)
    return runs.select(
        "run_id",
        F.when(sep > 0, F.substring_index(rest, "/", 1)).alias("bucket"),
        key.alias("key"), file_name.alias("file_name"), year_token(file_name).alias("year"))


def quality_alerts(runs: DataFrame, metrics: DataFrame, threshold: float = 0.40,
                   experiment: str = "auction-price-scoring", key: str = "hit_rate") -> DataFrame:
    """Scoring runs whose latest hit rate is strictly below ``threshold``."""
    scoring = runs.where((F.col("experiment_name") == experiment) & (F.col("lifecycle_stage") == "active"))
    rates = latest_metric_values(metrics, [key]).join(scoring.select("run_id"), "run_id", "left_semi")
    return alert_rows(rates.select("run_id", F.col("value").alias("hit_rate")), threshold)


def alert_rows(rates: DataFrame, threshold: float) -> DataFrame:
    message = F.format_string("Run %s violated the auction percentage: %.3f",
                              F.col("run_id"), F.bround("hit_rate", 3))
    return rates.where(F.col("hit_rate") < F.lit(threshold)).select("run_id", "hit_rate", message.alias("message"))
