"""Routes as numbers for tree models: mean durations that no trip has a part in itself.

Most routes have few trips, so a route's own mean would nearly repeat the label.  Trips are
dealt to folds, and each is coded from the other folds only.  A route's mean leans on those
of its two zones, the more so the fewer trips it has; a route without trips has theirs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDS = 5
# Trips that the zones' means count for beside a route's own, and all trips' mean beside a zone's.
LEAN = 5.0
# Codes are broadcast up to this many rows (some 30 MB), else joined.
BROADCAST_CODES = 500_000
WHOLE = -1


def fold_of(*columns: Column) -> Column:
    """A fold number that only depends on the values, so that repeated rows share theirs."""
    return F.pmod(F.xxhash64(*columns), F.lit(FOLDS)).cast("int")


@dataclass
class RouteMeans:
    """``codes`` hold per kind (route or either zone), value and left-out fold the mean; fold -1 leaves out none."""
    codes: DataFrame
    overall: dict[int, float]
    rows: int

    def encode(self, trips: DataFrame, fold: Column | None = None, output: str = "route_mean") -> DataFrame:
        """``trips`` (with ``PU_DO``, ``PU`` and ``DO``) with the code of each one's route.

        Trips that the means were taken from give their ``fold``; new ones do not.
        """
        out = trips.withColumn("_fold", fold if fold is not None else F.lit(WHOLE))
        for kind in ("PU_DO", "PU", "DO"):
            table = self.codes.where(F.col("kind") == kind).select(
                F.col("value").alias(kind), F.col("fold").alias("_fold"), F.col("code").alias(f"_{kind}"))
            out = out.join(F.broadcast(table) if self.rows <= BROADCAST_CODES else table, [kind, "_fold"], "left")
        whole = F.element_at(F.create_map(*(F.lit(x) for pair in self.overall.items() for x in pair)), F.col("_fold"))
        zones = (F.coalesce("_PU", whole) + F.coalesce("_DO", whole)) / 2
        return out.withColumn(output, F.coalesce("_PU_DO", zones)).drop("_fold", "_PU_DO", "_PU", "_DO")

    def save(self, path: str) -> None:
        """Store the codes of new trips; they hold no path, so the folder can be moved."""
        (self.codes.where(F.col("fold") == WHOLE).withColumn("overall", F.lit(self.overall[WHOLE]))
         .write.mode("errorifexists").parquet(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RouteMeans":
        codes = spark.read.parquet(path)
        first = codes.agg(F.first("overall"), F.count(F.lit(1))).first()
        return cls(codes.drop("overall"), {WHOLE: first[0] if first[0] is not None else 0.0}, first[1])


def fit_route_means(trips: DataFrame, label: str, fold: Column) -> RouteMeans:
    """Means of ``label`` per route and zone, over all trips and with each fold left out."""
    rows = trips.select("PU_DO", "PU", "DO", F.col(label).alias("y"), fold.alias("fold"))
    per_fold = {r["fold"]: (r["n"], r["s"]) for r in rows.groupBy("fold").agg(F.count("y").alias("n"), F.sum("y").alias("s")).collect()}
    n, s = (sum(x) for x in zip((0, 0.0), *per_fold.values()))
    folds = [WHOLE, *range(FOLDS)]
    overall = {k: (s - per_fold.get(k, (0, 0.0))[1]) / max(1, n - per_fold.get(k, (0, 0.0))[0]) for k in folds}
    whole = F.element_at(F.create_map(*(F.lit(x) for pair in overall.items() for x in pair)), F.col("fold"))

    def left_out(keys: list[str]) -> DataFrame:
        """Trips and sum of labels per ``keys`` outside each fold."""
        own = rows.groupBy(*keys, F.col("fold").alias("own")).agg(F.count("y").alias("n"), F.sum("y").alias("s"))
        counts = own.withColumn("fold", F.explode(F.array(*map(F.lit, folds))))
        kept = F.col("own") != F.col("fold")
        return counts.groupBy(*keys, "fold").agg(F.sum(F.when(kept, F.col("n")).otherwise(0)).alias("n"),
                                                 F.sum(F.when(kept, F.col("s")).otherwise(0.0)).alias("s"))

    mean = lambda prior: (F.col("s") + LEAN * prior) / (F.col("n") + LEAN)
    zones = {c: left_out([c]).where(F.col(c).isNotNull()).select(c, "fold", mean(whole).alias(f"_{c}")) for c in ("PU", "DO")}
    routes = left_out(["PU_DO", "PU", "DO"]).where(F.col("PU_DO").isNotNull())
    for c, table in zones.items():
        routes = routes.join(table, [c, "fold"])
    codes = [routes.select(F.lit("PU_DO").alias("kind"), F.col("PU_DO").alias("value"), "fold", mean((F.col("_PU") + F.col("_DO")) / 2).alias("code"))]
    codes += [table.select(F.lit(c).alias("kind"), F.col(c).alias("value"), "fold", F.col(f"_{c}").alias("code")) for c, table in zones.items()]
    found = reduce(DataFrame.union, codes).persist()
    return RouteMeans(found, overall, found.count())
