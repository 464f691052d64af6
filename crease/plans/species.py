"""Species classifier: multinomial logistic regression on four flower measurements."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.splits import holdout_split
from crease.session import fresh_path
from crease.sources.tables import read_table

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
INVERSE_STRENGTH = 0.1  # C: inverse strength of the L2 penalty on the summed log-loss


def species_classifier(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Fit on the training four-fifths, report train and validation accuracy.

    Penalty ``||w||^2 / 2`` against ``C`` times the summed log-loss is Spark's
    ``regParam = 1 / (C * n_train)`` on the mean log-loss, unstandardized.
    """
    rows = read_table(spark, root, "specimens").dropna(subset=MEASUREMENTS)
    split = holdout_split(rows, "specimen_id", 0.2, 1).persist()
    n = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    train = split.where(F.col("split") == "train")
    lr = LogisticRegression(family="multinomial", regParam=1.0 / (INVERSE_STRENGTH * max(n.get("train", 1), 1)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=100, tol=1e-6)
    pipeline = Pipeline(stages=[StringIndexer(inputCol="species", outputCol="label"),
                                VectorAssembler(inputCols=MEASUREMENTS, outputCol="features"), lr])
    model = pipeline.fit(train)
    model.write().save(output or fresh_path(spark, "models", "species"))
    scored = model.transform(split).withColumn("hit", (F.col("prediction") == F.col("label")).cast("double"))
    acc = {r["split"]: r["a"] for r in scored.groupBy("split").agg(F.avg("hit").alias("a")).collect()}
    split.unpersist()
    return spark.createDataFrame([(n.get("train", 0), n.get("valid", 0), acc.get("train"), acc.get("valid"))],
                                 "n_train long, n_valid long, train_accuracy double, valid_accuracy double")
