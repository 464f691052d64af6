"""Prepare a training corpus from the ``documents`` table in five stages.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is stored as
Parquet and read again as the next stage's documents.  Every stage but the last returns the
documents' own columns unchanged, whatever their names.  As a ``doc_id`` may be missing or
repeat, stages tell rows apart by a key column of their own.  The first stage adds it under
a name that is free and marks it in the schema, by which the others find it.

NULL counts as the empty text, and empty texts are texts like any other: the quality rules
drop them for having too few words, and a stage used alone treats them as copies of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import exact_dedup, mixing, pieces, quality, simhash
from crease.session import fresh_path
from crease.sources.tables import read_table

# Marks the key column in the schema's metadata, which Parquet files keep.
ROW_KEY = "corpus_row_key"


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules; the classifier learns from ``labels``."""
    model = quality.train_quality(docs, read_table(spark, root, "labels"))
    good = quality.keep_good_rows(docs, model)
    return good if row_key(good) else add_row_key(good)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    rows, key = _keyed(spark, docs)
    found = exact_dedup.exact_duplicates(rows, carry=[key])
    return rows.join(found.where("not kept").select(key), key, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    rows, key = _keyed(spark, docs)
    found = simhash.near_duplicates(rows, id_col=key).select(F.col(key).alias("row"), "component_id")
    ids = rows.select(F.col(key).alias("row"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row"))
    stays = found.join(ids, "row").groupBy("component_id").agg(first.alias("first")).select(F.col("first.row").alias(key))
    return rows.join(stays, key, "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, stored in the order in which training reads the mixed sources."""
    rows, key = _keyed(spark, docs)
    sized = rows.select(F.col(key).alias("row"), "doc_id", "source", F.length("text").alias("chars"))
    slots = mixing.mix_sources(sized, mixing.source_weights(docs), size_col="chars", carry=["row"])
    slot = free_name(rows, "slot")
    placed = rows.join(slots.select(F.col("row").alias(key), F.col("slot").alias(slot)), key)
    return placed.orderBy(slot, F.xxhash64("doc_id")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with its id, language and source."""
    return pieces.encode_texts(docs, pieces.default_model(), carry=["doc_id", "lang", "source"])


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def row_key(docs: DataFrame) -> str | None:
    """The column that an earlier stage marked as the rows' key."""
    return next((f.name for f in docs.schema.fields if f.metadata.get(ROW_KEY)), None)


def add_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row; it lasts once the rows are stored."""
    name = free_name(docs, "row_key")
    return docs.withColumn(name, F.monotonically_increasing_id()).withMetadata(name, {ROW_KEY: True})


def _keyed(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a stored key for each row, and the key's name."""
    if row_key(docs) is None:
        path = fresh_path(spark, "corpus", "rows")
        add_row_key(docs).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs, row_key(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the whole ``documents`` table; returns the last one's rows."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
