"""The corpus pipeline on documents whose ids repeat or are missing."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def texts(n, seed=4):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(3000)]
    return [" ".join(rng.choice(words) for _ in range(120)) for _ in range(n)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def odd_rows():
    """Repeated rows, different texts with one id, and copies without id."""
    a, b, c, d, e, f = texts(6)
    return [(1, a), (1, a), (2, a), (3, b), (3, c), (4, c), (None, d), (None, d), (None, e), (5, e), (6, f)]


def test_one_copy_of_every_text_stays(spark):
    docs = frame(spark, odd_rows())
    a, b, c, d, e, f = texts(6)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        left = stage(spark, docs, "")
        assert left.columns == docs.columns
        assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter(
            [(1, a), (3, b), (3, c), (None, d), (5, e), (6, f)])


def test_whole_pipeline_keeps_every_text(spark, workdir):
    rows = odd_rows()
    frame(spark, rows).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    found = corpus_pipeline.run(spark, workdir)
    assert Counter(r["doc_id"] for r in found.collect()) == Counter([1, 3, 3, None, 5, 6])


def test_extra_columns_pass_unchanged(spark, workdir):
    """Documents may bring columns that stages use themselves, with repeated values."""
    rows = [(i, t, "en", "web", len(t), 7, "a", i, "b") for i, t in odd_rows()]
    docs = spark.createDataFrame(rows, SCHEMA + ", row_key long, slot string, row long, component_id string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")
    a, b, c, d, e, f = texts(6)
    left = [(1, a), (3, b), (3, c), (None, d), (5, e), (6, f)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        alone = stage(spark, docs, workdir)
        assert set(docs.columns) <= set(alone.columns)
        kept = Counter((r["doc_id"], r["text"]) for r in alone.collect())
        assert kept == Counter(left if "dedup" in name else odd_rows())
    docs.write.parquet(f"{workdir}/documents.parquet")
    stored = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, stored, workdir).write.parquet(f"{workdir}/{name}")
        stored = spark.read.parquet(f"{workdir}/{name}")
    assert Counter(map(tuple, stored.select(docs.columns).collect())) == Counter(
        r for r in set(rows) if (r[0], r[1]) in left)


def test_empty_table_and_learned_labels(spark, workdir):
    good = texts(80)
    # Made-up junk: the same words behind symbols.
    junk = [" ".join(f"#{w}$%" for w in t.split()) for t in texts(80, seed=9)]
    frame(spark, [*enumerate(good), *enumerate(junk, 100), (500, None), (501, "")]).write.parquet(f"{workdir}/a/documents.parquet")
    frame(spark, []).write.parquet(f"{workdir}/b/documents.parquet")
    for folder in "ab":
        spark.createDataFrame([(i, int(i < 100)) for i in [*range(60), *range(100, 160)]], "doc_id long, quality int").write.parquet(
            f"{workdir}/{folder}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, f"{workdir}/a").collect()}
    assert len(kept & set(range(80))) >= 78 and len(kept - set(range(80))) <= 2
    assert corpus_pipeline.run(spark, f"{workdir}/b").count() == 0
