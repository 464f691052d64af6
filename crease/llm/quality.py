"""Quality rules: exact text counts, then a calibrated n-gram classifier.

The classifier is a logistic regression on hashed n-grams: the share of each
three-byte sequence and of each word in a text.  It is trained on labelled rows,
its scores are turned into probabilities on rows it was not fitted to, and texts are
scored in Arrow batches.  A text is kept if its probability of being good reaches a
fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.common import joined, slices, text_column
from crease.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5
# Labelled rows the classifier is fitted to at most, chosen by a hash of their id;
# one in four of them calibrates the probabilities.
TRAINING_ROWS = 2000
# Hash buckets of three-byte sequences, and as many again for words.
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS

SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def text_counts(text: bytes) -> tuple[int, int, int]:
    """Words, repeated lines and repeated words of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), len(lines) - len(set(lines)), repeated_words(words)


def _class_table(members: np.ndarray | bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[np.frombuffer(members, dtype=np.uint8) if isinstance(members, bytes) else members] = 1
    return table


_IS_SPACE = _class_table(b" \t\n\v\f\r")
_IS_SYMBOL = _class_table(SYMBOLS)
# Code points start at every byte that does not continue one.
_IS_WORD_CHAR = _class_table(np.array([b for b in range(256) if b & 0xC0 != 0x80])) - _IS_SPACE


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """Hash bucket of the three bytes that start at each position (line feeds at the end)."""
    wide = np.concatenate([data, np.full(2, 10, dtype=np.uint8)]).astype(np.uint32)
    grams = wide[:-2] | (wide[1:-1] << np.uint32(8)) | (wide[2:] << np.uint32(16))
    return (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def word_buckets(words: list[bytes]) -> np.ndarray:
    """Hash bucket of each word."""
    return np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) & (BUCKETS - 1)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero feature places and values: shares of byte sequences, then of words."""
    shares = []
    for buckets in (gram_buckets(joined([text])[0]), word_buckets(text.split())):
        counts = np.bincount(buckets, minlength=BUCKETS)
        shares.append(counts / max(1, len(buckets)))
    x = np.concatenate(shares)
    places = np.flatnonzero(x)
    return places, x[places]


@dataclass
class QualityModel:
    """Weights per bucket and the line that turns scores into probabilities."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        scores = np.zeros(len(texts))
        for start, end in slices(texts):
            data, offsets = joined(texts[start:end])
            sums = np.add.reduceat(self.weights[gram_buckets(data)], offsets[:-1])
            scores[start:end] = sums / np.diff(offsets)
        words = self.weights[BUCKETS:]
        for i, text in enumerate(texts):
            tokens = text.split()
            if tokens:
                scores[i] += words[word_buckets(tokens)].mean()
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.offset, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps; returns weights and intercept."""
    rate = 4 / (1 + float(np.einsum("ij,ij->i", x, x).max()))
    w = ahead = np.zeros(x.shape[1] + 1, dtype=np.float32)
    for step in range(steps):
        error = (1 / (1 + np.exp(-np.clip(x @ ahead[:-1] + ahead[-1], -30, 30))) - y).astype(np.float32) / len(y)
        slope = np.append(error @ x + penalty * ahead[:-1], error.sum())
        new = (ahead - rate * slope).astype(np.float32)
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    return w[:-1], float(w[-1])


def fit_quality(rows: list, penalty: float = 1e-7, steps: int = 400) -> QualityModel | None:
    """Fit and calibrate on rows of ``places, shares, good``; None unless both labels occur."""
    good = np.array([r.good for r in rows], dtype=np.float64)
    held = np.arange(len(rows)) % 4 == 3
    if len(set(good[~held])) < 2 or len(set(good[held])) < 2:
        return None
    x = np.zeros((len(rows), 2 * BUCKETS), dtype=np.float32)
    for i, row in enumerate(rows):
        x[i, np.frombuffer(row.places, np.uint16)] = np.frombuffer(row.shares, np.float32)
    spread = np.sqrt((x.var(axis=0) + 1e-7) * x.shape[1])
    centre = x.mean(axis=0)
    x -= centre
    x /= spread
    w, _ = _logistic(x[~held], good[~held], penalty, steps)
    weights = w / spread
    scores = x @ w + float(centre @ weights)
    scale = scores[held].std() + 1e-9
    slope, offset = _logistic((scores[held, None] - scores[held].mean()) / scale, good[held], 1e-2, 500)
    slope = float(slope[0] / scale)
    return QualityModel(weights.astype(np.float64), slope, offset - slope * float(scores[held].mean()))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """Train on at most ``max_rows`` labelled documents, the first by a hash of their id.

    Labels without id or value are ignored; an id with several labels counts once, with
    the smallest.
    """
    chosen = (labels.where(labels[id_col].isNotNull() & labels[label_col].isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(docs[id_col].alias("id"), text_column(docs, text_col))
    # At most ``max_rows`` small rows are broadcast.
    labelled = texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"])

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(t.encode()) for t in batch["_text"]]
            yield pd.DataFrame({"id": batch["id"], "good": batch["good"].astype("int32"),
                                "places": [p.astype(np.uint16).tobytes() for p, _ in found],
                                "shares": [v.astype(np.float32).tobytes() for _, v in found]})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = labelled.mapInPandas(extract, f"id {kind}, good int, places binary, shares binary").collect()
    return fit_quality(sorted(rows, key=lambda r: crc32(str(r.id).encode())))


def quality_verdicts(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = KEEP_PROBABILITY, carry: list[str] | None = None) -> DataFrame:
    """Counts, base rules and the classifier's verdict for every document.

    Words are runs without ASCII white space; NULL counts as the empty text.  A text
    fails the base rules with fewer than 50 words, or if over half its words lie in
    three-word windows that occur twice or more.  Without a model only the base rules
    decide.  ``carry`` names columns of ``docs`` to return unchanged in front.

    Returns ``<id_col>, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, probability``.
    """
    front = carry if carry is not None else [id_col]
    # A text that is returned anyway is sent only once.
    at = front.index(text_col) if text_col in front and isinstance(docs.schema[text_col].dataType, T.StringType) else len(front)
    source = docs.select(*(docs[c] for c in front), *([text_column(docs, text_col, "text_to_judge")] if at == len(front) else []))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(at).to_pylist()]
            counts = np.array([text_counts(t) for t in texts], dtype=np.int64).reshape(-1, 3)
            chars, symbols = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
            for start, end in slices(texts):
                data, offsets = joined(texts[start:end])
                chars[start:end] = np.add.reduceat(_IS_WORD_CHAR[data], offsets[:-1])
                symbols[start:end] = np.add.reduceat(_IS_SYMBOL[data], offsets[:-1])
            n_words, n_lines, n_repeat = counts.T
            failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
            good = np.ones(len(texts)) if model is None else model.probabilities(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(front)],
                 *map(pa.array, (n_words, chars, symbols, n_lines, n_repeat, failed, ~failed & (good >= threshold), good))],
                names=out.names)

    out = T.StructType([*source.schema.fields[:len(front)], *T._parse_datatype_string(
        f"{COUNT_COLUMNS}, base_failed boolean, kept boolean, probability double").fields])
    return source.mapInArrow(judge, out)


def keep_good_rows(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, unchanged."""
    judged = quality_verdicts(docs, model, id_col, text_col, carry=docs.columns)
    return judged.toDF(*(f"c{i}" for i in range(len(judged.columns)))).where(
        f"c{len(judged.columns) - 2}").select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts of the whole ``documents`` table, trained on ``labels``."""
    docs = read_table(spark, root, "documents")
    return quality_verdicts(docs, train_quality(docs, read_table(spark, root, "labels")))
