"""Remove passages that occur more than once in a corpus, found with suffix arrays.

One suffix array of a large corpus fits no machine, so texts are cut by their content.
Every string of ``length`` bytes has an anchor: the place inside it where a hash of the
next few bytes is smallest.  Equal strings have equal anchors, wherever they stand.  So
all starts with the same anchor form a segment, and only segments with equal anchors
need comparing.

Segments that are equal as a whole are counted.  Of the others one copy each goes to a
task that joins the segments of many anchors, sorts their suffixes and compares
neighbours.  An anchor with very many different segments (the edge of a passage that a
large part of the corpus shares) would be too much for one task; its strings are counted
by a digest instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.bitmaps import bitmap, has_bit
from crease.llm.common import text_column
from crease.llm.suffix_array import repeated_starts
from crease.sources.tables import read_table

LENGTH = 400
# Bytes hashed at a possible anchor.
ANCHOR_BYTES = 64
# Bytes of segments sorted in one task, and different segments of one anchor at most.
TASK_BYTES = 2 << 20
ANCHOR_SEGMENTS = 2000
# Bits of the maps that keep most segments and texts out of a shuffle (16 MB each).
MAP_BITS = 1 << 27
# Longer texts are cut in parts that overlap by ``length - 1`` bytes.
PART_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def _powers(n: int, base: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Segmenter:
    """Cuts texts into runs of starts with the same anchor."""

    def __init__(self, length: int, anchor: int = ANCHOR_BYTES):
        self.length, self.anchor = length, min(anchor, length)
        self.up = self.down = np.zeros(0, dtype=np.uint64)

    def _hashes(self, text: np.ndarray) -> np.ndarray:
        """Hash of the ``anchor`` bytes from each place, from differences of one running sum."""
        n = len(text)
        if len(self.up) < n:
            self.up, self.down = _powers(n, _BASE), _powers(n, pow(_BASE, -1, 1 << 64))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.up[:n], out=sums[1:])
        out = (sums[self.anchor:] - sums[:-self.anchor]) * self.down[:n - self.anchor + 1]
        out ^= out >> np.uint64(31)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(29))

    def cut(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """``(start, number of starts, anchor hash)`` of each segment of one text."""
        for part in range(0, max(1, len(text) - self.length + 1), PART_BYTES):
            data = np.frombuffer(text, dtype=np.uint8)[part:part + PART_BYTES + self.length - 1]
            if len(data) < self.length:
                return
            hashes = self._hashes(data)
            # The smallest (hash, place) in each window, from the minima before and after block borders.
            span = self.length - self.anchor + 1
            keys = (hashes & np.uint64(_MASK << 24 & _MASK)) | np.arange(len(hashes), dtype=np.uint64)
            padded = np.full(-(-len(keys) // span) * span, _MASK, dtype=np.uint64)
            padded[:len(keys)] = keys
            blocks = padded.reshape(-1, span)
            ahead = np.minimum.accumulate(blocks, axis=1).ravel()
            behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
            starts = len(data) - self.length + 1
            anchors = (np.minimum(behind[:starts], ahead[span - 1:span - 1 + starts]) & np.uint64(0xFFFFFF)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(anchors, prepend=-1))
            sizes = np.diff(np.append(cuts, starts))
            found = hashes[anchors[cuts]].view(np.int64)
            yield from zip((cuts + part).tolist(), sizes.tolist(), found.tolist())


def _segments(length: int, with_content: bool):
    """Segments of ``key, text`` rows, with their bytes if asked for."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Segmenter(length)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                keys, texts = (c.to_pylist() for c in whole.slice(at, 500).columns)
                rows: list = []
                for key, text in zip(keys, texts):
                    for start, size, anchor in cutter.cut(text):
                        content = text[start:start + size + length - 1]
                        rows.append((anchor, xxhash.xxh3_128_digest(content), size, content if with_content else key, start))
                anchor, digest, size, other, start = zip(*rows) if rows else ((),) * 5
                columns = [pa.array(anchor, pa.int64()), pa.array(digest, pa.binary()), pa.array(size, pa.int32()), pa.array(other, pa.binary())]
                names = ["anchor", "digest", "size", "content" if with_content else "key"]
                if not with_content:
                    columns, names = [*columns, pa.array(start, pa.int64())], [*names, "start"]
                yield pa.RecordBatch.from_arrays(columns, names=names)
    return apply


def _runs(flags: np.ndarray) -> list[dict]:
    """First and last place of each run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def _compare(length: int):
    """Repeated starts of the segments of one task."""
    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        data = b"".join(rows["content"])
        ends = np.cumsum([len(c) for c in rows["content"]])
        valid = np.ones(len(data), dtype=bool)
        for end in ends:
            valid[max(0, end - length + 1):end] = False
        repeated = repeated_starts(data, valid, length)
        begins = ends - [len(c) for c in rows["content"]]
        runs = [_runs(repeated[a:a + n]) for a, n in zip(begins, rows["size"])]
        return pd.DataFrame({"anchor": rows["anchor"], "digest": rows["digest"], "runs": runs})
    return sort


def compare_segments(contents: DataFrame, length: int, tasks: int) -> DataFrame:
    """Repeated starts of different segments, as ``anchor, digest, runs``.

    Segments with the same anchor meet in one of ``tasks`` sorts, and every sort has a
    partition of its own.  Sorting is long work on few bytes: if partitions were merged up
    to a usual size in bytes, a few tasks would do all of it.
    """
    task = F.pmod(F.xxhash64("anchor"), F.lit(tasks)).cast("int")
    return (contents.withColumn("task", task).repartitionById(tasks, "task").groupBy("task")
            .applyInPandas(_compare(length), "anchor long, digest binary, runs array<struct<first:int,last:int>>"))


def _cut_out(length: int):
    """What is left of texts without the strings that begin in their runs."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, runs in zip(batch["text"], batch["runs"]):
                left, at, removed, spans = [], 0, 0, 0
                for first, last in sorted((r["first"], r["last"]) for r in ([] if runs is None else runs)):
                    end = last + length
                    if first > at or not spans:
                        left.append(text[at:first])
                        spans += 1
                        at = first
                    removed += max(0, end - at)
                    at = max(at, end)
                out.append((removed, spans, b"".join([*left, text[at:]])))
            yield pd.DataFrame(out, columns=["n_removed", "n_spans", "left"]).assign(key=batch["key"])
    return apply


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   anchor_segments: int = ANCHOR_SEGMENTS) -> DataFrame:
    """What is left of each text without strings of ``length`` bytes that occur elsewhere too.

    Texts are UTF-8 bytes and NULL is empty.  Every byte is removed that a string covers
    which also begins at another place, in the same text or another; overlaps count, and
    all strings are judged on the texts as given.  Equal texts remove each other.

    Returns ``<id_col>, n_bytes, n_removed, n_spans, kept_sha256, kept_text``, where
    ``n_spans`` counts the removed runs.  ``kept_sha256`` is the digest of the bytes left;
    in ``kept_text`` a character that lost some of its bytes is replaced.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].alias("id"), text_column(docs, text_col).cast("binary").alias("text"))
    texts = texts.withColumn("key", F.unhex(F.sha2("text", 256)))
    long = texts.where(F.length("text") >= length).select("key", "text")
    segments = long.mapInArrow(_segments(length, False), "anchor long, digest binary, size int, key binary, start long").checkpoint()

    variants = segments.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"))
    per_anchor = (variants.groupBy("anchor").agg(F.count(F.lit(1)).alias("different"), F.min("copies").alias("fewest"))
                  .where("different > 1 and fewest = 1").select("anchor", "different").checkpoint())

    # One copy of each different segment whose anchor has some that are not settled.
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(MAP_BITS))
    open_anchors = bitmap(per_anchor.select(place("anchor").alias("place")), "place", MAP_BITS, stored=True)
    contents = (long.mapInArrow(_segments(length, True), "anchor long, digest binary, size int, content binary")
                .where(has_bit(open_anchors, place("anchor"))).dropDuplicates(["anchor", "digest"])
                .join(per_anchor, "anchor").checkpoint())
    total = contents.agg(F.sum(F.length("content"))).first()[0] or 0
    tasks = max(1, -(-total // TASK_BYTES))
    usual = compare_segments(contents.where(F.col("different") <= anchor_segments).drop("different"), length, tasks)
    crowded = (contents.where(F.col("different") > anchor_segments)
               .select("anchor", "digest", "content", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("at"))
               .select("anchor", "digest", "at", F.unhex(F.md5(F.substring("content", F.col("at") + 1, F.lit(length)))).alias("string")))
    often = crowded.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    crowded = (crowded.join(often, "string").groupBy("anchor", "digest")
               .agg(F.collect_list(F.struct(F.col("at").alias("first"), F.col("at").alias("last"))).alias("runs")))
    copied = variants.where("copies > 1").select("anchor", "digest", F.array(
        F.struct(F.lit(0).alias("first"), (F.col("size") - 1).alias("last"))).alias("runs"))
    repeats = copied.union(usual.union(crowded).where(F.size("runs") > 0))

    runs = (segments.join(repeats, ["anchor", "digest"]).select("key", "start", F.explode("runs").alias("run"))
            .groupBy("key").agg(F.collect_set(F.struct(
                (F.col("start") + F.col("run.first")).alias("first"), (F.col("start") + F.col("run.last")).alias("last"))).alias("runs"))
            .checkpoint())
    touched = bitmap(runs.select(place("key").alias("place")), "place", MAP_BITS, stored=True)
    has_runs = (F.length("text") >= length) & has_bit(touched, place("key"))
    results = (texts.where(has_runs).select("key", "text").dropDuplicates(["key"]).join(runs, "key", "left")
               .mapInPandas(_cut_out(length), "n_removed long, n_spans long, left binary, key binary"))
    # Only texts that may have lost something are shuffled.
    cut = texts.where(has_runs).select("id", "key", F.length("text").alias("n_bytes")).join(results, "key").select(
        "id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("left").cast("string")).alias("kept_text"))
    whole = texts.where(~has_runs).select(
        "id", F.length("text"), F.lit(0).cast("long"), F.lit(0).cast("long"), F.lower(F.hex("key")), F.col("text").cast("string"))
    return cut.union(whole).select(F.col("id").alias(id_col), F.col("n_bytes").cast("long").alias("n_bytes"),
                                   "n_removed", "n_spans", "kept_sha256", "kept_text")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table without its repeated passages."""
    return remove_repeats(read_table(spark, root, "documents"))
