"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

The trie over the distinct 64-bit fingerprints is joined with itself: pairs of
nodes are walked down together, the differing bits add up, and a pair is dropped as
soon as they exceed the budget.  If two fingerprints differ in at most ``k`` bits,
one of their halves differs in at most ``k // 2``; so two tries are walked, one for
each half first, and most pairs end near the root.  The first levels are walked by
Spark, which sends every fingerprint to the pairs of top nodes it can belong to;
the rest of a pair's walk is numpy work in one task.

A task returns a spanning forest of its links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import text_column
from crease.llm.components import connected_components
from crease.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Distinct fingerprints below one top node of the trie, on average.
PRINTS_PER_NODE = 200_000
# Node pairs walked, and fingerprint pairs compared, at a time.
STEP_PAIRS = 1 << 18
HALF = 32


def simhash(text: bytes, words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """Fingerprint of a UTF-8 text: a bit is set if over half the shingle hashes have it.

    A-Z count as lower case, words are split at ASCII white space and shingles count
    as often as they occur.  A shorter text is one shingle; one without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(words, len(tokens)) - 1
    starts, ends = starts[:len(tokens) - span].tolist(), ends[span:].tolist()
    digest = xxhash.xxh64_intdigest
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), 65536):
        part = range(at, min(at + 65536, len(starts)))
        hashes = np.fromiter((digest(line[starts[i]:ends[i]], seed) for i in part), dtype=">u8", count=len(part))
        total += _bit_counts(hashes)
    bits = np.packbits(2 * total > len(starts))
    return int.from_bytes(bits.tobytes(), "big")


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the big-endian ``hashes`` have each bit set.

    Eight one-byte counters are added at once as a 64-bit number, 255 rows at a time.
    """
    lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    return sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)


def _fingerprints(words: int):
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.fromiter((simhash(t.encode(), words) for t in batch["_text"]), dtype=np.uint64, count=len(batch))
            yield pd.DataFrame({"id": batch["id"], "print": prints.view(np.int64)})
    return apply


class Forest:
    """Spanning forest over positions, grown by arrays of links."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, places: np.ndarray) -> np.ndarray:
        roots = self.parent[places]
        while True:
            above = self.parent[roots]
            if np.array_equal(above, roots):
                return roots
            roots = above

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.find(a), self.find(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def trie_links(left: np.ndarray, right: np.ndarray | None, first_budget: int, budget: int) -> Forest:
    """Walk the tries of sorted ``left`` and ``right`` together (``None``: left with itself).

    At most ``first_budget`` bits may differ in the upper half and ``budget`` in all.
    Positions in the returned forest are those of left, then right.
    """
    own = right is None
    prints = left if own else np.concatenate([left, right])
    forest = Forest(len(prints))
    shift = 0 if own else len(left)
    # ones[d][i]: fingerprints before i with bit d set.  Inside a node zeros come first.
    ones = {}
    work = [(0, *(np.array([x]) for x in (0, len(left), shift, len(prints), 0)))]
    while work:
        depth, a0, a1, b0, b1, spent = work.pop()
        if len(a0) > STEP_PAIRS:
            half = len(a0) // 2
            work.append((depth, *(x[:half] for x in (a0, a1, b0, b1, spent))))
            work.append((depth, *(x[half:] for x in (a0, a1, b0, b1, spent))))
            continue
        small = ((a1 - a0) * (b1 - b0) <= 16) | (depth == 64)
        if small.any():
            _compare(prints, forest, first_budget, budget, *(x[small] for x in (a0, a1, b0, b1)))
            a0, a1, b0, b1, spent = (x[~small] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        if depth not in ones:
            bit = (prints >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        count = ones[depth]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = (a0 == b0) & (a1 == b1)
        pairs = [(a0, am, b0, bm, spent, None), (am, a1, bm, b1, spent, None),
                 (a0, am, bm, b1, spent + 1, None), (am, a1, b0, bm, spent + 1, ~same)]
        parts = []
        limit = first_budget if depth < HALF else budget
        for *node, mask in pairs:
            keep = (node[0] < node[1]) & (node[2] < node[3]) & (node[4] <= limit)
            if mask is not None:
                keep &= mask
            parts.append([x[keep] for x in node])
        work.append((depth + 1, *(np.concatenate(x) for x in zip(*parts))))
    return forest


def _compare(prints, forest, first_budget, budget, a0, a1, b0, b1) -> None:
    """Link the close fingerprints of small node pairs, a bounded number at a time."""
    sizes = (a1 - a0) * (b1 - b0)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + STEP_PAIRS, side="right")))
        part = slice(start, stop)
        node = np.repeat(np.arange(start, stop), sizes[part])
        place = np.arange(len(node)) - np.repeat(ends[part] - sizes[part] - done, sizes[part])
        width = (b1 - b0)[node]
        a, b = a0[node] + place // width, b0[node] + place % width
        differ = prints[a] ^ prints[b]
        close = (np.bitwise_count(differ) <= budget) & (np.bitwise_count(differ >> np.uint64(HALF)) <= first_budget)
        forest.link(a[close], b[close])
        start = stop


def _pair_links(budget: int):
    def walk(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        half_first, low, high = int(key[0]), int(key[1]), int(key[2])
        prints = rows["turned"].to_numpy().view(np.uint64)
        upper = rows["upper"].to_numpy()
        first = budget // 2 if half_first == 0 else budget - budget // 2 - 1
        left = np.sort(prints[~upper])
        if low == high:
            nodes = left
            forest = trie_links(left, None, first, budget)
        else:
            right = np.sort(prints[upper])
            nodes = np.concatenate([left, right])
            forest = trie_links(left, right, first, budget)
        places = np.arange(len(nodes))
        roots = forest.find(places)
        linked = roots != places
        if half_first:
            nodes = (nodes << np.uint64(HALF)) | (nodes >> np.uint64(HALF))
        return pd.DataFrame({"a": nodes[places[linked]].view(np.int64), "b": nodes[roots[linked]].view(np.int64)})
    return walk


def close_links(prints: DataFrame, n: int, budget: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all of the ``n`` distinct ``print`` values within ``budget`` bits."""
    bits = min(16, max(4, (n // PRINTS_PER_NODE).bit_length()))
    tries = []
    for half_first, first in ((0, budget // 2), (1, budget - budget // 2 - 1)):
        if first < 0:
            continue
        turned = F.col("print") if not half_first else F.expr(
            "shiftleft(print, 32) | shiftrightunsigned(print, 32)")
        masks = [sum(1 << b for b in c) for k in range(first + 1) for c in combinations(range(bits), k)]
        top = F.shiftrightunsigned("turned", 64 - bits).cast("int")
        tries.append(
            prints.select(turned.alias("turned")).withColumn("top", top)
            .withColumn("mask", F.explode(F.array(*map(F.lit, masks))))
            .withColumn("other", F.expr("top ^ mask"))
            .select(F.lit(half_first).alias("trie"), F.least("top", "other").alias("low"),
                    F.greatest("top", "other").alias("high"), (F.col("top") > F.col("other")).alias("upper"), "turned"))
    sent = tries[0] if len(tries) == 1 else tries[0].union(tries[1])
    return sent.groupBy("trie", "low", "high").applyInPandas(_pair_links(budget), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = SHINGLE_WORDS, budget: int = MAX_BITS) -> DataFrame:
    """One row per document with its fingerprint and its group of near-duplicates.

    Documents link when their fingerprints differ in at most ``budget`` bits; groups
    are connected by links.  NULL counts as the empty text, whose fingerprint is zero
    and links like any other.  ``component_id`` is the smallest id in the group (NULL
    if none of its documents has an id).  Repeated ids and other columns do not matter.

    Returns ``<id_col>, fingerprint, component_id``.
    """
    source = docs.select(docs[id_col].alias("id"), text_column(docs, text_col))
    kind = docs.schema[id_col].dataType.simpleString()
    marked = source.mapInPandas(_fingerprints(words), f"id {kind}, print long").checkpoint()
    distinct = marked.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(close_links(distinct.select("print"), distinct.count(), budget))
    placed = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.select("print", "root").join(least, "root").select("print", "component_id")
    return marked.join(groups, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, root, "documents"))
