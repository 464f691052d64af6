"""Duplicate removal against brute force on small texts made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.exact_dedup import exact_duplicates, rice_decode, rice_encode
from crease.llm.repeats import compare_segments, remove_repeats
from crease.llm.simhash import near_duplicates, simhash
from crease.llm.suffix_array import suffix_order

SCHEMA = "doc_id long, text string, keep_id string, _text int"  # extra columns with clashing names


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)


def test_rice_codes_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 1000):
        values = np.unique(rng.integers(0, 1 << 40, n))
        assert rice_decode(len(values), *rice_encode(values)).tolist() == values.tolist()


def test_exact_duplicates_match_grouping_by_text(spark):
    texts = ["a b", "a  b", "a\t\nb", "A b", "", None, " ", "é" * 5000, "é" * 5000, "one"] + ["copy"] * 40
    rows = [(100 - i, t) for i, t in enumerate(texts)] + [(None, "one"), (None, "alone"), (7, "twin"), (7, "twin")]
    found = exact_duplicates(frame(spark, rows), rows_per_group=10).collect()
    groups = defaultdict(list)
    for i, t in rows:
        groups[hashlib.sha256(" ".join((" " + (t or "") + " ").replace("\t", " ").split(" ")).encode()).hexdigest()].append(i)
    assert len(found) == len(rows)
    by_digest = defaultdict(list)
    for r in found:
        by_digest[r["text_sha256"]].append(r)
    assert len(by_digest) == 9  # "a b" in three forms, "" and NULL, both long texts, ...
    for same in by_digest.values():
        ids = [r["doc_id"] for r in same if r["doc_id"] is not None]
        assert {r["keep_id"] for r in same} == {min(ids, default=None)}
        assert {r["group_size"] for r in same} == {len(same)}
        assert [r["doc_id"] for r in same if r["kept"]] == [min(ids, default=None)]


def test_suffix_order_matches_sorting():
    rng = random.Random(2)
    for symbols in (b"a", b"ab", b"abcdz", bytes(range(256))):
        for n in (0, 1, 2, 300):
            data = bytes(rng.choice(symbols) for _ in range(n))
            assert suffix_order(data, n).tolist() == sorted(range(n), key=lambda i: data[i:])


def test_suffix_order_leaves_out_suffixes_that_are_not_needed():
    rng = random.Random(6)
    for symbols in (b"a", b"ab", b"abcdz", bytes(range(256))):
        for n, share in ((1, 0), (1, 1), (2, 0.5), (300, 0), (300, 0.02), (300, 0.5), (300, 1)):
            data = bytes(rng.choice(symbols) for _ in range(n))
            wanted = np.array([rng.random() < share for _ in range(n)])
            found = suffix_order(data, n, wanted).tolist()
            assert found == sorted(set(found), key=lambda i: data[i:])
            assert set(np.flatnonzero(wanted)) <= set(found)
            # Any other one is smaller than the suffix before it, which takes its place from it.
            assert all(wanted[i] or (i - 1 in found and data[i:] < data[i - 1:]) for i in found)


def expected_repeats(texts, length):
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        marks = np.zeros(len(t) + 1, dtype=int)
        for i in range(len(t) - length + 1):
            if counts[t[i:i + length]] > 1:
                marks[i] += 1
                marks[i + length] -= 1
        gone = np.cumsum(marks)[:len(t)] > 0
        left = bytes(b for b, g in zip(t, gone) if not g)
        yield int(gone.sum()), int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()), hashlib.sha256(left).hexdigest()


@pytest.mark.parametrize("crowd", [2000, 3])
def test_repeats_match_counting_all_strings(spark, crowd):
    rng = random.Random(3)
    parts = ["".join(rng.choice("abé ") for _ in range(200)) for _ in range(20)]
    rows = [(i, "".join(rng.choice(parts)[rng.randint(0, 99):][:rng.randint(20, 100)] for _ in range(rng.randint(0, 6))))
            for i in range(150)] + [(900, None), (901, "a" * 500), (902, "")]
    found = remove_repeats(frame(spark, rows), length=60, anchor_segments=crowd).collect()
    expected = dict(zip([i for i, _ in rows], expected_repeats([(t or "").encode() for _, t in rows], 60)))
    assert {r["doc_id"]: (r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in found} == expected


def test_segments_are_sorted_in_separate_partitions(spark):
    rows = [(anchor, bytes([copy]), 1, b"%04d" % anchor) for anchor in range(200) for copy in range(2)]
    segments = spark.createDataFrame(rows, "anchor long, digest binary, size int, content binary")
    found = compare_segments(segments, length=4, tasks=20).withColumn("partition", F.spark_partition_id()).collect()
    assert len(found) == 400 and all([(r["first"], r["last"]) for r in row["runs"]] == [(0, 0)] for row in found)
    partition = defaultdict(set)
    for row in found:
        partition[row["anchor"]].add(row["partition"])
    assert all(len(p) == 1 for p in partition.values())
    assert len(set.union(*partition.values())) == 20


def test_simhash_follows_its_definition():
    def plain(text):
        words = text.lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    rng = random.Random(4)
    for n in (0, 1, 3, 4, 5, 700):
        text = " ".join(rng.choice(["One", "two", "É", "x"]) + str(rng.randint(0, 50)) for _ in range(n)).encode()
        assert simhash(text) == plain(text)


def test_near_duplicates_match_comparing_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([3, 80, 600]))]
        for _ in range(rng.randint(1, 6)):
            words[rng.randrange(len(words))] = "changed"
            rows.append((len(rows), " ".join(words)))
    rows += [(9000, None), (9001, ""), (9002, " ")]
    prints = {i: simhash((t or "").encode()) for i, t in rows}
    root = {i: i for i in prints}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    found = near_duplicates(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == {
        i: (f"{p:016x}", find(i)) for i, p in prints.items()}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == remove_repeats(empty).count() == 0
