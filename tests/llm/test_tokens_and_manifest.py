"""Token counts, tokenizer alignment and the dataset manifest against plain versions, on rows made up for the tests."""

import random
from collections import Counter
from glob import glob
from hashlib import sha256

import pytest
from pyarrow import parquet

from crease.llm import alignment, manifest, token_counts
from crease.llm.pieces import default_model
from crease.sources.tables import stored

CLASHING = "doc_id long, text string, digest string, n_tokens string, tree string"


def texts(n, seed=5):
    rng = random.Random(seed)
    parts = ["the ", "river", " stone", "s", "\n", "  ", "東京", "😀", "é", "\t", "12", "-", "=", "<s>", "<|endoftext|>", "▁", "\0", "a", "b "]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 300))) for _ in range(n)]


def odd_texts():
    return [None, "", " ", "x", "=" * 700, " " * 400, "ab" * 300, "東" * 200, "one text", "one text"]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in rows], CLASHING)


# ---- token counts ------------------------------------------------------------------------

@pytest.mark.parametrize("chunk, overlap", [(20, 2), (90, 4), (333, 16)])
def test_joined_chunks_count_as_whole_texts(chunk, overlap):
    counter = token_counts.TokenCounter(default_model(), chunk, overlap)
    given = texts(150) + [t or "" for t in odd_texts()]
    assert counter.count(given).tolist() == [len(ids) for ids in counter.coder.encode(given)]


def test_counts_of_odd_rows(spark):
    from sentencepiece import SentencePieceProcessor

    given = [*enumerate(texts(20) + odd_texts()), (3, "again"), (None, "no id")]
    coder = SentencePieceProcessor(model_proto=default_model())
    wanted = [(i, len((t or "").encode()), len(coder.encode(t or "")), len(coder.encode(t or "")) > 50) for i, t in given]
    found = token_counts.count_tokens(frame(spark, given), default_model(), limit=50, chunk=100)
    assert Counter(map(tuple, found.collect())) == Counter(wanted)
    assert token_counts.count_tokens(frame(spark, []), default_model()).count() == 0


# ---- alignment ---------------------------------------------------------------------------

def aligned_by_hand(rows):
    """All results from a comparison of every token with every other one of its text."""
    coder = alignment.Aligner(alignment.default_byte_level(), default_model())
    counts, found = Counter(), []
    for i, text in rows:
        spans = []
        for ids, meanings in zip((coder.first.encode(f" {text}", add_special_tokens=False).ids, coder.second.encode(text or "")), coder.meanings):
            at, own = 0, []
            for token in ids:
                size = len(meanings[token].as_py())
                own.append((token, at, at + size))
                at += size
            spans.append(own)
            if not text or b"".join(meanings[x].as_py() for x in ids) != f" {text}".encode():
                spans = [[], []]
                break
        a, b = spans
        links = [(x, y) for x, start, end in a for y, first, last in b if first < end and start < last]
        groups, start = [], 0
        for end in sorted({e for *_, e in a} & {e for *_, e in b}):
            groups.append("|".join(",".join(str(x) for x, _, e in own if start < e <= end) for own in spans))
            start = end
        counts.update(links)
        found.append((i, len(a), len(b), len(groups), links, sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(most.get(y, 0), n)
    return Counter((i, a, b, groups, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), digest)
                   for i, a, b, groups, links, digest in found)


def test_alignment_equals_plain_comparison(spark):
    rows = [*enumerate(texts(60) + odd_texts()), (3, "again"), (None, "no id")]
    docs = frame(spark, rows).repartition(4)
    for block_bytes in (2000, 1 << 24):
        found = alignment.align_tokenizers(docs, alignment.default_byte_level(), default_model(), block_bytes=block_bytes)
        assert Counter(map(tuple, found.collect())) == aligned_by_hand(rows)
    assert alignment.align_tokenizers(frame(spark, []), alignment.default_byte_level(), default_model()).count() == 0


def test_large_rows_are_stored_one_by_one(spark, workdir):
    kept = stored(spark.range(9).coalesce(1), f"{workdir}/rows", group_rows=1)
    file, = glob(f"{workdir}/rows/*.parquet")
    assert kept.count() == 9 and parquet.ParquetFile(file).num_row_groups == 9


# ---- manifest ----------------------------------------------------------------------------

def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_by_hand(nodes, fanout):
    """Root, and for each leaf the siblings left and right of its path."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), fanout)
        for start in starts:
            run = nodes[start:start + fanout]
            for place, leaves in enumerate(below[start:start + fanout]):
                for leaf in leaves:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
        nodes = [digest(*nodes[i:i + fanout]) for i in starts]
        below = [sum(below[i:i + fanout], []) for i in starts]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3, 5])
@pytest.mark.parametrize("leaves", [1, 2, 3, 7, 8, 9, 26, 40])
def test_positions_are_those_of_a_postorder_walk(leaves, fanout):
    height = manifest._height(leaves, fanout)
    counts, walked = manifest.widths(leaves, height, fanout), []

    def walk(level, index):
        if level:
            for child in range(index * fanout, min((index + 1) * fanout, counts[level - 1])):
                walk(level - 1, child)
        walked.append((level, index))

    walk(height, 0)
    assert [manifest.position(level, index, counts, fanout) for level, index in walked] == list(range(sum(counts)))


@pytest.mark.parametrize("fanout, layers", [(2, 12), (2, 2), (3, 1)])
def test_manifest_equals_plain_trees(spark, fanout, layers):
    # Texts that were changed after their publication, every fifth; rows repeat and lack ids and groups.
    rows = [(i % 40 if i % 11 else None, ["de", "en", "en", None, "zz"][i % 5 if i < 70 else 1], t, f"{t}!" if i % 5 == 2 else t)
            for i, t in enumerate([*texts(70), *odd_texts(), *odd_texts()])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, got string, digest string")
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda r, text: digest(field(r[0]), field(text))
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row, row[2]), leaf(row, row[3])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    # A row that did not change comes first among equal ones.
    trees = [(sorted(groups[n], key=lambda r: (*r[:3], r[2] != r[3], r[3])), n) for n in names]
    built = [tree_by_hand([r[2] for r in own], fanout) for own, _ in trees]
    root, above = tree_by_hand([subroot for subroot, _ in built], fanout)
    wanted = Counter()
    for (own, _), (subroot, paths), path in zip(trees, built, above):
        for (has_id, i, published, received), steps in zip(own, paths):
            folded = received
            for left, right in [*steps, *path]:
                folded = digest(left, folded, right)
            proof = "".join(a + b for a, b in [*steps, *path])
            wanted[(i if has_id else None, published, subroot, root, proof, folded, folded == root)] += 1
    found = manifest.verify_rows(docs, ["doc_id", "text"], received={"text": "got"}, fanout=fanout, layers=layers)
    assert Counter(map(tuple, found.collect())) == wanted
    assert {r["verified"] for r in found.collect()} == {True, False}
    assert manifest.verify_rows(docs.limit(0), ["text"]).count() == 0
