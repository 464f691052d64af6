"""Align the tokens of two tokenizers over a corpus: byte-level BPE and SentencePiece.

Both split every text fully.  Where both have a token end and both next tokens begin with
a space, the text is cut into windows, mostly words, which repeat.  A window is known by
the ids of its tokens, so each different one is aligned once per block of texts.  Which
tokens belong together over the whole corpus follows from pair counts: every block asks
for the totals of its own different pairs only.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.llm.common import one_list, slices, text_column
from crease.llm.pieces import BYTE, MARK, default_model
from crease.session import fresh_path
from crease.sources.tables import read_table, stored

# Added to the ids of the second tokenizer where both stand in one key.
SECOND = 1 << 24
# A block ends after this many bytes of text or different windows.
BLOCK_BYTES = 3 << 20
# Bytes of text that are split at a time; their tokens take several times as much.
SLICE_BYTES = 1 << 20
BLOCK_WINDOWS = 1_000_000

RESULTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes, in order, for the
    characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


# How byte-level vocabularies cut a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def by_ranks(byte_level: str):
    """The same tokenizer in the tiktoken library, which is three times as fast; None if it has no such form.

    There, of two merges the one with the smaller id comes first.
    """
    import tiktoken

    spec = json.loads(byte_level)
    vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
    codes = byte_characters()
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    cut = spec["pre_tokenizer"] or {}
    if (spec["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex")
            or merged != sorted(set(merged)) or min(merged, default=256) < 256 or any(vocabulary.get(c, 256) > 255 for c in codes)):
        return None
    special = {t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(codes[c] for c in name): i for name, i in vocabulary.items() if i not in special}
    return tiktoken.Encoding("byte_level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; the runs end at ``ends``."""
    upto = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends]
    return np.diff(upto, prepend=0)


class Aligner:
    """Splits texts with both tokenizers and aligns their windows."""

    def __init__(self, byte_level: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as protobuf

        self.byte_level, self.fast = byte_level, by_ranks(byte_level)
        self.second = SentencePieceProcessor(model_proto=model)
        codes = byte_characters()
        spec = json.loads(byte_level)
        listed = {i: name for name, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        names = [listed.get(i, "") for i in range(max(listed) + 1)]
        first = [bytes(codes[c] for c in n) if all(c in codes for c in n) else n.encode() for n in names]
        second = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(MARK, " ").encode()
                  for p in protobuf.ModelProto.FromString(model).pieces]
        self.meanings = [pa.array(m, pa.large_binary()) for m in (first, second)]
        self.sizes = [np.array(list(map(len, m))) for m in (first, second)]
        self.opens = [np.array([x.startswith(b" ") for x in m]) for m in (first, second)]
        self.ids = max(len(first), len(second))
        self.names = pa.array([f"{i}{end}".encode() for end in ",|;" for i in range(self.ids)], pa.large_binary())
        self.forget()

    def forget(self) -> None:
        """Start a new block: no window is known."""
        self.known: dict[bytes, int] = {}
        self.texts: list[bytes] = []
        self.n_groups: list[np.ndarray] = []
        self.n_links: list[np.ndarray] = []
        self.pairs: list[np.ndarray] = []

    @cached_property
    def first(self):
        """The byte-level tokenizer itself, built when the faster form cannot be used."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.byte_level)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_first(self, text: str) -> np.ndarray | list[int]:
        """The ids that the byte-level tokenizer gives for ``text``."""
        if self.fast is not None:
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # white space of about a million characters
                pass
        return self.first.encode(text, add_special_tokens=False).ids

    def split(self, texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Which texts both tokenizers spell in full, and of these the ids and where each text's end."""
        wanted = pa.array([b" " + t.encode() for t in texts], pa.large_binary())
        found = [[self.encode_first(" " + t) for t in texts], self.second.encode(texts, num_threads=1)]
        good, out = np.array([t != "" for t in texts], dtype=bool), []
        for meanings, lists in zip(self.meanings, found):
            ids = np.concatenate([np.zeros(0, dtype=np.int32), *(np.array(x, dtype=np.int32) for x in lists)])
            counts = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
            _, offsets, data = meanings.take(pa.array(ids)).buffers()
            cuts = np.frombuffer(offsets, dtype=np.int64)[np.concatenate([[0], np.cumsum(counts)])]
            spelled = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(cuts), data])
            good &= pc.equal(spelled, wanted).to_numpy(zero_copy_only=False)
            out.append((ids, counts))
        return good, [(ids[np.repeat(good, n)], np.cumsum(n[good])) for ids, n in out]

    def windows(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Where the windows of the ids ``a`` and ``b`` of the same texts end in ``a``, and their id tuples."""
        shared, i, j = np.intersect1d(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), True, True)
        cut = np.append(self.opens[0][a], True)[i + 1] & np.append(self.opens[1][b], True)[j + 1]
        a_ends, b_ends = i[cut] + 1, j[cut] + 1
        both = np.empty(len(a) + len(b), dtype=np.int32)
        both[np.arange(len(a)) + np.repeat(np.append(0, b_ends[:-1]), np.diff(a_ends, prepend=0))] = a
        both[np.arange(len(b)) + np.repeat(a_ends, np.diff(b_ends, prepend=0))] = b + SECOND
        offsets = np.append(0, a_ends + b_ends).astype(np.int64) * both.itemsize
        return a_ends, pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(a_ends), [None, pa.py_buffer(offsets), pa.py_buffer(both)])

    def learn(self, keys: list[bytes]) -> None:
        """Align windows, given as id tuples, that are not known yet."""
        ids = np.frombuffer(b"".join(keys), dtype=np.int32)
        second = ids >= SECOND
        a, b = ids[~second], ids[second] - SECOND
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        upto = np.cumsum([len(k) // ids.itemsize for k in keys])
        window_ends = b_ends[np.cumsum(second)[upto - 1] - 1]

        # Between two neighbouring token ends lies exactly one overlap of two tokens.
        ends = np.union1d(a_ends, b_ends)
        pairs = a[np.searchsorted(a_ends, ends)].astype(np.int64) << 32 | b[np.searchsorted(b_ends, ends)]
        groups = np.intersect1d(a_ends, b_ends, True)
        link_ends, group_ends = (np.searchsorted(x, window_ends, "right") for x in (ends, groups))

        # The tokens in the order in which they are written: per group the first ones, then the second ones.
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        a_upto, b_upto = np.searchsorted(a_ends, groups, "right"), np.searchsorted(b_ends, groups, "right")
        order = np.empty(len(ids), dtype=np.int64)
        order[np.arange(len(a)) + np.append(0, b_upto)[a_group]] = a + self.ids * (a_ends == groups[a_group])
        order[np.arange(len(b)) + a_upto[b_group]] = b + 2 * self.ids * (b_ends == groups[b_group])
        _, offsets, data = self.names.take(pa.array(order)).buffers()
        data, cuts = data.to_pybytes(), np.frombuffer(offsets, dtype=np.int64)[np.append(0, upto)].tolist()

        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))
        self.texts += [data[x:y] for x, y in zip(cuts, cuts[1:])]
        self.n_groups.append(np.diff(group_ends, prepend=0))
        self.n_links.append(np.diff(link_ends, prepend=0))
        self.pairs.append(pairs)

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray]:
        """Counts and digest of each text, and all their windows by number."""
        good, ((a, a_ends), (b, b_ends)) = self.split(texts)
        counts = {c: np.zeros(len(texts), dtype=np.int64) for c in [*RESULTS, "n_windows"]}
        digests = np.full(len(texts), "", dtype=object)
        if not len(a):
            return counts, digests.tolist(), np.zeros(0, dtype=np.int32)
        window_ends, keys = self.windows(a, b)
        keys = keys.dictionary_encode()
        different, places = keys.dictionary.to_pylist(), keys.indices.to_numpy()
        if new := [k for k in different if k not in self.known]:
            self.learn(new)
        numbers = np.array([self.known[k] for k in different], dtype=np.int32)
        _, offsets, data = pa.array([self.texts[n] for n in numbers], pa.large_binary()).take(pa.array(places)).buffers()
        ends = np.searchsorted(window_ends, a_ends, "right")
        data, cuts = memoryview(data), np.frombuffer(offsets, dtype=np.int64)[np.append(0, ends)]
        digests[good] = [sha256(data[x:y - 1]).hexdigest() for x, y in zip(cuts, cuts[1:])]
        sequence = numbers[places]
        self.n_groups, self.n_links = [np.concatenate(self.n_groups)], [np.concatenate(self.n_links)]
        for name, values in zip([*RESULTS, "n_windows"], (
                np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0), sums(self.n_groups[0][sequence], ends),
                sums(self.n_links[0][sequence], ends), np.diff(ends, prepend=0))):
            counts[name][good] = values
        return counts, digests.tolist(), sequence

    def block(self, sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Different pairs with their links in ``sequence``; each window's pairs, and where they end."""
        ends = np.cumsum(np.concatenate([np.zeros(0, dtype=np.int64), *self.n_links]))
        pairs, places = np.unique(np.concatenate([np.zeros(0, dtype=np.int64), *self.pairs]), return_inverse=True)
        used = np.repeat(np.bincount(sequence, minlength=len(ends)), np.diff(ends, prepend=0))
        links = np.bincount(places, weights=used, minlength=len(pairs)).astype(np.int64)
        return pairs, links, places.astype(np.int32), ends


def _blocks(byte_level: str, model: bytes, names: list[str], block_bytes: int):
    """Rows of texts become one row per block."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, size, done = Aligner(byte_level, model), 0, []
        number = TaskContext.get().partitionId() << 32

        def finished() -> pa.RecordBatch:
            sequence = np.concatenate([d[3] for d in done])
            pairs, links, places, ends = aligner.block(sequence)
            columns = [pa.array([number]), one_list(pa.concat_arrays([d[0] for d in done]))]
            columns += [one_list(pa.array(np.concatenate([d[1][c] for d in done]))) for c in [*RESULTS, "n_windows"]]
            columns += [one_list(pa.array([x for d in done for x in d[2]], pa.string()))]
            columns += [one_list(pa.array(x)) for x in (sequence, pairs, links, places, ends)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        for batch in batches:
            sizes = batch.column(1).cast(pa.binary()).to_pylist()
            for start, end in slices(sizes, SLICE_BYTES):
                part = batch.slice(start, end - start)
                done.append((part.column(0), *aligner.align(part.column(1).to_pylist())))
                size += sum(map(len, sizes[start:end]))
                if size >= block_bytes or len(aligner.known) >= BLOCK_WINDOWS:
                    yield finished()
                    aligner.forget()
                    number, size, done = number + 1, 0, []
        if done:
            yield finished()

    return align


def _finish(names: list[str]):
    """Rows of a block's texts, given the corpus-wide counts of its pairs."""
    def finish(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        row = {c: blocks.column(c)[0].values for c in blocks.column_names if c != "block"}
        column = lambda c: totals.column(c).to_numpy()
        order = np.lexsort((column("b"), column("a")))
        places, ends = row["places"].to_numpy(), row["ends"].to_numpy()
        sequence, upto = row["sequence"].to_numpy(), np.cumsum(row["n_windows"].to_numpy())
        per_text = [pa.array(sums(sums(column(c)[order][places], ends)[sequence], upto)) for c in ("best", "count")]
        return pa.Table.from_arrays([row["ids"], *(row[c] for c in RESULTS), *per_text, row["digests"]], names=names)

    return finish


def align_tokenizers(docs: DataFrame, byte_level: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of a byte-level BPE (``byte_level``, its JSON) and a SentencePiece model meet in each text.

    Both read the text with a space in front.  Tokens that overlap are linked; where a token
    of each ends, a group ends.  Per row: tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``; ``n_best``, the links whose pair of ids has the most links in the corpus of
    all pairs with the same second id (ties included); ``count_sum``, the corpus-wide links of
    each link's pair, added up; ``groups_sha256``, the digest of the ids as
    ``a1,a2|b1;a3|b2,b3``.  NULL and empty texts, and those that a tokenizer cannot spell
    byte for byte, have no tokens: zeros and an empty digest.  Every row gets a row of its
    own, also where ids repeat or are missing; other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(docs[id_col].alias("ids"), text_column(docs, text_col))
    kinds = {"ids": source.schema[0].dataType, **dict.fromkeys([*RESULTS, "n_windows"], T.LongType()), "digests": T.StringType(),
             "sequence": T.IntegerType(), "pairs": T.LongType(), "links": T.LongType(), "places": T.IntegerType(), "ends": T.LongType()}
    schema = T.StructType([T.StructField("block", T.LongType()), *(T.StructField(c, T.ArrayType(t)) for c, t in kinds.items())])
    blocks = stored(source.mapInArrow(_blocks(byte_level, model, schema.names, block_bytes), schema), fresh_path(spark, "alignment"), group_rows=1)

    # The different pairs of each block, one row each.  The alias makes the block's number a column
    # of its own, so that the result can meet ``blocks`` again.
    asked = blocks.select("block", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select(
        F.col("block").alias("block"), F.shiftright("x.pairs", 32).cast("int").alias("a"), F.col("x.pairs").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"), "x.links")
    counts = asked.groupBy("a", "b").agg(F.sum("links").alias("count"))
    # At most one row per entry of the second vocabulary.
    most = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most")))
    totals = counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    answers = asked.select("block", "a", "b").join(totals, ["a", "b"])

    out = T.StructType([T.StructField(id_col, kinds["ids"]), *(T.StructField(c, T.LongType()) for c in [*RESULTS, "n_best", "count_sum"]),
                        T.StructField("groups_sha256", T.StringType())])
    return (blocks.drop("pairs", "links").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_finish(out.names), out))


def default_byte_level() -> str:
    """The tokenizer ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of both default tokenizers over the whole ``documents`` table."""
    return align_tokenizers(read_table(spark, root, "documents"), default_byte_level(), default_model())
