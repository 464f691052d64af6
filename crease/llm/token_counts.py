"""Token counts of whole texts, however long a single text is.

Encoding a huge text at once takes many times its size in memory.  Long texts are
therefore encoded in overlapping chunks.  Two neighbouring chunks are joined at a
character boundary in their overlap that both of them split and that no piece of the
vocabulary could ever span: no merge crosses such a boundary, so the tokens on either side
are those of the whole text.  If an overlap has none, it is widened, in the end to the
whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crease.llm.common import slices, text_column
from crease.llm.pieces import BPE, BYTE, MARK, NORMAL, USER_DEFINED, default_model
from crease.sources.tables import read_table

# Characters of a chunk, and by how many two chunks overlap at first.
CHUNK = 32_768
OVERLAP = 64
# Documents with more tokens do not fit a training sequence.
TOKEN_LIMIT = 4096


class TokenCounter:
    """Counts the tokens that the SentencePiece library gives for a text."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as protobuf

        self.coder = SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        proto = protobuf.ModelProto.FromString(model)
        rules, kinds = proto.normalizer_spec, {p.type for p in proto.pieces}
        # Chunks can be joined where tokens stand for the characters of the text one by one.
        self.divisible = (proto.trainer_spec.model_type == BPE and BYTE in kinds and USER_DEFINED not in kinds
                          and rules.add_dummy_prefix and rules.escape_whitespaces
                          and not rules.precompiled_charsmap and not rules.remove_extra_whitespaces)
        normal = [p.piece for p in proto.pieces if p.type == NORMAL]
        self.pairs = {piece[i:i + 2] for piece in normal for i in range(len(piece) - 1)}
        # Characters that a token ends: of a character's bytes the first one counts.
        self.widths = np.array([int(int(p.piece[3:5], 16) & 0xC0 != 0x80) if p.type == BYTE else len(p.piece)
                                for p in proto.pieces])

    def ends(self, text: str, start: int, end: int) -> np.ndarray:
        """Where in ``text`` the tokens of its part from ``start`` to ``end`` end."""
        ids = np.array(self.coder.encode(text[start:end]), dtype=np.int64)
        # The marker that the library puts in front is no character of the text.
        return np.cumsum(self.widths[ids]) + start - 1

    def boundaries(self, text: str, start: int, end: int) -> list[int]:
        """Boundaries after ``start`` and before ``end`` that no piece spans."""
        part = text[start:end].replace(" ", MARK)
        return [start + i for i in range(1, len(part)) if part[i - 1:i + 1] not in self.pairs]

    def count_long(self, text: str) -> int:
        """Tokens of a text that is encoded in chunks."""
        counted, done = 0, -1  # tokens that end up to ``done`` are counted
        start, end = 0, self.chunk
        ends = self.ends(text, start, end)
        while end < len(text):
            overlap, shared = self.overlap, None
            while shared is None and (begin := end - overlap) > max(start, done):
                proven = self.boundaries(text, begin, end)
                if proven:
                    following = self.ends(text, begin, end + self.chunk)
                    shared = next((p for p in proven if p in ends and p in following), None)
                overlap *= 2
            if shared is None:  # nowhere to cut: the chunk itself grows
                end = start + 2 * (end - start)
                ends = self.ends(text, start, end)
                continue
            counted += int(((ends > done) & (ends <= shared)).sum())
            start, end, done, ends = begin, end + self.chunk, shared, following
        return counted + int((ends > done).sum())

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        out = np.zeros(len(texts), dtype=np.int64)
        long = [i for i, t in enumerate(texts) if self.divisible and len(t) > self.chunk]
        for i in long:
            out[i] = self.count_long(texts[i])
        short = np.setdiff1d(np.arange(len(texts)), long)
        out[short] = [len(ids) for ids in self.coder.encode([texts[i] for i in short], num_threads=1)]
        return out


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = TOKEN_LIMIT, chunk: int = CHUNK) -> DataFrame:
    """``<id_col>, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``model`` is a serialized SentencePiece model; begin and end markers do not count, and
    their names inside a text are plain text.  NULL counts as the empty text, which has no
    token.  Rows that repeat or lack an id get a row of their own; other columns are ignored.
    """
    source = docs.select(docs[id_col], text_column(docs, text_col))
    names = [id_col, "n_bytes", "n_tokens", "over_limit"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model, chunk)
        for batch in batches:
            texts = batch.column(1)
            sizes = texts.cast(pa.binary()).to_pylist()
            counts = [counter.count(texts.slice(a, b - a).to_pylist()) for a, b in slices(sizes)]
            n_tokens = np.concatenate([np.zeros(0, dtype=np.int64), *counts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, sizes)), pa.int64()), pa.array(n_tokens), pa.array(n_tokens > limit)],
                names=names)

    return source.mapInArrow(count, T.StructType([
        source.schema[0], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType())]))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(read_table(spark, root, "documents"), default_model())
