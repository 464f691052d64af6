"""Encode and decode texts with a SentencePiece model through the tokenizers library.

The model file is parsed and rebuilt: normaliser, space marker, pieces with their
scores (unigram) or their merges (BPE) and byte fallback.  If no piece crosses from a
word into the next space, texts are split there and each different word of a batch is
encoded once; this gives the same ids, and most words repeat.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crease.llm.common import slices, text_column
from crease.sources.tables import read_table

MARK = "▁"
# Piece types of the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
# Words encoded as one text.
WORDS_PER_TEXT = 2000
# Bytes of text encoded at a time; the library needs many times as much for their tokens.
BATCH_BYTES = 2 << 20
# Texts decoded at a time to compare them; their pieces take several times their size.
DECODED_TEXTS = 250

# Texts on which a rebuilt model must agree with the SentencePiece library.
PROBES = ["", " ", "plain words", "  two  spaces ", "line\nbreak\ttab", "naïve façade 東京 😀", "▁mark", "a\u0000b",
          "1234567890", "x" * 300, "ÀÉî ﬁ ½", "trailing  "]


def build_tokenizer(model: bytes):
    """The tokenizers-library form of a serialized SentencePiece model."""
    from sentencepiece import sentencepiece_model_pb2 as protobuf
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    proto = protobuf.ModelProto.FromString(model)
    pieces, rules = proto.pieces, proto.normalizer_spec
    kind = proto.trainer_spec.model_type
    if kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models are supported")
    if proto.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces:
        raise ValueError("the space marker must stand before words")
    if any(p.type == USER_DEFINED for p in pieces):
        raise ValueError("user-defined pieces are not supported")
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    fallback = any(p.type == BYTE for p in pieces)
    if kind == UNIGRAM:
        # Pieces that text must not match get a name no text can contain.
        usable = [(p.piece if p.type in (NORMAL, BYTE, UNKNOWN) else f"\n{i}\n", p.score) for i, p in enumerate(pieces)]
        core = models.Unigram(usable, unk_id=unknown, byte_fallback=fallback)
    else:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        normal = {p.piece for p in pieces if p.type == NORMAL}
        merges = []
        for piece in sorted(normal, key=lambda x: (-pieces[ids[x]].score, ids[x])):
            halves = [(piece[:i], piece[i:]) for i in range(1, len(piece))]
            merges += sorted((h for h in halves if h[0] in normal and h[1] in normal),
                             key=lambda h: (ids[h[0]], ids[h[1]]))
        # Every different word is encoded once per batch, so a cache would only take memory (it is never freed).
        core = models.BPE(ids, merges, cache_capacity=0, unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    out = Tokenizer(core)
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if steps:
        out.normalizer = normalizers.Sequence(steps)
    out.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
    by_word = not any(re.search(f"[^{MARK}]{MARK}", p.piece) for p in pieces if p.type == NORMAL)
    opens = np.array([p.piece.startswith(MARK) for p in pieces])
    return out, bool(rules.add_dummy_prefix), by_word, opens


class PieceCoder:
    """Encodes and decodes batches of texts."""

    def __init__(self, model: bytes):
        self.tokenizer, self.prefix, self.by_word, self.opens = build_tokenizer(model)
        self.normalizer, self.tokenizer.normalizer = self.tokenizer.normalizer, None
        names = [self.tokenizer.id_to_token(i) for i in range(len(self.opens))]
        # What each id stands for: a byte, or text with spaces for markers.
        self.meanings = pa.array([bytes.fromhex(n[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", n) else n.replace(MARK, " ").encode()
                                  for n in names], pa.large_binary())

    def _encode_parts(self, words: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with a marker in front, then of all texts; and how many each has.

        Words are strung together: each begins at the next piece that opens with a marker.
        """
        from tokenizers import pre_tokenizers

        strings = [MARK + MARK.join(words[i:i + WORDS_PER_TEXT]) for i in range(0, len(words), WORDS_PER_TEXT)]
        self.tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(MARK, "never", split=True)
        found = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), dtype=np.int32)
        del found  # the encodings take far more memory than their ids
        lengths = np.diff(np.append(np.flatnonzero(self.opens[ids]), len(ids)))
        if len(lengths) != len(words):
            raise ValueError("the model joins words that were to be encoded apart")
        self.tokenizer.pre_tokenizer = None
        marked = [t.replace(" ", MARK) for t in texts]
        marked = [MARK + t if self.prefix and t else t for t in marked]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]
        return (np.concatenate([ids, np.fromiter(chain.from_iterable(found), dtype=np.int32)]),
                np.concatenate([lengths, np.fromiter(map(len, found), dtype=np.int64, count=len(found))]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in one array, where each text ends in it, and whether they decode to the normalised text."""
        if self.normalizer is not None:
            texts = pa.array([self.normalizer.normalize_str(t) for t in texts.to_pylist()], pa.string())
        # Single spaces between words: every different word is encoded once.
        split = np.full(len(texts), self.by_word and self.prefix)
        for pattern in (f"  |{MARK}", "^ | $|^$"):
            split &= ~pc.match_substring_regex(texts, f"(?s){pattern}").to_numpy(zero_copy_only=False).astype(bool)
        lists = pc.split_pattern(texts.filter(pa.array(split)), " ")
        words = lists.flatten().dictionary_encode()
        ids, lengths = self._encode_parts(words.dictionary.to_pylist(), texts.filter(pa.array(~split)).to_pylist())

        counts = np.ones(len(texts), dtype=np.int64)
        counts[split] = pc.list_value_length(lists).to_numpy()
        ends = np.cumsum(counts)
        alone = np.zeros(int(counts.sum()), dtype=bool)
        alone[ends[~split] - 1] = True
        parts = np.empty(len(alone), dtype=np.int64)
        parts[~alone] = words.indices.to_numpy()
        parts[alone] = len(words.dictionary) + np.arange(alone.sum())

        starts = np.cumsum(lengths) - lengths
        upto = np.concatenate([[0], np.cumsum(lengths[parts])])
        out = ids[np.repeat(starts[parts] - upto[:-1], lengths[parts]) + np.arange(upto[-1])]
        ends, exact = upto[ends], np.zeros(len(texts), dtype=bool)
        for i in range(0, len(texts), DECODED_TEXTS):
            start, own = ends[i - 1] if i else 0, ends[i:i + DECODED_TEXTS]
            decoded = self.decode(out[start:own[-1]], own - start)
            exact[i:i + DECODED_TEXTS] = pc.equal(decoded, texts.slice(i, DECODED_TEXTS).cast(decoded.type))
        return out, ends, exact

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The normalised texts of ``ids``, of which each text's end at ``ends``."""
        found = self.meanings.take(pa.array(ids))
        _, offsets, data = found.buffers()
        cuts = np.frombuffer(offsets, dtype=np.int64)[np.concatenate([[0], ends]).astype(np.int64)]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(cuts), data])
        if self.prefix:
            texts = pc.replace_substring_regex(texts, r"\A ", "", max_replacements=1)
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # single bytes that form no character
            return pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.large_string())


def check_parity(model: bytes, texts: list[str] = PROBES) -> None:
    """Raise unless the rebuilt model gives the SentencePiece library's ids on ``texts``."""
    import sentencepiece

    ids, ends, _ = PieceCoder(model).encode(pa.array(texts))
    expected = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    for text, found, wanted in zip(texts, np.split(ids, ends[:-1]), expected):
        if found.tolist() != wanted:
            raise ValueError(f"the rebuilt model splits {text[:40]!r} differently")


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Columns ``carry`` (all but the text if not given) with ``n_tokens``, ``token_ids``, ``exact``.

    ``exact`` tells whether the ids decode to the normalised text (false if a character
    has no piece and the model no byte fallback, or if the text has a space marker of its own).  NULL counts as the empty text, which
    has no tokens.  Texts are encoded whole.
    """
    check_parity(model)
    front = carry if carry is not None else [c for c in docs.columns if c != text_col]
    source = docs.select(*(docs[c] for c in front), text_column(docs, text_col, "text_to_encode"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        for whole in batches:
            for start, end in slices(whole.column(len(front)).cast(pa.binary()).to_pylist(), BATCH_BYTES):
                batch = whole.slice(start, end - start)
                ids, ends, exact = coder.encode(batch.column(len(front)))
                ends = np.concatenate([[0], ends])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(front)], pa.array(np.diff(ends)), lists, pa.array(exact)], names=names)

    out = T.StructType([*source.schema.fields[:-1], T.StructField("n_tokens", T.LongType()),
                        T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("exact", T.BooleanType())])
    names = out.names
    return source.mapInArrow(encode, out)


def decode_texts(encoded: DataFrame, model: bytes, ids_col: str = "token_ids") -> DataFrame:
    """``encoded`` with the texts of its token ids as ``text`` instead of the ids (NULL stays NULL)."""
    rest = [c for c in encoded.columns if c not in (ids_col, "text")]
    source = encoded.select(*rest, ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        for batch in batches:
            lists = batch.column(len(rest))
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            texts = coder.decode(lists.flatten().to_numpy(zero_copy_only=False), ends).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(rest)], pc.if_else(lists.is_valid(), texts, None)], names=[*rest, "text"])

    return source.mapInArrow(decode, T.StructType([*source.schema.fields[:-1], T.StructField("text", T.StringType())]))


def default_model() -> bytes:
    """The model file ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the whole ``documents`` table."""
    return encode_texts(read_table(spark, root, "documents"), default_model(), carry=["doc_id"])
