"""Quality rules, mixing, tokenisation, scoring and secrets on rows made up for the tests."""

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from crease.llm import  mixing, pieces, quality, secret_scan

SCHEMA = "doc_id long, text string, n_words string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


def corpus(n=240, seed=1):
    rng = random.Random(seed)
    words = ["stone", "river", "and", "the", "over", "quiet", "morning", "walks", "Überzug", "light"]
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(rng.randint(60, 160)))
        rows.append((i, re.sub(r"(\w+)", r"\1#$%", text) if i % 4 == 0 else text))
    return rows


def test_quality_learns_and_counts(spark):
    rows = corpus()
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 160)] + [(None, 1), (3, None)], "doc_id long, quality int")
    odd = [(1000, None), (1001, ""), (1002, "same line\nsame line\n\n \nx|y"), (1003, "a b c " * 40)]
    docs = frame(spark, rows + odd)
    found = {r["doc_id"]: r for r in quality.quality_verdicts(docs, quality.train_quality(docs, labels)).collect()}
    held_out = [found[i]["kept"] == (i % 4 != 0) for i in range(160, 240)]
    assert sum(held_out) >= 76
    line = found[1002]
    assert (line["n_words"], line["word_chars"], line["n_symbols"], line["n_dup_lines"], line["n_repeat_words"]) == (5, 19, 1, 1, 0)
    assert found[1003]["n_repeat_words"] == 120 and found[1003]["base_failed"]
    assert found[1000]["n_words"] == 0 and not found[1000]["kept"]
    assert quality.quality_verdicts(docs, None).where("kept").count() == 240
    assert quality.keep_good_rows(docs, None).columns == docs.columns


@pytest.mark.parametrize("weights", [[5, 3, 1.3, 0.001], [1], list(range(1, 31)), [n ** 0.5 for n in (90_000, 7, 1, 1, 350)],
                                     [1.0] * 1200])
def test_schedule_deviates_by_less_than_one_block(weights):
    slots = 5000
    exact = [Fraction(w) / sum(map(Fraction, weights)) for w in weights]
    # More blocks than fit, so that no source runs out.
    owner, slot, release, deadline = mixing.schedule(weights, [math.ceil(w * slots) + 1 for w in exact])
    assert slot[:slots].tolist() == list(range(slots)) and (release <= slot).all() and (slot < deadline).all()
    done = np.cumsum(owner[:slots, None] == np.arange(len(weights)), axis=0)
    for at in [*range(0, slots, 97), slots - 1]:
        assert all(abs(int(d) - w * (at + 1)) < 1 for d, w in zip(done[at], exact))


def test_mix_places_every_row_once(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small") for i in range(600)] + [(None, "big"), (5, "big"), (5, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mix_sources(docs, {"big": 1, "small": 1, None: 2}, block_size=1).collect()
    assert len(mixed) == len(rows) and len({r["slot"] for r in mixed}) == len(rows)
    first = Counter(r["source"] for r in mixed if r["slot"] < 400)
    assert first == {"big": 100, "small": 100, None: 100}  # the last one has no more rows
    assert mixing.mix_sources(docs.limit(0), {"big": 1}).count() == 0
    assert mixing.mix_sources(docs.limit(0), mixing.source_weights(docs.limit(0))).count() == 0


def test_pieces_equal_sentencepiece_and_decode(spark):
    import sentencepiece

    model = pieces.default_model()
    texts = pieces.PROBES + [t for _, t in corpus(40)] + ["x " * 3000, "▁▁ a  b"]
    ids, ends, exact = pieces.PieceCoder(model).encode(pa.array(texts))
    split = [x.tolist() for x in np.split(ids, ends[:-1])]
    assert split == sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert exact.tolist() == ["▁" not in t for t in texts]  # a marker in the text decodes to a space
    docs = frame(spark, [*enumerate(t for t in texts if "▁" not in t), (500, None)])
    encoded = pieces.encode_texts(docs, model)
    back = {r["doc_id"]: r["text"] for r in pieces.decode_texts(encoded, model).collect()}
    assert back == {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_long_texts_are_encoded_in_small_batches(spark, monkeypatch):
    sizes = []
    encode = pieces.PieceCoder.encode

    class Recorder(pieces.PieceCoder):
        def encode(self, texts):
            sizes.append(sum(map(len, texts.to_pylist())))
            return encode(self, texts)

    class Texts:
        """Runs the encoding of a partition here instead of in a task."""
        def __init__(self, rows):
            self.rows = rows

        def mapInArrow(self, work, schema):
            self.found = pa.Table.from_batches(work(iter([self.rows])))

    long = ["word " * 300_000, "short", "x y " * 200_000, "", "end"]
    docs = frame(spark, [*enumerate(long)])
    rows = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(long)], names=["doc_id", "text_to_encode"])
    local = Texts(rows)
    monkeypatch.setattr(pieces, "PieceCoder", Recorder)
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, work, schema: local.mapInArrow(work, schema))
    pieces.encode_texts(docs, pieces.default_model(), carry=["doc_id"])
    assert local.found["doc_id"].to_pylist() == list(range(5)) and all(local.found["exact"].to_pylist())
    assert max(sizes[1:]) <= pieces.BATCH_BYTES and len(sizes) >= 3


def unigram_model():
    from sentencepiece import sentencepiece_model_pb2 as protobuf

    model = protobuf.ModelProto()
    model.trainer_spec.model_type = pieces.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = True
    listed = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -2.0, 1), ("▁the", -2.5, 1), ("the", -3.0, 1), ("▁t", -3.1, 1),
              *((c, -4.0 - i / 10, 1) for i, c in enumerate("thersn")), ("er", -3.5, 1), ("▁there", -4.2, 1)]
    for piece, score, kind in listed:
        model.pieces.add(piece=piece, score=score, type=kind)
    return model.SerializeToString()


def test_exact_tells_whether_ids_decode_to_the_text(spark):
    docs = frame(spark, [(1, "the tree"), (2, "the▁tree"), (3, "the zoo"), (4, None), (5, " the  tree ")])
    encoded = pieces.encode_texts(docs, unigram_model())
    assert {r["doc_id"]: r["exact"] for r in encoded.collect()} == {1: True, 2: False, 3: False, 4: True, 5: True}
    lists = spark.createDataFrame([(1, None), (2, []), (3, [4, 5])], "doc_id long, token_ids array<int>")
    back = pieces.decode_texts(lists, unigram_model()).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {1: None, 2: "", 3: "thethe"}


def test_unigram_models_are_rebuilt():
    pieces.check_parity(unigram_model(), ["the there tree", "nest", "three  the", ""])


def test_secrets(spark):
    rng = random.Random(3)
    # Made-up credentials and long strings that are none.
    rows = [(i, "é😀 word " + base64.b64encode(rng.randbytes(36)).decode() + " ok AKIA" + "Q" * 16 +
             " secret:token:abcdefg Password = 'hunter22x' " + "0a" * 14) for i in range(100)]
    rows += [(1000 + i, "SomeVeryLongCamelCaseIdentifierName another_snake_case_identifier_name 2024-01-01-12-00-00-backup")
             for i in range(30)] + [(5000, None), (5001, "")]
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(frame(spark, rows)).collect()}
    for i, text in rows:
        spans = []
        for k, (name, pattern, group, least) in enumerate(secret_scan.KNOWN):
            spans += [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        assert found[i]["base_sha256"] == hashlib.sha256(",".join(s for _, _, s in sorted(spans)).encode()).hexdigest()
    assert sum("random:8:56" in found[i]["spans"] for i in range(100)) >= 95
    assert not any("random" in found[i]["spans"] for i in found if i >= 1000)


def test_few_true_secrets_are_thrown_out(spark):
    rng = random.Random(8)
    # Made-up credentials, alone and among as many words strung together.
    secrets = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(1000)]
    words = ["".join(rng.choice(["Stone", "River", "Over", "Quiet", "Morning", "Light"]) for _ in range(9))[:40] for _ in range(1000)]
    for others, most in (([], 10), (words, 60)):
        tested = secret_scan.randomness(spark.createDataFrame([(v,) for v in secrets + others], "value string"))
        kept = {r["value"] for r in secret_scan.keep_random(tested).collect()}
        assert len(set(secrets) - kept) <= most and len(kept & set(others)) <= 10


def test_short_and_one_case_secrets_are_found(spark):
    rng = random.Random(9)
    # Made-up tokens: 128 bits without padding, and letters of one case.
    tokens = [base64.urlsafe_b64encode(rng.randbytes(16)).decode().rstrip("=") for _ in range(100)]
    for symbols in (secret_scan.LOWER, secret_scan.UPPER):
        tokens += ["".join(rng.choice(symbols) for _ in range(30)) for _ in range(100)]
    found = secret_scan.find_secrets(frame(spark, [*enumerate(f"see {t} here" for t in tokens), (500, "see " + "12345" * 4)])).collect()
    spans = {r["doc_id"]: r["spans"] for r in found}
    assert sum(spans[i] == f"random:4:{4 + len(t)}" for i, t in enumerate(tokens)) >= 290 and spans[500] == ""
