"""Exact duplicate removal by a compressed exchange of fingerprints.

Comparing all texts byte for byte would shuffle the whole corpus.  Instead every
group of rows (a *sender*) sends each *owner* of a fingerprint range its sorted
fingerprints as Golomb-Rice coded gaps.  The owner answers with one bit per
fingerprint: seen more than once or not.  Only the texts behind set bits
(*suspects*) are shuffled and compared byte for byte, so a colliding fingerprint
costs a little work and never a wrong answer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.bitmaps import bitmap, has_bit
from crease.llm.common import SPACES, text_column
from crease.sources.tables import read_table

# Fingerprints are this long; about n * n / 2**49 pairs of different texts collide.
FINGERPRINT_BITS = 48
# Rows of one sender and fingerprints of one owner: 8 bytes each while they are coded.
ROWS_PER_GROUP = 2_000_000
# Bits of the map (8 MB) that picks the rows whose texts are compared.
SUSPECT_BITS = 1 << 26


def rice_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Golomb-Rice code of the gaps of sorted distinct ``values``.

    Returns the number of remainder bits, the unary quotients and the remainders.
    """
    if not len(values):
        return 0, b"", b""
    gaps = np.diff(values, prepend=0).astype(np.uint64)
    width = max(0, int(gaps.mean()).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, dtype=np.uint8)
    unary[ends] = 1
    shifts = np.arange(width, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(rest.ravel()).tobytes()


def rice_decode(n: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The ``n`` values coded by ``rice_encode``."""
    if not n:
        return np.zeros(0, dtype=np.int64)
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, dtype=np.uint8)))[:n]
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.int64) << width
    if width:
        bits = np.unpackbits(np.frombuffer(rest, dtype=np.uint8), count=n * width).reshape(n, width)
        for i in range(width):
            gaps |= bits[:, i].astype(np.int64) << i
    return np.cumsum(gaps)


def _messages(owner_bits: int):
    """One message per owner with the sender's distinct fingerprints."""
    shift = FINGERPRINT_BITS - owner_bits

    def send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        prints = np.unique(rows["print"].to_numpy())
        owners = prints >> shift
        cuts = np.flatnonzero(np.diff(owners, prepend=-1))
        out = []
        for start, end in zip(cuts, [*cuts[1:], len(prints)]):
            part = prints[start:end]
            out.append((int(owners[start]), int(key[0]), len(part),
                        *rice_encode(part & ((1 << shift) - 1))))
        return pd.DataFrame(out, columns=["owner", "sender", "n", "width", "unary", "rest"])

    return send


def _answer(key: tuple, messages: pd.DataFrame) -> pd.DataFrame:
    """For each sender a bitmap over its fingerprints: set if another sender has it too."""
    lists = [rice_decode(m.n, m.width, m.unary, m.rest) for m in messages.itertuples()]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    shared = values[counts > 1]
    return pd.DataFrame({
        "sender": messages["sender"], "owner": messages["owner"],
        "bitmap": [np.packbits(np.isin(x, shared)).tobytes() for x in lists]})


def _suspects(owner_bits: int):
    """Rows of a sender whose fingerprint repeats here or at another sender."""
    shift = FINGERPRINT_BITS - owner_bits

    def pick(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        prints, places, counts = np.unique(rows["print"].to_numpy(), return_inverse=True, return_counts=True)
        sizes = np.bincount(prints >> shift, minlength=1 << owner_bits)
        bits = [np.unpackbits(np.frombuffer(a.bitmap, dtype=np.uint8), count=sizes[a.owner])
                for a in answers.sort_values("owner").itertuples()]
        repeated = counts > 1
        if bits:
            repeated |= np.concatenate(bits).astype(bool)
        return rows.loc[repeated[places], ["row", "id", "digest"]]

    return pick


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rows_per_group: int = ROWS_PER_GROUP, carry: list[str] | None = None) -> DataFrame:
    """One row per document with the copy that stays.

    Texts are equal when they are identical after every run of ASCII white space is
    replaced by one space; NULL counts as the empty text.  Of equal texts the row
    with the smallest id stays (a row without id only if no copy has one; of rows
    that repeat id and text, one).  Other columns are ignored; ``carry`` names those to return.

    Returns ``<id_col>, <carry>, keep_id, group_size, kept, text_sha256``.
    """
    spark = docs.sparkSession
    carried = {f"c{i}": c for i, c in enumerate(carry or [])}
    text = docs.select(docs[id_col].alias("id"), *(docs[c].alias(k) for k, c in carried.items()), text_column(docs, text_col))
    text = text.select("id", *carried, F.regexp_replace("_text", SPACES, " ").alias("text"))
    # Row numbers must survive a lost executor, so the small table of digests is stored.
    rows = (text.select("id", *carried, F.unhex(F.sha2("text", 256)).alias("digest"))
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("print", F.shiftrightunsigned(F.xxhash64("digest"), 64 - FINGERPRINT_BITS))
            .checkpoint())
    n = rows.count()
    groups = max(spark.sparkContext.defaultParallelism, -(-n // rows_per_group))
    owner_bits = (groups - 1).bit_length()
    sent = rows.withColumn("sender", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("long"))

    messages = sent.select("sender", "print").groupBy("sender").applyInPandas(
        _messages(owner_bits), "owner long, sender long, n long, width int, unary binary, rest binary")
    answers = messages.groupBy("owner").applyInPandas(_answer, "sender long, owner long, bitmap binary")
    suspects = (sent.select("sender", "row", "id", "digest", "print").groupBy("sender")
                .cogroup(answers.groupBy("sender"))
                .applyInPandas(_suspects(owner_bits), f"row long, id {docs.schema[id_col].dataType.simpleString()}, digest binary")
                .checkpoint())

    # Suspect texts meet byte for byte: the text itself is the grouping key.  The bitmap
    # keeps most other texts out of the shuffle; those that pass it form groups of one.
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(SUSPECT_BITS))
    marked = bitmap(suspects.select(place("id").alias("place")), "place", SUSPECT_BITS)
    same = (docs.where(has_bit(marked, place(docs[id_col])))
            .select(F.regexp_replace(text_column(docs, text_col), SPACES, " ").alias("text"))
            .groupBy("text").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
            .select(F.unhex(F.sha2("text", 256)).alias("digest"), "group_size"))
    stays = (suspects.groupBy("digest")
             .agg(F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"))
             .select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row")))
    groups_found = same.join(stays, "digest")
    return rows.join(groups_found, "digest", "left").select(
        F.col("id").alias(id_col), *(F.col(k).alias(c) for k, c in carried.items()),
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, root, "documents"))
