"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
# ``bytes.split()`` and ``bytes.strip()`` use the same set.
SPACES = r"[\x20\x09-\x0D]+"

# Texts are handed to numpy in slices of about this many bytes.
SLICE_BYTES = 4 << 20


def text_column(df: DataFrame, text: str, name: str = "_text"):
    """The text column with NULL read as the empty text."""
    return F.coalesce(df[text].cast("string"), F.lit("")).alias(name)


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive [start, end) ranges of ``texts`` of about ``limit`` bytes each.

    A text longer than the limit forms a range of its own.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def joined(texts: list[bytes], separator: bytes = b"\n") -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array, each followed by ``separator``, and their offsets."""
    data = np.frombuffer(separator.join(texts) + separator, dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + len(separator)
    return data, np.concatenate([[0], np.cumsum(lengths)])


def one_list(values: pa.Array) -> pa.Array:
    """An array with a single element, the list of all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
