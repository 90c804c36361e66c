"""Texts of an Arrow column as flat numpy arrays of bytes and words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Spaces put before every text and after the last one, so that no n-gram crosses two texts.
PAD = 4

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offset of each row's first byte (one more at the end). Null is empty."""
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`utf8_bytes`, with :data:`PAD` spaces before each row and after the last."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    data, offsets = utf8_bytes(pc.binary_join_element_wise(pa.scalar(b" " * PAD, texts.type), texts, pa.scalar(b"", texts.type)))
    return np.concatenate([data, np.full(PAD, 0x20, np.uint8)]), offsets


def slices(column: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Consecutive pieces of ``column`` of about ``max_bytes``, one row at least; bounds the memory of numpy work."""
    _, offsets = utf8_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield column.slice(start, end - start)
        start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of :func:`padded` texts, and the number of the first word of each text."""
    edges = np.flatnonzero(np.diff(IS_SPACE[data].view(np.int8), prepend=np.int8(1)))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)
