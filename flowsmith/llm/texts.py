"""Whole-column text helpers for Arrow functions: byte buffers instead of strings.

A column of texts arrives as one contiguous UTF-8 buffer.  The helpers here cut
that buffer with numpy, so no per-word Python object is made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowsmith.session import ship_package

#: Bytes of text handled at once; bounds a task's memory whatever the batch
#: size.  A longer single text is handled alone.
SLICE_BYTES = 2 << 20

#: The white space ``[\x20\x09-\x0D]`` that separates words.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def text_slices(texts: pa.Array, before: str = "", after: str = "",
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(bytes, text offsets)`` of consecutive rows; a null text counts as empty.

    ``before`` and ``after`` are added to every text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if before or after:
        wrap = [pa.scalar(x, pa.large_string()) for x in (before, after, "")]
        texts = pc.binary_join_element_wise(wrap[0], texts, wrap[1], wrap[2])
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of texts that end in white space, each followed by a single space.

    Returns the new buffer, the words' offsets in it (one more than words), and
    the number of words before each text (one more than texts).
    """
    white = WHITE[data]
    closes = np.zeros(len(data), bool)
    closes[1:] = white[1:] & ~white[:-1]
    keep = ~white | closes
    words = data[keep]
    ends = np.flatnonzero(closes[keep]) + 1
    words[ends - 1] = 32
    return words, np.concatenate([[0], ends]), np.searchsorted(np.flatnonzero(closes), offsets)


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """The pieces of ``data`` between ``offsets`` as an Arrow array."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
               pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind or pa.large_binary(), len(offsets) - 1, buffers)


def space_cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts before single spaces, where tokenizers never merge across.

    A cut lies before a space that follows a character which is not white space
    and that is not the text's last character.  After a character that might be
    Unicode white space or a visible-space mark no cut is made, which only makes
    the piece longer.  Returns the pieces' offsets and the number of pieces
    before each text.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 1:
        last = data[:-1]
        wide = np.zeros(n - 1, bool)
        wide[1:] |= data[:-2] == 0xC2
        if n > 3:
            wide[2:] |= (data[:-3] >= 0xE1) & (data[:-3] <= 0xE3)
        cut[1:n] = (data[1:] == 32) & (last > 32) & ~((last >= 0x80) & wide)
        ends = offsets[1:][np.diff(offsets) > 0] - 1
        cut[ends] = False
    filled = offsets[:-1][np.diff(offsets) > 0]
    cut[filled] = True
    starts = np.flatnonzero(cut[:n])
    return np.concatenate([starts, [n]]), np.searchsorted(starts, offsets)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets``; empty segments give 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def arrow_function(function: Callable[[pa.Array], pa.Array], returns: str) -> Callable[..., Column]:
    """A column function over Arrow batches that runs once per row.

    Executors get this package first.  The function counts as non-deterministic
    so that a filter on its result doesn't run it a second time.
    """
    ship_package(SparkSession.active())
    return F.arrow_udf(function, returns).asNondeterministic()
