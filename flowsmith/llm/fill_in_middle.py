"""Fill-in-the-middle texts: cut a text in three and move its middle to the end.

Cuts are given in code points, but texts are stored as UTF-8.  A learned rank
index leads from one to the other: straight segments are fitted to the byte
offsets of all character boundaries, so that each prediction is off by at most
``MAX_ERROR`` bytes, and the difference is stored in one byte per character.  A cut
is predicted by its segment and corrected by the stored difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.texts import arrow_function, binary_array, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Shares of texts that stay plain, and of the others that start with the suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Bytes by which a segment may miss an offset; the rounded difference fits a signed byte.
MAX_ERROR = 126


class RankIndex:
    """The byte offset of every character boundary of a UTF-8 buffer, by its rank."""

    def __init__(self, data: np.ndarray):
        offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.first, self.base, self.slope = _fit_segments(offsets)
        self.residual = np.zeros(len(offsets), np.int8)
        for start in range(0, len(offsets), 1 << 18):
            ranks = np.arange(start, min(start + (1 << 18), len(offsets)))
            self.residual[ranks] = offsets[ranks] - self._predict(ranks)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[segment] + np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.residual[ranks]


def _fit_segments(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First rank, offset there and slope of segments that miss no offset by more than ``MAX_ERROR``.

    Each segment reaches as far as some slope from its first point still meets
    all points.  The slopes that do are narrowed point by point, in strides that
    double.
    """
    first, slopes, start = [], [], 0
    while start < len(offsets):
        low, high, at, stride = 0.0, 4.0, start + 1, 256
        while at < len(offsets):
            stop = min(at + stride, len(offsets))
            run, rise = np.arange(at - start, stop - start), offsets[at:stop] - offsets[start]
            lows = np.maximum(np.maximum.accumulate((rise - MAX_ERROR) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + MAX_ERROR) / run), high)
            missed = int(np.argmax(lows > highs)) if lows[-1] > highs[-1] else len(run)
            if missed:
                low, high = lows[missed - 1], highs[missed - 1]
            at += missed
            if missed < len(run):
                break
            stride = min(2 * stride, 1 << 18)
        first.append(start)
        slopes.append((low + high) / 2)
        start = at
    return np.array(first), offsets[first], np.array(slopes)


def rearranged(text: Column, prefix_end: Column, middle_end: Column, suffix_first: Column) -> Column:
    """The text with its middle at the end, each part behind its mark.

    The ends count code points.  Where ``prefix_end`` is null the text stays as
    it is; a null text is empty.
    """
    def build(texts: pa.Array, prefix_ends: pa.Array, middle_ends: pa.Array, first: pa.Array) -> pa.Array:
        plain = np.asarray(pc.is_null(prefix_ends))
        first = np.asarray(pc.fill_null(first, False))
        cuts = [np.asarray(pc.fill_null(c, 0)).astype(np.int64) for c in (prefix_ends, middle_ends)]
        marks = [pa.scalar(m, pa.large_string()) for m in (PREFIX, SUFFIX, MIDDLE, "")]
        out, row = [pa.array([], pa.string())], 0
        for data, offsets in text_slices(texts):
            rows = slice(row, row + len(offsets) - 1)
            row = rows.stop
            index = RankIndex(data)
            # The rank of a text's first character is that of the boundary at its start.
            ranks = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            bounds = np.stack([offsets[:-1], *(index.offsets(ranks[:-1] + c[rows]) for c in cuts)], axis=1)
            parts = binary_array(data, np.append(bounds.ravel(), offsets[-1]), pa.large_string())
            prefix, middle, suffix = (parts.take(pa.array(np.arange(k, len(parts), 3))) for k in range(3))
            join = pc.binary_join_element_wise
            forms = [join(prefix, middle, suffix, marks[3]),
                     join(marks[0], prefix, marks[1], suffix, marks[2], middle, marks[3]),
                     join(marks[1], suffix, marks[0], prefix, marks[2], middle, marks[3])]
            which = np.where(plain[rows], 0, np.where(first[rows], 2, 1))
            out.append(pc.choose(pa.array(which), *forms).cast(pa.string()))
        return pa.concat_arrays(out)

    return arrow_function(build, "string")(text, prefix_end, middle_end, suffix_first)


def restored(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    parts = F.split(output, "<[PSM]>", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """A fill-in-the-middle text for every row of ``docs`` (doc_id, text).

    Returns doc_id, n (the text's code points), form, prefix_chars, middle_chars
    and output.  Both cuts and the form follow from the seed and the id, so a
    rerun gives the same output, and rows equal in both get the same cuts; a null
    id draws like an empty one.  ``form`` is ``plain`` (the text as it is), ``psm``
    (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle).  Null and empty
    texts and texts that contain a mark stay plain.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    drawn = docs.select("doc_id", text.alias("text"), digest.alias("digest")).select(
        "doc_id", "text", F.length("text").cast("long").alias("n"), *[draw(k).alias(f"draw{k}") for k in range(4)])
    cut = lambda k: F.col(f"draw{k}") % (F.col("n") + 1)
    formed = drawn.withColumn("form", F.when(
        (F.col("n") == 0) | marked | (F.col("draw2") % 100 >= 100 - PLAIN_PERCENT), "plain").when(
        F.col("draw3") % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    cuts = formed.select("doc_id", "text", "n", "form",
                         F.when(F.col("form") != "plain", F.least(cut(0), cut(1))).alias("prefix_end"),
                         F.when(F.col("form") != "plain", F.greatest(cut(0), cut(1))).alias("middle_end"))
    return cuts.select(
        "doc_id", "n", "form", F.col("prefix_end").alias("prefix_chars"),
        (F.col("middle_end") - F.col("prefix_end")).alias("middle_chars"),
        rearranged(F.col("text"), F.col("prefix_end"), F.col("middle_end"), F.col("form") == "spm").alias("output"))
