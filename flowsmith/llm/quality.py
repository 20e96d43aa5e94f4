"""Quality rules: countable text faults and a calibrated n-gram classifier.

The classifier is a logistic regression over hashed word and character n-grams.
It is trained on labelled rows.  Its scores are calibrated to probabilities on
scores that each labelled row gets from a fit without it, with both classes
weighted equally, so that a probability means the same however many labels there
are and however rare bad ones are among them.  Documents are scored in Arrow
batches against a fixed probability.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsmith.llm.texts import arrow_function, binary_array, segment_sums, spaced_words, text_slices

#: Hash buckets of the classifier's features.
BUCKETS = 1 << 18
#: Labelled documents that the classifier is fitted on, at most; every document
#: is scored whatever this bound is.
TRAINING_ROWS = 2000
#: Fits that score the labelled rows for calibration, and the calibration's L2 penalty.
FOLDS, PENALTY = 5, 1e-3
#: Documents whose probability of good quality is lower are rejected, where good
#: and bad are taken to be equally frequent.
MIN_PROBABILITY = 0.2
#: Fewest words, and largest percentage of words in repeated five-word windows.
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW_WORDS = 10, 20, 5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64 well-spread bits for each integer."""
    x = x.astype(np.uint64) + _MIX[0]
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _repeated_window_words(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a five-word window found twice or more in it."""
    covered = np.zeros(len(codes), bool)
    n = len(codes) - WINDOW_WORDS + 1
    if n > 0:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        word = _mixed(codes)
        window = _mixed(text[:n])
        for k in range(WINDOW_WORDS):
            window = window + word[k:k + n] * _MIX[k]
        window = _mixed(window)
        inside = np.flatnonzero(text[:n] == text[WINDOW_WORDS - 1:])
        order = inside[np.argsort(window[inside])]
        same = window[order][1:] == window[order][:-1]
        hit = np.zeros(n, bool)
        hit[order[1:][same]] = hit[order[:-1][same]] = True
        for k in range(WINDOW_WORDS):
            covered[k:k + n] |= hit
    return segment_sums(covered, first)


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    ends = np.flatnonzero(data == 10) + 1
    bounds = np.concatenate([[0], ends])
    lines = np.asarray(binary_array(data, bounds).dictionary_encode().indices).astype(np.int64)
    first = np.searchsorted(ends, offsets, "right")
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    worded = segment_sums((data > 32) | ((data != 32) & ((data < 9) | (data > 13))), bounds) > 0
    keys = (text * (len(lines) + 1) + lines)[worded]
    once = np.unique(keys) // (len(lines) + 1)
    n = len(offsets) - 1
    return np.bincount(text[worded], minlength=n) - np.bincount(once, minlength=n)


def _features(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, bounds: np.ndarray,
              first: np.ndarray, codes: np.ndarray, distinct: pa.Array):
    """Hashed n-grams as ``(buckets, offsets of each text)``: words 1 and 2, characters 3."""
    hashed = np.fromiter((zlib.crc32(w) for w in distinct.to_pylist()), np.uint32, len(distinct))
    one = hashed[codes]
    two = one[:-1] * np.uint32(0x9E3779B1) + one[1:] if len(one) else one
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    yield (one * np.uint32(0x85EBCA77)) >> shift, first
    yield (two * np.uint32(0xC2B2AE3D)) >> shift, np.minimum(first, len(two))
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    gram = np.zeros(max(0, len(points) - 2), np.uint32)
    for k in range(3):
        gram = gram * np.uint32(0x01000193) + points[k:k + len(gram)]
    yield (gram * np.uint32(0x9E3779B1)) >> shift, np.minimum(starts, len(gram))


@dataclass
class QualityModel:
    """Weights by bucket, intercept, and the calibration's slope and shift."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -50, 50)))


def _word_parts(data, offsets):
    words, bounds, first = spaced_words(data, offsets)
    coded = binary_array(words, bounds).dictionary_encode()
    return words, bounds, first, np.asarray(coded.indices), coded.dictionary


def _sparse_rows(texts: pa.Array) -> pa.Array:
    """Each text's feature buckets and values, every n-gram family summing to one."""
    rows = []
    for data, offsets in text_slices(texts, after="\n"):
        buckets, values, owner = [], [], []
        for grams, starts in _features(data, offsets, *_word_parts(data, offsets)):
            sizes = np.diff(starts)
            buckets.append(grams[:starts[-1]])
            owner.append(np.repeat(np.arange(len(sizes)), sizes))
            values.append(np.repeat(1 / np.maximum(sizes, 1), sizes))
        keys = np.concatenate(owner) * BUCKETS + np.concatenate(buckets)
        distinct, which = np.unique(keys, return_inverse=True)
        sums = np.bincount(which, np.concatenate(values), len(distinct)).astype(np.float32)
        cuts = np.searchsorted(distinct, np.arange(len(offsets)) * BUCKETS)
        rows += [{"bucket": (distinct[a:b] % BUCKETS).astype(np.int32), "value": sums[a:b]}
                 for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.array(rows, pa.struct([("bucket", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]))


def _fit(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, steps: int,
         strength: float) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam on all rows at once; ``strength`` is the L2 penalty."""
    bucket, value = np.concatenate(rows), np.concatenate(values)
    used, column = np.unique(bucket, return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    w, m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    share = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))
    for step in range(1, steps + 1):
        score = segment_sums(value * w[column], bounds) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - good) * share
        slope = np.append(np.bincount(column, value * error[owner], len(used)), error.sum())
        slope[:-1] += strength * w[:-1]
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.5 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def _calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities, by Newton steps.

    Each class weighs one half and the penalty is fixed, so the result doesn't
    depend on the number of rows or on the share of bad ones.
    """
    share = np.where(good, 0.5 / good.sum(), 0.5 / (~good).sum())
    center = (score[good].mean() + score[~good].mean()) / 2
    spread = np.sqrt(share @ (score - center) ** 2) + 1e-9
    x = np.stack([(score - center) / spread, np.ones(len(score))], 1)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -50, 50)))
        b -= np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + PENALTY * np.eye(2),
                             x.T @ (share * (p - good)) + PENALTY * b)
    return float(b[0] / spread), float(b[1] - b[0] * center / spread)


def _out_of_fold_scores(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, folds: int,
                        steps: int, strength: float) -> np.ndarray:
    """Each row's score by a fit on the other folds; every fold holds its share of both classes."""
    fold = np.where(good, np.cumsum(good), np.cumsum(~good)) % folds
    score = np.zeros(len(good))
    for k in range(folds):
        rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        weights, intercept = _fit([rows[i] for i in rest], [values[i] for i in rest], good[rest], steps, strength)
        score[own] = [float(values[i] @ weights[rows[i]]) + intercept for i in own]
    return score


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, steps: int = 120,
                        strength: float = 1e-6) -> QualityModel | None:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality 1 for good and 0 for bad).

    Rows with a null id or label are left out.  Beyond ``max_rows`` labels a
    seeded sample by hash is used, so that only those texts leave their place; up
    to half of it are bad rows, however rare they are.  All sampled rows are
    trained on and calibrate the probabilities.  Returns None when either class is
    missing.
    """
    order = F.xxhash64("doc_id", "quality")
    known = labels.select("doc_id", "quality").dropna()
    first = lambda rows, n: rows.orderBy(order, "doc_id", "quality").limit(n)
    bad = first(known.filter("quality <= 0"), max_rows // 2)
    chosen = bad.unionAll(first(known.filter("quality > 0"), max_rows - bad.count()))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    features = arrow_function(_sparse_rows, "struct<bucket:array<int>,value:array<float>>")
    table = sample.select((F.col("quality") > 0).alias("good"), features("text").alias("f"),
                          order.alias("order")).toArrow().sort_by("order")
    good = np.asarray(table["good"]).astype(bool)
    if not good.any() or good.all():
        return None
    column = table["f"].combine_chunks()
    split = lambda name: np.split(np.asarray(column.field(name).values),
                                  np.asarray(column.field(name).offsets)[1:-1])
    return fit_quality_model(split("bucket"), split("value"), good, steps, strength)


def fit_quality_model(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray, steps: int,
                      strength: float) -> QualityModel:
    """A model fitted on all rows; uncalibrated if a class has a single row."""
    model = QualityModel(*_fit(rows, values, good, steps, strength))
    folds = int(min(FOLDS, good.sum(), (~good).sum()))
    if folds > 1:
        model.slope, model.shift = _calibrate(_out_of_fold_scores(rows, values, good, folds, steps, strength), good)
    return model


QUALITY_TYPE = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,"
                "n_repeat_words:long,good_probability:double>")


def measure_texts(texts: pa.Array, model: QualityModel | None) -> pa.Array:
    """The counts and the probability of good quality for a batch of texts."""
    columns: list[list[np.ndarray]] = [[] for _ in range(6)]
    for data, offsets in text_slices(texts, after="\n"):
        words, bounds, first, codes, distinct = parts = _word_parts(data, offsets)
        score = np.full(len(offsets) - 1, model.intercept if model else 0.0)
        for grams, starts in _features(data, offsets, *parts) if model else ():
            score += segment_sums(model.weights[grams], starts) / np.maximum(np.diff(starts), 1)
        in_word = segment_sums((words != 32) & ((words & 0xC0) != 0x80), bounds)
        for column, values in zip(columns, (
                np.diff(first), segment_sums(in_word, first), segment_sums(SYMBOLS[data], offsets),
                _repeated_lines(data, offsets), _repeated_window_words(codes, first),
                model.probability(score) if model else np.ones(len(score))), strict=True):
            column.append(values)
    kinds = [np.int64] * 5 + [np.float64]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "good_probability"]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0, k), *c]).astype(k))
                                       for c, k in zip(columns, kinds, strict=True)], names)


def quality_measures(spark, text: Column, model: QualityModel | None) -> Column:
    """A struct of :data:`QUALITY_TYPE` for a text column; a null text has no words.

    Equal texts get equal measures.  Without a model every probability is 1.
    """
    shared = spark.sparkContext.broadcast(model)

    def measure(texts: pa.Array) -> pa.Array:
        return measure_texts(texts, shared.value)

    return arrow_function(measure, QUALITY_TYPE)(text)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def quality_verdicts(docs: DataFrame, model: QualityModel | None, into: str = "quality",
                     min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, ``base_failed`` and ``kept``.

    Every row gets a verdict of its own, so repeated rows and rows with null ids
    stay; a column that already has the name ``into`` is replaced.
    """
    measured = docs.withColumn(into, quality_measures(docs.sparkSession, F.col("text"), model))
    failed = base_failed(F.col(into)["n_words"], F.col(into)["n_repeat_words"])
    good = F.col(into)["good_probability"] >= min_probability
    return measured.withColumn(into, F.col(into).withField("base_failed", failed)
                               .withField("kept", ~failed & good))
