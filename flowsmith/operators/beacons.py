"""Flows that send at a steady rhythm, found by the autocorrelation of their active seconds.

Packets are first reduced to the distinct seconds in which each flow sent, which
spreads a hot flow over all tasks.  One row then holds a flow's seconds, so its
size depends on how long the log is and not on how many packets it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.session import ship_package

#: Flows with up to this many active seconds are compared second by second.
FEW_SECONDS = 1000
#: Seconds that one Fourier transform covers.  A long flow takes about 2 MB for each such span in which it sends.
SPAN = 1 << 17


def lag_counts(seconds: np.ndarray, span: int = SPAN, few: int = FEW_SECONDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ascending lags with how many pairs of the sorted, distinct ``seconds`` lie that far apart.

    Lags left out have no pair.
    """
    if len(seconds) <= few:
        apart = (seconds[None, :] - seconds[:, None])[np.triu_indices(len(seconds), 1)]
        yield np.unique(apart, return_counts=True)
        return
    block, place = np.divmod(seconds - seconds[0], span)
    waves = {}
    for b in np.unique(block):
        active = np.zeros(2 * span)
        active[place[block == b]] = 1
        waves[int(b)] = np.fft.rfft(active)
    distances = {j - i for i in waves for j in waves if j >= i}

    def pairs(distance: int) -> np.ndarray:
        """Pairs of seconds in spans ``distance`` apart: first those at that lag or more, then those at less."""
        if distance not in distances:
            return np.zeros(2 * span, np.int64)
        product = sum(np.conj(wave) * waves[i + distance] for i, wave in waves.items() if i + distance in waves)
        return np.rint(np.fft.irfft(product, 2 * span)).astype(np.int64)

    for distance in sorted(distances | {d - 1 for d in distances if d}):
        counts = pairs(distance)[:span] + pairs(distance + 1)[span:]
        skip = int(distance == 0)
        yield distance * span + np.arange(skip, span), counts[skip:]


def rhythm(seconds: np.ndarray, **sizes: int) -> tuple[int, float] | None:
    """Period and score of sorted, distinct ``seconds``; None without a candidate.

    With k active seconds among n, a lag at which m pairs lie scores
    (n*m - k*k) / (n*k - k*k).  Candidates are the lags above the least one that
    scores 0 or less, up to n/2; the period is the least candidate with 80% of
    the greatest m among them.
    """
    k, n = len(seconds), int(seconds[-1] - seconds[0]) + 1
    if n == k:
        return None
    expected, dipped, top, records = 1, False, 0, []
    for lags, counts in lag_counts(seconds, **sizes):
        counts = counts[lags <= n // 2]
        lags = lags[:len(counts)]
        if not dipped:
            unbroken = lags == expected + np.arange(len(lags))
            ends = np.flatnonzero(~unbroken | (n * counts <= k * k))
            if not len(ends):
                expected += len(lags)
                continue
            dipped = True
            first = ends[0] + int(unbroken[ends[0]])
            lags, counts = lags[first:], counts[first:]
        # Only a count above all before it can be the first to reach some share of the greatest.
        before = np.maximum.accumulate(np.concatenate([[top], counts]))
        higher = np.flatnonzero(counts > before[:-1])
        records += zip(lags[higher].tolist(), counts[higher].tolist())
        top = int(before[-1])
    if not records:
        return None
    lag, m = next((lag, m) for lag, m in records if 5 * m >= 4 * top)
    return lag, (n * m - k * k) / (n * k - k * k)


def _rhythms(seconds: pa.Array) -> pa.Array:
    found = [rhythm(s.values.to_numpy()) for s in seconds]
    return pa.array([f and {"period_seconds": f[0], "score": f[1]} for f in found],
                    pa.struct([("period_seconds", pa.int64()), ("score", pa.float64())]))


def beacon_flows(packets: DataFrame, min_seconds: int = 10, min_score: float = 0.5) -> DataFrame:
    """Flows of at least ``min_seconds`` active seconds whose rhythm scores ``min_score`` or more."""
    ship_package(packets.sparkSession)
    second = F.floor(F.unix_micros("ts") / 1_000_000).alias("second")
    active = packets.select(*FLOW_KEY, second).distinct().groupBy(*FLOW_KEY).agg(
        F.sort_array(F.collect_list("second")).alias("seconds"))
    find = F.arrow_udf(_rhythms, "period_seconds long, score double").asNondeterministic()
    judged = active.filter(F.size("seconds") >= min_seconds).select(
        *FLOW_KEY, F.size("seconds").cast("long").alias("active_seconds"), find("seconds").alias("found"))
    return judged.filter(F.col("found.score") >= min_score).select(*FLOW_KEY, "active_seconds", "found.*")
