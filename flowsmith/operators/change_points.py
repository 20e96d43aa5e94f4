"""When the traffic level of each site shifted, by least-cost segments of its packets per minute.

Packets are counted by site and minute first.  One row then holds a site's busy
minutes, so its size depends on how long the log is and not on its traffic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.operators.catalog import located_packets
from flowsmith.session import ensure_checkpoint_dir, ship_package

#: Costs that differ by a smaller share than this are equal but for rounding.
ROUNDING = 1e-12


def segment_starts(values: np.ndarray) -> list[int]:
    """Where the segments of ``values`` begin that together cost least.

    A segment costs its squared differences from its mean, plus 2 * v * ln(n); v is half
    the mean squared difference of neighbours.  Of equal costs, the fewest segments
    win, then the earliest first differing cut.
    """
    n = len(values)
    steps = np.diff(values).astype(float)
    if not steps.any():
        return [0]
    penalty = np.mean(steps ** 2) * np.log(n)
    centred = values.astype(float) - np.round(values.mean())
    sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (centred, centred ** 2))
    cost, count, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    ends = np.array([n])
    for i in range(n - 1, -1, -1):
        apart = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        total = apart + cost[ends]
        least = total.min()
        same = ends[total <= least + ROUNDING * (1 + least)]
        end = min(same, key=lambda j: (count[j], j))
        cost[i], count[i], following[i] = least + penalty, count[end] + 1, end
        # An end that is worse than a cut here stays worse for all earlier starts.
        ends = np.append(ends[total <= cost[i] * (1 + ROUNDING) + ROUNDING], i)
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def _segments(series: pa.Array, first: int, last: int) -> pa.Array:
    """Segments of each series of (minute, packets) over all minutes from ``first`` to ``last``."""
    out = []
    for busy in series:
        values = np.zeros(last - first + 1, np.int64)
        values[busy.values.field("minute").to_numpy() - first] = busy.values.field("packets").to_numpy()
        starts = segment_starts(values)
        lengths = np.diff([*starts, len(values)])
        out.append([{"start": first + s, "minutes": int(m), "packets": int(p)}
                    for s, m, p in zip(starts, lengths, np.add.reduceat(values, starts))])
    return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("minutes", pa.int64()), ("packets", pa.int64())])))


def traffic_change_points(packets: DataFrame, capture_files: DataFrame, sensors: DataFrame) -> DataFrame:
    """Segments of steady traffic for each site, with their packets per minute; null is the site of unlisted files."""
    ship_package(packets.sparkSession)
    ensure_checkpoint_dir(packets.sparkSession)
    minute = F.floor(F.unix_micros("ts") / 60_000_000).alias("minute")
    per_file = packets.groupBy("capture_file", minute).agg(F.count("*").alias("packets"))
    busy = located_packets(per_file, capture_files, sensors).groupBy("site", "minute").agg(
        F.sum("packets").alias("packets")).checkpoint()
    first, last = busy.agg(F.min("minute"), F.max("minute")).first()

    @F.arrow_udf("array<struct<start: long, minutes: long, packets: long>>")
    def cut(series: pa.Array) -> pa.Array:
        return _segments(series, first, last)

    segments = busy.groupBy("site").agg(F.collect_list(F.struct("minute", "packets")).alias("series")).select(
        "site", F.posexplode(cut("series")).alias("segment_no", "segment"))
    return segments.select("site", F.col("segment_no").cast("long").alias("segment_no"),
                           F.timestamp_seconds(F.col("segment.start") * 60).alias("start_minute"), "segment.minutes",
                           "segment.packets", (F.col("segment.packets") / F.col("segment.minutes")).alias("mean_packets"))
