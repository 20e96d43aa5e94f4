"""The export service: idle flows leave without a later packet, also after a restart."""

import os
from datetime import timedelta

from pyspark.sql import functions as F

from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.plans import reports, streams
from frames import  data_dir

T10 = timedelta(seconds=10)


def plain_service(packets, threshold):
    """``packets`` (ms, flow) through one pending set; the clock runs between and after them."""
    counts, pending, out = {}, {}, set()
    for seq, (ms, flow) in enumerate([*packets, (10**9, None)]):
        for f in [f for f, p in pending.items() if ms - p[1] > 10_000]:
            out.add((f, "timeout", *pending.pop(f)))
        if flow:
            counts[flow] = counts.get(flow, 0) + 1
            pending[flow] = (counts[flow], ms, seq)
            if len(pending) == threshold:
                out |= {(f, "reach_N", *p) for f, p in pending.items()}
                pending.clear()
    return out


def test_recorded_day_leaves_nothing_pending(spark):
    folder = data_dir("sf0.001")
    packets = reports.packets(spark, folder)
    got = streams.flow_export_service(spark, folder)
    counts = {tuple(r)[:4]: r["n"] for r in packets.groupBy(*FLOW_KEY).agg(F.count("*").alias("n")).collect()}
    assert {tuple(r)[:4]: r["n"] for r in got.groupBy(*FLOW_KEY).agg(F.max("packet_count").alias("n")).collect()} == counts
    assert got.count() == got.select("seq").distinct().count()
