"""Steady flows against a direct reading of the rule, and weighted samples against true totals."""

import random
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.operators.beacons import beacon_flows, rhythm
from flowsmith.operators.flow_sample import weighted_flow_sample
from flowsmith.plans import reports
from frames import data_dir


def plain_rhythm(seconds):
    active, k, n = set(seconds), len(seconds), seconds[-1] - seconds[0] + 1
    if n == k:
        return None
    m = {lag: sum(t + lag in active for t in active) for lag in range(1, n // 2 + 1)}
    low = next((lag for lag in m if n * m[lag] <= k * k), n)
    candidates = {lag: m[lag] for lag in m if lag > low}
    if not any(candidates.values()):
        return None
    lag = next(lag for lag in candidates if 5 * m[lag] >= 4 * max(candidates.values()))
    return lag, (n * m[lag] - k * k) / (n * k - k * k)


@pytest.mark.parametrize("sizes", [{}, {"few": 0, "span": 16}, {"few": 0, "span": 128}])
def test_rhythm_equals_the_plain_rule(sizes):
    draw = random.Random(4)
    for _ in range(150):
        n, period = draw.randrange(12, 400), draw.randrange(2, 30)
        beats = {t for t in range(0, n, period) if draw.random() < 0.9} | set(draw.sample(range(n), draw.randrange(2, 9)))
        far = {10_000 + t for t in beats} if draw.random() < 0.2 else set()
        seconds = sorted(beats | far)
        assert rhythm(np.array(seconds), **sizes) == plain_rhythm(seconds)


def test_planted_beacons_are_found(spark):
    draw = random.Random(9)
    steady = [60 * i for i in range(100) if i % 10] * 2
    chance = draw.sample(range(6000), 90)
    rows = [(*flow, float(t) + 0.5) for flow, times in {("a", "1", "b", "2"): steady, ("c", "1", "b", "2"): chance,
            ("d", "1", "b", "2"): list(range(50)), ("e", "1", "b", "2"): [0, 60, 120]}.items() for t in times]
    packets = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FLOW_KEY) + ", at double").withColumn(
        "ts", F.timestamp_seconds("at"))
    assert [(r["src_ip"], r["active_seconds"], r["period_seconds"]) for r in beacon_flows(packets).collect()] == [("a", 90, 60)]
    assert beacon_flows(packets.limit(0)).count() == 0


def test_samples_estimate_groups_without_bias(spark):
    counts = [1 + (i * i) % 17 + (500 if i == 7 else 0) for i in range(80)]
    flows = spark.createDataFrame([(f"h{i % 2}", str(i), "b", "2", n) for i, n in enumerate(counts)],
                                  ", ".join(f"{c} string" for c in FLOW_KEY) + ", packet_count long").coalesce(1)
    seeds = range(30)
    samples = [weighted_flow_sample(flows, 25, seed).withColumn("seed", F.lit(seed)) for seed in seeds]
    got = reduce(lambda a, b: a.union(b), samples).toPandas()
    assert (got.groupby("seed").size() == 25).all() and not got.duplicated(["seed", "src_port"]).any()
    assert (got[got["packet_count"] > 500].groupby("seed").size() == 1).sum() == len(seeds)
    for host in (0, 1):
        mean = got[got["src_ip"] == f"h{host}"]["weight"].sum() / len(seeds)
        assert mean == pytest.approx(sum(counts[host::2]), rel=0.1)
    whole = weighted_flow_sample(flows, 80).toPandas()
    assert len(whole) == 80 and (whole["weight"] == whole["packet_count"]).all()


def test_sample_of_the_log_has_its_total(spark):
    tables_dir = data_dir("sf0.001")
    sample = reports.weighted_flow_sample(spark, tables_dir).toPandas()
    total = reports.packets(spark, tables_dir).count()
    assert sample["weight"].sum() == pytest.approx(total, rel=0.15)
