"""Scans followed by a connection against a plain loop, with hosts cut into parts of few packets."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from flowsmith.operators.patterns import ScanRule, _candidates, scan_then_connection
from flowsmith.plans import reports
from frames import data_dir


def plain_patterns(rows, rule):
    """The rule as stated: all packets since quiet began, or since the alarm, are looked at again each time."""
    found = []
    for host in {r[1] for r in rows}:
        since, alarm = [], None
        for seq, _, ip, port, at in [r for r in rows if r[1] == host]:
            if alarm and at - alarm[1] > rule.alarm_lasts.total_seconds():
                since, alarm = [], None
            since.append(((ip, port), at))
            if alarm:
                if sum(d == (ip, port) for d, _ in since) == rule.packets:
                    found.append((host, alarm[0], seq, ip, port))
                    since, alarm = [], None
            elif len({d for d, t in since if at - t < rule.within.total_seconds()}) >= rule.destinations:
                since, alarm = [], (seq, at)
    return sorted(found)


@pytest.mark.parametrize("part_rows", [7, 60, 10_000])
def test_patterns_equal_a_plain_loop(spark, part_rows):
    draw, at, rows = random.Random(part_rows), 0, []
    for seq in range(4000):
        # Equal times, steps of exactly a limit, and long silences.
        at += draw.choice([0, 0, 1, 1, 2, 10] + [200] * (draw.random() < 0.05))
        host = draw.choice(["busy"] * 6 + ["b", "c", ""])
        rows.append((seq, host, draw.choice(["x", "x", "x", "y", "z", "w"]), draw.choice(["1", "1", "2"]), at))
    rule = ScanRule(4, timedelta(seconds=10), 5, timedelta(seconds=60))
    packets = spark.createDataFrame(rows, "seq long, src_ip string, dst_ip string, dst_port string, at long").withColumn(
        "ts", F.timestamp_seconds("at"))
    expected = plain_patterns(rows, rule)
    assert len(expected) > 50
    assert sorted(map(tuple, scan_then_connection(packets, rule, part_rows).collect())) == expected
    if part_rows == 60:
        assert scan_then_connection(packets.limit(0), rule).count() == 0


def test_patterns_of_the_log_equal_a_plain_loop(spark):
    tables_dir = data_dir("sf0.001")
    packets = reports.packets(spark, tables_dir, with_seq=True)
    rows = packets.orderBy("seq").select("seq", "src_ip", "dst_ip", "dst_port", F.unix_micros("ts") / 1e6).collect()
    got = reports.scan_then_connection(spark, tables_dir).collect()
    assert sorted(map(tuple, got)) == plain_patterns(list(map(tuple, rows)), ScanRule())


def test_packets_are_put_in_order_once(spark):
    packets = spark.createDataFrame([(i, "a", f"b{i % 3}", "1", i) for i in range(30)],
                                    "seq long, src_ip string, dst_ip string, dst_port string, at long")
    rows = _candidates(packets.withColumn("ts", F.timestamp_seconds("at")), ScanRule(3, packets=5), 10)
    assert rows.count() == 30
    # Both sides of the last join read stored rows.
    assert "Window" not in rows._jdf.queryExecution().optimizedPlan().toString()
