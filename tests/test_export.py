"""Flow export rules: hand-written cases and comparison with a plain loop."""

import os
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from brute_force import export_loop
from frames import data_dir, packets_from_flows
from flowsmith import session
from flowsmith.operators import export, ingest
from flowsmith.plans import reports

T10 = timedelta(seconds=10)


def _exports(spark, flows_at, timeout=T10, threshold=None, block_rows=1 << 20):
    packets = ingest.parse_packets(packets_from_flows(spark, flows_at))
    out = export.export_flows(packets, timeout, threshold, include_open=True,
                              block_rows=block_rows)
    rows = out.orderBy(F.col("export_seq").asc_nulls_last(), "seq").collect()
    name = {f"10.0.0.{ord(c)}": c for c, _ in flows_at}
    return [(r.reason, f"{name[r.src_ip]}:{r.packet_count}") for r in rows]


def _by_reason(rows):
    got = {}
    for reason, item in rows:
        got.setdefault(reason, []).append(item)
    return {k: sorted(v) for k, v in got.items()}


def test_counts_survive_a_flush(spark):
    flows = [(c, 0) for c in "AABCABBDA"]
    got = _by_reason(_exports(spark, flows, threshold=3))
    assert got == {"reach_N": sorted(["A:2", "B:1", "C:1", "A:3", "B:3", "D:1"]),
                   "open": ["A:4"]}


def test_gap_equal_to_timeout_does_not_expire(spark):
    flows = [("A", 0), ("A", 10000), ("B", 20000), ("B", 20001), ("A", 25000), ("C", 40000)]
    got = _by_reason(_exports(spark, flows))
    assert got == {"timeout": ["A:2", "A:3", "B:2"], "open": ["C:1"]}


def test_threshold_comes_first(spark):
    flows = [("A", 0), ("B", 1000), ("C", 20000)]
    assert _by_reason(_exports(spark, flows, threshold=3)) == {
        "reach_N": ["A:1", "B:1", "C:1"]}


def test_timeout_delays_threshold(spark):
    flows = [("A", 0), ("B", 11000), ("C", 12000), ("A", 13000), ("D", 14000)]
    got = _exports(spark, flows, threshold=3)
    assert got[0] == ("timeout", "A:1")
    assert _by_reason(got) == {"timeout": ["A:1"], "reach_N": ["A:2", "B:1", "C:1"],
                               "open": ["D:1"]}


def test_flow_returning_after_deadline(spark):
    assert _by_reason(_exports(spark, [("A", 0), ("A", 10001)])) == {
        "timeout": ["A:1"], "open": ["A:2"]}


def test_active_flow_stays(spark):
    assert _by_reason(_exports(spark, [("A", 0), ("A", 6000), ("A", 12000)])) == {
        "open": ["A:3"]}


def test_all_expired_flows_go(spark):
    flows = [("A", 0), ("B", 0), ("C", 0), ("D", 11000)]
    assert _by_reason(_exports(spark, flows)) == {"timeout": ["A:1", "B:1", "C:1"],
                                                  "open": ["D:1"]}


def test_threshold_below_one_is_rejected(spark):
    packets = ingest.parse_packets(packets_from_flows(spark, [("A", 0)]))
    with pytest.raises(ValueError):
        export.export_flows(packets, T10, 0)


def _compare_with_loop(spark, packets, timeout_s, threshold, block_rows):
    rows = packets.select("seq", F.unix_micros("ts").alias("us"), "src_ip", "src_port",
                          "dst_ip", "dst_port").orderBy("seq").collect()
    plain = [(r.seq, r.us, (r.src_ip, r.src_port, r.dst_ip, r.dst_port)) for r in rows]
    timeout = None if timeout_s is None else timedelta(seconds=timeout_s)
    got = export.export_flows(packets, timeout, threshold, include_open=True,
                              block_rows=block_rows).collect()
    got = sorted(((r.src_ip, r.src_port, r.dst_ip, r.dst_port), r.reason, r.packet_count,
                  r.seq, r.export_seq) for r in got)
    expected = export_loop(plain, None if timeout_s is None else timeout_s * 1_000_000,
                           threshold, include_open=True)
    expected = sorted((k, reason, c, s, e) for k, reason, c, _, s, e in expected)
    assert got == expected
    return Counter(r[1] for r in got)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_inputs_match_plain_loop(spark, seed):
    rng = random.Random(seed)
    flows_at, ms = [], 0
    for _ in range(400):
        ms += rng.choice([0, 0, 500, 2000, 9000, 10000, 10001, 15000])
        flows_at.append((chr(65 + min(int(rng.paretovariate(1.2)) - 1, 25)), ms))
    packets = ingest.parse_packets(packets_from_flows(spark, flows_at)).checkpoint()
    for timeout_s, threshold, block_rows in [(10, 5, 37), (10, 3, 1 << 20), (None, 4, 23),
                                             (10, None, 50), (30, 8, 64), (None, 12, 6)]:
        _compare_with_loop(spark, packets, timeout_s, threshold, block_rows)


def test_log_sample_matches_plain_loop(spark):
    packets = reports.packets(spark, data_dir("sf0.001"), with_seq=True).checkpoint()
    seen = Counter()
    for timeout_s, threshold, block_rows in [(10, 50, 300), (3600, 40, 1000),
                                             (None, 60, 500), (10, None, 400)]:
        seen += _compare_with_loop(spark, packets, timeout_s, threshold, block_rows)
    assert seen["reach_N"] > 0 and seen["timeout"] > 0


def test_flush_points_and_totals(spark):
    flows = [(c, 0) for c in "AABCABBDA"]
    packets = ingest.parse_packets(packets_from_flows(spark, flows))
    exports = export.export_flows(packets, T10, 3, include_open=True)
    points = export.flush_points(exports, packets).orderBy("flush_no").collect()
    assert [(p.flush_no, p.export_seq, p.first_seq, p.timeouts_before) for p in points] == [
        (0, 3, 1, 0), (1, 7, 4, 0)]
    totals = {r.reason: (r.exports, r.flows, r.max_count)
              for r in export.export_reason_totals(exports).collect()}
    assert totals == {"reach_N": (6, 4, 3), "open": (1, 1, 4)}
    latest = {(r.reason, r.src_ip): r.packet_count
              for r in export.latest_export_per_flow(exports).collect()}
    assert latest[("reach_N", "10.0.0.65")] == 3


def test_open_flows_match_open_exports(spark):
    flows = [("A", 0), ("B", 0), ("C", 0), ("D", 11000)]
    packets = ingest.parse_packets(packets_from_flows(spark, flows))
    exports = export.export_flows(packets, T10, None, include_open=True)
    opened = export.open_flows_at_end(exports).collect()
    assert [(r.src_ip, r.packet_count) for r in opened] == [("10.0.0.68", 1)]


def _compare_sets_with_loop(packets, timeout_s, threshold, block_rows):
    plain = {}
    for r in packets.orderBy("seq").collect():
        us = int(r.ts.timestamp() * 1_000_000)
        plain.setdefault(r.probe, []).append((r.seq, us, (r.src_ip, r.src_port, r.dst_ip, r.dst_port)))
    expected = [(repr(probe), k, reason, c, s, e) for probe, rows in plain.items()
                for k, reason, c, _, s, e in export_loop(
                    rows, None if timeout_s is None else timeout_s * 1_000_000, threshold, include_open=True)]
    got = export.export_flows_by(packets, "probe", None if timeout_s is None else timedelta(seconds=timeout_s),
                                 threshold, include_open=True, block_rows=block_rows).collect()
    got = [(repr(r.probe), (r.src_ip, r.src_port, r.dst_ip, r.dst_port), r.reason, r.packet_count, r.seq, r.export_seq)
           for r in got]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    return Counter(r[2] for r in got)


@pytest.mark.parametrize("seed", [4, 5])
def test_pending_set_per_probe_matches_plain_loops(spark, seed):
    rng = random.Random(seed)
    flows_at, ms = [], 0
    for _ in range(500):
        ms += rng.choice([0, 0, 300, 1000, 4000, 10000, 10001])
        flows_at.append((chr(65 + min(int(rng.paretovariate(1.1)) - 1, 25)), ms))
    packets = ingest.parse_packets(packets_from_flows(spark, flows_at))
    # Probes of very different size; one is null.
    packets = packets.withColumn("probe", F.when(F.col("seq") % 11 < 7, 3).when(F.col("seq") % 11 < 10, 1)
                                 .when(F.col("seq") < 250, 2)).checkpoint()
    seen = Counter()
    for timeout_s, threshold, block_rows in [(10, 4, 37), (30, 6, 64), (None, 4, 23), (10, None, 50), (None, 9, 1 << 20)]:
        seen += _compare_sets_with_loop(packets, timeout_s, threshold, block_rows)
    assert min(seen["reach_N"], seen["timeout"], seen["open"]) > 20


def test_steps_are_removed_when_their_block_ends(spark):
    with session.passing_steps(spark):
        outer = session.kept(spark.range(5))
        with session.passing_steps(spark):
            inner = session.kept(outer.selectExpr("id + 1 AS id"))
            assert inner.count() == 5
        assert not any(os.path.exists(f.removeprefix("file://")) for f in inner.inputFiles())
        assert outer.count() == 5
        folder = os.path.dirname(outer.inputFiles()[0].removeprefix("file://"))
        assert os.path.exists(folder)
    assert not os.path.exists(folder)


def test_one_task_never_searches_a_share_of_a_large_log(spark, monkeypatch):
    searched, search = [], export.flush_positions

    def noted(rows, n, threshold, has_timeout, block_rows):
        searched.append(block_rows)
        return search(rows, n, threshold, has_timeout, block_rows)

    # As for a log of many million packets.
    monkeypatch.setattr(export, "block_rows_for", lambda *_: 1 << 20)
    monkeypatch.setattr(export, "flush_positions", noted)
    packets = ingest.parse_packets(packets_from_flows(spark, [("A", 0), ("B", 1), ("A", 2)]))
    assert export.threshold_export(packets, 2).count() == 2
    assert searched == [1 << 18]


@pytest.mark.parametrize("timeout_s", [1, 10, 60])
def test_deadlines_are_found_across_blocks_of_packets(spark, monkeypatch, timeout_s):
    monkeypatch.setattr(export, "DEADLINE_ROWS", 7)
    rng = random.Random(timeout_s)
    flows_at, ms = [], 0
    for _ in range(200):
        ms += rng.choice([0, 0, 300, 1000, 4000, 10000, 10001])
        flows_at.append((rng.choice("ABCDEFGH"), ms))
    packets = ingest.parse_packets(packets_from_flows(spark, flows_at))
    packets = packets.withColumn("probe", F.when(F.col("seq") % 5 < 3, F.col("seq") % 2)).checkpoint()
    updates = export.flow_updates(packets).checkpoint()
    got = {r.seq: r.due for r in export.expiring_updates(updates, timedelta(seconds=timeout_s)).collect()}
    expected = {}
    for i, (flow, at) in enumerate(flows_at):
        due = next((j for j, (_, t) in enumerate(flows_at) if t > at + timeout_s * 1000), None)
        after = next((j for j in range(i + 1, len(flows_at)) if flows_at[j][0] == flow), None)
        if after is None or due is not None and due <= after:
            expected[i] = due
    assert got == expected
    assert _compare_sets_with_loop(packets, timeout_s, None, 50)["timeout"] > 0
