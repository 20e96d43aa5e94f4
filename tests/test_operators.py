"""Windows, keyed batches, per-flow operators and sketches on built inputs."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from frames import data_dir, at, lines_frame, packets_from_flows
from flowsmith.functions.ordering import number_rows, prefix_sum_by_position, suffix_min_by_position
from flowsmith.functions.keyed import keyed_sequence
from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.operators import flows, ingest, sketches, windows
from flowsmith.plans import reports


def test_latest_packet_prefers_later_arrival_on_equal_time(spark):
    rows = [("f", 1, at(5), at(5), "TCP a 1 b 2"), ("f", 2, at(5), at(5), "UDP a 1 b 2"),
            ("f", 3, at(4), at(4), "TCP a 1 b 2")]
    packets = ingest.parse_packets(lines_frame(spark, rows))
    got = flows.latest_packet(packets).collect()
    assert [(r.line_no, r.protocol, r.seq) for r in got] == [(2, "UDP", 2)]


def test_compact_keeps_highest_count_then_latest(spark):
    updates = spark.createDataFrame(
        [("a", "1", "b", "2", 0, 1, at(0)), ("a", "1", "b", "2", 1, 3, at(1)),
         ("a", "1", "b", "2", 2, 2, at(2)), ("a", "1", "b", "2", 3, 3, at(3))],
        "src_ip string, src_port string, dst_ip string, dst_port string, seq long, "
        "packet_count long, last_seen timestamp")
    got = flows.compact_flow_updates(updates).collect()
    assert [(r.packet_count, r.seq) for r in got] == [(3, 3)]


def test_tumbling_window_boundaries(spark):
    packets = ingest.parse_packets(packets_from_flows(spark, [("A", 0), ("A", 599), ("A", 600)]))
    got = sorted((r.window_start, r.packet_count)
                 for r in windows.tumbling_flow_counts(packets).collect())
    assert [c for _, c in got] == [2, 1]
    assert got[1][0] - got[0][0] == timedelta(milliseconds=600)


def test_cap_window_counts_keeps_first_101(spark):
    packets = ingest.parse_packets(packets_from_flows(spark, [("A", i * 700) for i in range(150)]))
    capped = windows.cap_window_counts(windows.tumbling_flow_counts(packets))
    got = [r.record_no for r in capped.orderBy("record_no").collect()]
    assert got == list(range(101))


def test_keyed_sequence_matches_plain_ranks_across_blocks(spark):
    rng = random.Random(7)
    keys = [rng.choice("aaaaaaaabcd") for _ in range(500)]
    df = spark.createDataFrame([(k, i, i * 10) for i, k in enumerate(keys)],
                               "k string, seq long, v long")
    got = {r.seq: (r.key_rank, r.key_total, r.prev_seq, r.next_seq, r.prev_v)
           for r in keyed_sequence(df, ["k"], carry_cols=("v",), block_rows=16).collect()}
    seen, last = {}, {}
    for i, k in enumerate(keys):
        rank = seen.get(k, 0)
        seen[k] = rank + 1
        nxt = next((j for j in range(i + 1, len(keys)) if keys[j] == k), None)
        prev = last.get(k)
        last[k] = i
        assert got[i][0] == rank and got[i][2] == prev and got[i][3] == nxt
        assert got[i][4] == (None if prev is None else prev * 10)
    for i, k in enumerate(keys):
        assert got[i][1] == seen[k]


def test_dense_numbering_and_scans(spark):
    rng = random.Random(3)
    values = [rng.randint(0, 50) for _ in range(300)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v long, i long")
    numbered = number_rows(df, ["v", "i"], pos_col="pos", num_partitions=5).collect()
    order = sorted(range(len(values)), key=lambda i: (values[i], i))
    assert {r.i: r.pos for r in numbered} == {i: p for p, i in enumerate(order)}
    pos = spark.createDataFrame([(p, values[p]) for p in range(len(values))], "p long, v long")
    sums = {r.p: r.s for r in prefix_sum_by_position(pos, "p", "v", "s", block_rows=17).collect()}
    mins = {r.p: r.m for r in suffix_min_by_position(pos, "p", "v", "m", block_rows=17).collect()}
    for p in range(len(values)):
        assert sums[p] == sum(values[: p + 1])
        assert mins[p] == min(values[p:])


def test_flow_sessions_split_on_long_gaps(spark):
    flows_at = [("A", 0), ("A", 10000), ("A", 20001), ("A", 20002), ("B", 50000)]
    packets = ingest.parse_packets(packets_from_flows(spark, flows_at))
    got = sorted((r.src_ip, r.session_no, r.packet_count, r.first_seq)
                 for r in flows.flow_sessions(packets).collect())
    assert got == [("10.0.0.65", 0, 2, 0), ("10.0.0.65", 1, 2, 2), ("10.0.0.66", 0, 1, 4)]


def test_sketches_meet_their_bounds(spark):
    tables_dir = data_dir("sf0.01")
    packets = reports.packets(spark, tables_dir).checkpoint()
    counts = flows.flow_counts(packets).checkpoint()
    exact = counts.count()
    n = packets.count()
    est = sketches.approx_distinct_flow_count(packets).first()
    assert est.packets == n
    assert abs(est.flows_estimate - exact) <= 0.02 * exact
    sizes = sorted(r.packet_count for r in counts.collect())
    # With ties a value covers a range of ranks; the q-th rank must fall in the
    # value's range widened by the error bound.
    for r in sketches.approx_flow_size_quantiles(counts).collect():
        below = sum(1 for s in sizes if s < r.packet_count)
        at_most = sum(1 for s in sizes if s <= r.packet_count)
        assert r.packet_count in sizes
        assert below <= (r.q + 0.01) * exact + 1
        assert at_most >= (r.q - 0.01) * exact - 1
    true = {(r.src_ip, r.src_port, r.dst_ip, r.dst_port): r.packet_count
            for r in counts.collect()}
    hh = {(r.src_ip, r.src_port, r.dst_ip, r.dst_port): r.est_packets
          for r in sketches.approx_heavy_hitter_flows(packets).collect()}
    for key, c in true.items():
        if c >= 0.001 * n:
            assert key in hh
    for key, e in hh.items():
        assert true[key] >= (0.001 - 0.0001) * n
        assert true[key] - 0.0001 * n <= e <= true[key]


def test_heavy_hitters_with_many_small_tasks(spark):
    # More distinct flows per task than counters, so the per-task cut is exercised.
    rng = random.Random(11)
    rows = [(f"10.0.{rng.randint(0, 40)}.{rng.randint(0, 200)}", "1", "h", "2")
            for _ in range(6000)] + [("hot", "1", "h", "2")] * 900
    packets = spark.createDataFrame(rows, "src_ip string, src_port string, dst_ip string, "
                                          "dst_port string").repartition(6)
    got = {r.src_ip: r.est_packets
           for r in sketches.approx_heavy_hitter_flows(packets, phi=0.05, eps=0.01).collect()}
    assert "hot" in got and 900 - 0.01 * 6900 <= got["hot"] <= 900


def test_window_distinct_estimate_close(spark):
    packets = reports.packets(spark, data_dir("sf0.001"))
    est = windows.approx_window_distinct_flows(packets).withColumnRenamed(
        "flows_estimate", "est")
    exact = windows.window_traffic_totals(packets, timedelta(minutes=1))
    joined = est.join(exact, "window_start").where(
        F.abs(F.col("est") - F.col("flows")) > 0.05 * F.col("flows"))
    assert joined.count() == 0


def test_anomaly_scores_flag_a_port_scan(spark):
    from flowsmith.operators import anomaly

    # Made-up traffic: twenty quiet hosts and one host sweeping 300 ports in a minute.
    rows = []
    for h in range(20):
        for m in range(10):
            rows.append(("f", len(rows) + 1, at(m * 60_000 + h), at(m * 60_000 + h),
                         f"TCP 10.1.0.{h} 5000 192.0.2.1 443"))
    for p in range(300):
        rows.append(("f", len(rows) + 1, at(120_000 + p), at(120_000 + p),
                     f"TCP 10.9.9.9 6000 192.0.2.7 {p}"))
    packets = ingest.parse_packets(lines_frame(spark, rows), with_seq=False)
    flagged = anomaly.flow_anomaly_scores(packets).where("flagged").collect()
    assert [(r.src_ip, r.dst_ports) for r in flagged] == [("10.9.9.9", 300)]


def test_a_task_counts_heavy_hitters_in_several_steps():
    k, flows = 20, [i % 3 if i % 2 else i for i in range(5000)]
    batches = [pa.RecordBatch.from_pylist([dict.fromkeys(FLOW_KEY, str(f)) for f in flows[i:i + 50]])
               for i in range(0, len(flows), 50)]
    *counters, packets = [r for b in sketches._misra_gries(k, counted_rows=120)(iter(batches)) for r in b.to_pylist()]
    assert packets == dict.fromkeys(FLOW_KEY) | {"_c": 5000} and len(counters) <= k
    found = {c["src_ip"]: c["_c"] for c in counters}
    for flow in "012":
        true = flows.count(int(flow))
        assert true - 5000 / (k + 1) <= found[flow] <= true
