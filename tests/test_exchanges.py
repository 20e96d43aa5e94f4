"""Steps over whole logs that must not sort or exchange the packets more than needed."""

import os

from datetime import timedelta

from frames import at, lines_frame, packets_from_flows
from flowsmith.functions.ordering import number_rows, one_per_key
from flowsmith.functions.parsing import is_valid_line, packet_fields
from flowsmith.operators import export, history, ingest
from flowsmith.session import session_settings
from flowsmith.sources import tables
from flowsmith.streaming import sources

#: Spark then broadcasts only where the code asks for it.
BY_REQUEST = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_removed_with_one_sort(spark):
    rows = spark.createDataFrame([("f", 1, "x"), ("f", 1, "x"), ("f", 2, "y"), (None, 1, "z"), (None, 1, "z")],
                                 "file string, no long, line string")
    key = ["file", "no"]
    unique = one_per_key(rows.repartition(*key), key)
    assert _plan(unique).count(" Sort [") == 1
    assert sorted(unique.collect(), key=str) == sorted(rows.distinct().collect(), key=str)
    numbered = number_rows(rows, key, dedupe=True).orderBy("seq").collect()
    assert [(r.file, r.no, r.seq) for r in numbered] == [(None, 1, 0), ("f", 1, 1), ("f", 2, 2)]


def test_only_the_leading_tokens_of_a_line_are_split(spark):
    # Made-up lines: one with a long payload, and some at the edge of being valid.
    lines = ["TCP a 1 b 2" + " ff" * 5000, "TCP a 1 b 2   ", "TCP a 1 b", "TCP a 1 b ", "TCP a 1  2", "", None]
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    kept = rows.where(is_valid_line(rows["line"])).select(*packet_fields(rows["line"]))
    assert [tuple(r) for r in kept.collect()] == [("TCP", "a", "1", "b", "2")] * 2 + [("TCP", "a", "1", "", "2")]
    assert ", -1)" not in _plan(kept)


def test_numbering_reads_the_lines_without_storing_them_first(spark, monkeypatch):
    stored = []
    monkeypatch.setattr("flowsmith.functions.ordering.kept", lambda df: stored.append(df) or df.checkpoint())
    monkeypatch.setattr(ingest, "kept", lambda df: stored.append(df) or df, raising=False)
    lines = lines_frame(spark, [("f", 1, at(1), at(1), "TCP a 1 b 2"), ("f", 1, at(1), at(1), "TCP a 1 b 2")])
    assert ingest.parse_packets(lines).count() == 1
    assert len(stored) == 1


def test_text_logs_are_numbered_without_an_exchange_of_their_lines(spark, scratch):
    with open(os.path.join(scratch, "a.log"), "w") as out:
        out.write("TCP a 1 b 2\nTCP a 1 b 3\n")
    with session_settings(spark, BY_REQUEST):
        assert "SortMergeJoin" not in _plan(tables.read_text_log(spark, scratch))


def test_packets_find_their_pending_set_without_an_exchange(spark):
    placed = spark.createDataFrame([(None, 0), (None, 1), (7, 2), (7, 3), (7, 4)], "_value long, seq long")
    with session_settings(spark, BY_REQUEST):
        bounded = export.with_set_bounds(placed)
        assert "SortMergeJoin" not in _plan(bounded)
        assert {(r.seq, r.first_seq, r.last_seq) for r in bounded.collect()} == {
            (0, 0, 1), (1, 0, 1), (2, 2, 4), (3, 2, 4), (4, 2, 4)}


def test_only_entries_that_a_block_leads_to_are_chained(spark):
    jump = spark.createDataFrame([(e, 130) for e in range(60)] + [(e, 260 if e < 150 else 270) for e in range(100, 160)]
                                 + [(e, None) for e in range(200, 300)], "e long, x long")
    assert {tuple(r) for r in export.led_to_entries(jump).collect()} == {(0, 130), (130, 260), (260, None), (270, None)}


def test_packets_that_only_replace_an_update_are_not_stored(spark, monkeypatch):
    stored, keep = [], export.kept
    monkeypatch.setattr(export, "kept", lambda df: stored.append(keep(df)) or stored[-1])
    packets = ingest.parse_packets(packets_from_flows(spark, [("A", ms) for ms in range(50)] + [("B", 99), ("A", 900)]))
    found = export.export_flows(packets, timedelta(milliseconds=100), 10, include_open=True).collect()
    assert {(r.seq, r.reason, r.packet_count) for r in found} == {(49, "timeout", 50), (50, "timeout", 1), (51, "open", 51)}
    assert max(df.count() for df in stored) <= 4


def test_history_as_of_keeps_the_order_that_packets_have(spark, monkeypatch):
    packets = ingest.parse_packets(packets_from_flows(spark, [("A", 1), ("A", 5)])).checkpoint()
    snapshots = spark.createDataFrame([], tables.FLOW_HISTORY_SCHEMA)
    stored = []
    monkeypatch.setattr("flowsmith.functions.ordering.kept", lambda df: stored.append(df) or df.checkpoint())
    assert history.flow_history_as_of(packets, snapshots).count() == 2
    assert not stored


def test_landed_lines_are_sorted_once_for_their_folders(spark):
    lines = lines_frame(spark, [("f", 1, at(1), at(1), "TCP a 1 b 2"), ("f", 1, at(1), at(1), "TCP a 1 b 2")])
    unique = sources.once_by_hour(lines)
    assert _plan(unique.sortWithinPartitions("hour")).count(" Sort [") == 1
    assert unique.count() == 1
