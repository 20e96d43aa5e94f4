"""Line splitting, validity and quarantine on hand-written lines."""

from pyspark.sql import functions as F

from frames import at, lines_frame
from flowsmith.operators import ingest


def _parse(spark, texts):
    rows = [("f", i + 1, at(i), at(i), t) for i, t in enumerate(texts)]
    lines = lines_frame(spark, rows)
    good = {r.line_no: (r.src_ip, r.src_port, r.dst_ip, r.dst_port)
            for r in ingest.parse_packets(lines).collect()}
    bad = {r.line_no: (r.reason, r.token_count)
           for r in ingest.quarantine_bad_lines(lines).collect()}
    return good, bad


def test_fields_are_positional_and_exact(spark):
    good, bad = _parse(spark, [
        "TCP a 1 b 2",
        "UDP a 1 b 2 extra",
        "TCP a 01 b 2",
        "TCP  a 1 b 2",          # doubled space shifts the fields
        "TCP a 1 b 2   ",        # trailing spaces are dropped
        "tcp a 1 b 2\r",         # carriage return stays in the last token
    ])
    assert good[1] == ("a", "1", "b", "2")
    assert good[2] == ("a", "1", "b", "2")
    assert good[3] == ("a", "01", "b", "2")
    assert good[4] == ("", "a", "1", "b")
    assert good[5] == ("a", "1", "b", "2")
    assert good[6] == ("a", "1", "b", "2\r")
    assert bad == {}


def test_short_and_null_lines_are_quarantined(spark):
    good, bad = _parse(spark, [
        "TCP a 1 b",
        "TCP a 1 b ",
        "",
        "   ",
        "TCP\ta\t1\tb\t2",
        None,
        "# comment line",
    ])
    assert good == {}
    assert bad[1] == ("short_line", 4)
    assert bad[2] == ("short_line", 4)
    assert bad[3] == ("short_line", 0)
    assert bad[4] == ("short_line", 0)
    assert bad[5] == ("short_line", 1)
    assert bad[6] == ("null_line", 0)
    assert bad[7] == ("short_line", 3)


def test_repeated_lines_count_once_and_seq_is_dense(spark):
    rows = [("b", 1, at(5), at(6), "TCP a 1 b 2"),
            ("b", 1, at(5), at(6), "TCP a 1 b 2"),
            ("a", 2, at(5), at(7), "TCP a 1 b 2"),
            ("a", 1, None, at(3), "TCP c 1 d 2"),
            ("a", 3, at(1), at(9), "x")]
    packets = ingest.parse_packets(lines_frame(spark, rows))
    got = sorted((r.seq, r.capture_file, r.line_no) for r in packets.collect())
    # Arrival order: event time (capture, else receive), then file, then line.
    assert got == [(0, "a", 1), (1, "a", 2), (2, "b", 1)]


def test_every_line_lands_in_exactly_one_output(spark):
    rows = [("f", i, at(i), at(i), t) for i, t in
            enumerate(["TCP a 1 b 2", None, "", "a b", "TCP a 1 b 2 3", "TCP a 1 b 2"])]
    rows.append(rows[0])
    lines = lines_frame(spark, rows)
    good = ingest.parse_packets(lines, with_seq=False).select("capture_file", "line_no")
    bad = ingest.quarantine_bad_lines(lines).select("capture_file", "line_no")
    both = good.unionByName(bad)
    assert both.count() == lines.select("capture_file", "line_no").distinct().count()
    assert both.distinct().count() == both.count()


def test_head_lines_in_file_order(spark):
    rows = [("b", 1, at(0), at(0), "x"), ("a", 2, at(0), at(0), None),
            ("a", 1, at(0), at(0), "y"), ("a", 1, at(0), at(0), "y")]
    lines = lines_frame(spark, rows)
    head = ingest.head_lines(lines, 10).orderBy("line_seq").collect()
    assert [(r.line_seq, r.capture_file, r.line_no, r.line) for r in head] == [
        (0, "a", 1, "y"), (1, "a", 2, None), (2, "b", 1, "x")]
    assert ingest.head_lines(lines, 2).count() == 2
    assert ingest.head_lines(lines, 0).count() == 0


def test_stamp_ingest_time_is_one_value(spark):
    rows = [("f", i, None, at(i), "TCP a 1 b 2") for i in range(5)]
    stamped = ingest.stamp_ingest_time(lines_frame(spark, rows))
    assert stamped.select(F.countDistinct("ingest_ts")).first()[0] == 1
    assert stamped.count() == 5
