"""Jobs and sinks: what is written reads back the same, and reruns behave."""

import os
import time

from pyspark.sql import functions as F

from frames import data_dir, at, lines_frame, packets_from_flows
from flowsmith.operators import flows, ingest
from flowsmith.plans import incremental, jobs, revisions
from flowsmith.sinks import files


def test_flow_export_job_records_match_rows(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "packet_lines.parquet"))
    rows = jobs.run_flow_export(spark, lines, scratch, threshold=40)
    back = files.read_flow_records(spark, os.path.join(scratch, "records"))
    expected = rows.select("reason", files.flow_record_line().alias("line"))
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0
    assert rows.count() > 0
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() > 0


def test_window_records_one_output_each(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "packet_lines.parquet"))
    capped = jobs.run_window_count(spark, lines, scratch)
    back = files.read_window_records(spark, os.path.join(scratch, "records"))
    assert back.count() == capped.count() == 101
    joined = capped.select("record_no", F.concat_ws(",", "flow_id", F.col("packet_count")
                                                    .cast("string")).alias("line"))
    assert joined.exceptAll(back).count() == 0


def test_head_samples_round_trip_verbatim(spark, scratch):
    # Made-up lines for the test, with odd spacing and control characters.
    texts = ["TCP a 1 b 2", " lead", "trail  ", "tab\tsep", "cr\r", None, ""]
    rows = [("f", i + 1, at(i), at(i), t) for i, t in enumerate(texts)]
    out = jobs.run_head_samples(spark, lines_frame(spark, rows), scratch,
                                samples=(("small", 3), ("all", 100)))
    for name, n in (("small", 3), ("all", 100)):
        back = [r.value for r in files.read_lines(spark, os.path.join(scratch, name)).collect()]
        expect = [t if t is not None else "" for t in texts][:n]
        assert back == expect
    assert out.where(F.col("sample") == "all").count() == len(texts)


def test_write_by_key_replaces_only_rewritten_keys(spark, scratch):
    keyed = spark.createDataFrame([("A/1:x", 0), ("A/1:x", 1), ("B", 2)], "k string, seq long")
    files.write_by_key(keyed, scratch, "k")
    rerun = spark.createDataFrame([("A/1:x", 5)], "k string, seq long")
    files.write_by_key(rerun, scratch, "k")
    back = sorted((r.k, r.seq) for r in files.read_by_key(spark, scratch, "k string, seq long")
                  .collect())
    assert back == [("A/1:x", 5), ("B", 2)]


def test_null_and_empty_keys_have_outputs_of_their_own(spark, scratch):
    schema = "k string, seq long"
    rows = [(None, 0), ("", 1), ("null", 2), (" A", 3), ("a", 4)]
    files.write_by_key(spark.createDataFrame(rows, schema), scratch, "k")
    assert len([f for f in os.listdir(scratch) if f.startswith("_key=")]) == 5
    files.write_by_key(spark.createDataFrame([("", 9)], schema), scratch, "k")
    back = {r.seq: r.k for r in files.read_by_key(spark, scratch, schema).collect()}
    assert back == {0: None, 9: "", 2: "null", 3: " A", 4: "a"}


def test_outputs_of_a_new_folder_can_be_replaced_by_key(spark, scratch):
    # Made-up keys with characters that paths can't hold, and one with rows for several tasks.
    schema = "k string, seq long"
    keys = [None, "", "null", " A", "a/b:%=*?[^]", "\u00fc\u2028,\n\\", "hot"]
    rows = [(k, i) for i, k in enumerate(keys)] + [("hot", i) for i in range(100, 30_000)]
    written = files.add_by_key(spark.createDataFrame(rows, schema), scratch, "k", ["seq"]).checkpoint()
    assert len([f for f in os.listdir(scratch) if f.startswith("_key=")]) == len(keys)
    got = files.read_files(written, scratch, schema)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, spark.createDataFrame(rows, schema).collect()))
    again = [(k, -1) for k in keys]
    files.write_by_key(spark.createDataFrame(again, schema), scratch, "k")
    assert {tuple(r) for r in files.read_by_key(spark, scratch, schema).collect()} == set(again)


def test_a_new_output_per_key_starts_no_process(spark, scratch):
    # Hadoop's local file system starts one to set each file's mode, which takes longer than writing it.
    rows = spark.range(20_000).selectExpr("cast(id as string) k", "id as seq")
    start = time.monotonic()
    assert files.read_files(files.add_by_key(rows, scratch, "k", ["seq"]).checkpoint(), scratch, rows.schema).count() == 20_000
    assert time.monotonic() - start < 60


def test_split_by_any_column_can_be_rerun(spark, scratch):
    for _ in range(2):
        rows = jobs.split_log_by_site(spark, data_dir("sf0.001"), scratch, key="sensor_id")
        assert rows.count() == rows.select("seq").distinct().count() > 0


def test_text_logs_are_exported(spark, scratch):
    # Made-up logs: equal lines are separate packets, and a CR doesn't end a line.
    logs, out = os.path.join(scratch, "logs"), os.path.join(scratch, "out")
    os.mkdir(logs)
    for name, text in (("b", "TCP c 1 d 2\nTCP a 1 b 2\r x\n"), ("a", "TCP a 1 b 2\nTCP a 1 b 2\nbad\n\n")):
        with open(os.path.join(logs, name), "w", newline="") as f:
            f.write(text)
    for _ in range(2):
        rows = jobs.run_text_log_export(spark, logs, out, threshold=2)
        got = sorted((r.seq, r.src_ip, r.reason, r.packet_count, r.export_seq) for r in rows.collect())
        assert got == [(1, "a", "reach_N", 2, 2), (2, "c", "reach_N", 1, 2), (3, "a", "open", 1, None)]
        assert files.read_flow_records(spark, os.path.join(out, "records")).count() == 3
        assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 2


def test_keyed_sink_writes_full_batches(spark, scratch):
    flows_at = [("A", i) for i in range(7)] + [("B", 100), ("B", 101)]
    packets = ingest.parse_packets(packets_from_flows(spark, flows_at))
    back = jobs.run_keyed_sink(spark, packets, scratch, size=3)
    assert sorted((r.seq, r.batch_no) for r in back.collect()) == [
        (0, 0), (1, 0), (2, 0), (3, 1), (4, 1), (5, 1)]


def test_ingest_rerun_overwrites(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "packet_lines.parquet"))
    packets, quarantine = jobs.run_ingest(spark, lines, scratch)
    first = packets.count()
    packets, quarantine = jobs.run_ingest(spark, lines, scratch)
    assert packets.count() == first
    keys = lines.select("capture_file", "line_no").distinct().count()
    assert packets.count() + quarantine.count() == keys


def test_incremental_totals_equal_recount_and_ignore_replays(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "packet_lines.parquet"))
    lines = lines.withColumn("_d", incremental.delivery_of(F.col("received_at")))
    hours = [r[0] for r in lines.select("_d").distinct().orderBy("_d").collect()][:3]
    for h in hours + hours[:1]:
        part = lines.where(F.col("_d") == h).drop("_d")
        incremental.apply_delivery(spark, scratch, h, part)
    got = incremental.current_totals(spark, scratch)
    subset = lines.where(F.col("_d").isin(hours)).drop("_d")
    expected = flows.flow_counts(ingest.parse_packets(subset, with_seq=False))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_text_logs_read_with_positions(spark, scratch):
    from flowsmith.sources import tables

    # Made-up capture logs, large enough to be split into several read blocks.
    expected = {}
    for f in range(3):
        path = os.path.join(scratch, f"cap{f}.netflow")
        with open(path, "w") as out:
            for i in range(20000):
                line = f"TCP 10.0.{f}.{i % 250} {40000 + i % 7} 192.0.2.1 443"
                out.write(line + "\n")
                expected[(f, i + 1)] = line
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = tables.read_text_log(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    seen = {(int(r.capture_file.rsplit("cap", 1)[1][0]), r.line_no): r.line for r in got}
    assert seen == expected
    packets = ingest.parse_packets(tables.read_text_log(spark, scratch).withColumn(
        "received_at", F.current_timestamp()), with_seq=False)
    assert packets.count() == 60000


def test_applying_a_day_twice_adds_it_once(spark, scratch):
    earlier = spark.createDataFrame(
        [("a", "1", "b", "2", 5, at(0)), ("c", "1", "d", "2", 7, None)],
        "src_ip string, src_port string, dst_ip string, dst_port string, "
        "packet_count long, last_seen timestamp")
    today = spark.createDataFrame(
        [("a", "1", "b", "2", 3, at(9)), ("e", "1", "f", "2", 1, at(8))],
        "src_ip string, src_port string, dst_ip string, dst_port string, "
        "packet_count long, last_seen timestamp")
    first = sorted(jobs.apply_day_totals(spark, scratch, "d1", earlier, today).collect())
    again = sorted(jobs.apply_day_totals(spark, scratch, "d1", earlier, today).collect())
    assert first == again
    got = {(r.src_ip, r.packet_count, r.seen_today) for r in first}
    assert got == {("a", 8, True), ("c", 7, False), ("e", 1, True)}


def test_window_revisions_do_not_depend_on_the_runs(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "packet_lines.parquet"))
    middle = lines.selectExpr("date_trunc('hour', percentile_approx(received_at, 0.5))").first()[0]
    whole = revisions.publish_revisions(spark, lines, os.path.join(scratch, "whole"))
    parts = os.path.join(scratch, "parts")
    revisions.publish_revisions(spark, lines.where(F.col("received_at") < F.lit(middle)), parts)
    for _ in range(2):
        got = revisions.publish_revisions(spark, lines, parts)
        assert sorted(got.collect()) == sorted(whole.collect())
    assert got.where("revision_no > 0").count() > 0
    assert revisions.publish_revisions(spark, lines.limit(0), os.path.join(scratch, "none")).count() == 0
