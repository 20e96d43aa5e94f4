"""Streaming jobs: final outputs equal the batch answer, across micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from brute_force import export_loop
from frames import assert_same, data_dir, duck
from flowsmith.functions import parsing as P
from flowsmith.plans import streams
from flowsmith.sources import tables
from flowsmith.streaming import sources as S

@pytest.fixture(scope="module")
def landed(spark):
    import tempfile

    tables_dir = data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="flowsmith-stream-")
    landing = os.path.join(base, "landing")
    lines = tables.read_packet_lines(spark, tables_dir)
    hours = S.hours_of(lines)
    for first, last in ((hours[0], hours[5]), (hours[6], hours[-1])):
        S.replay_by_hour(lines, landing, first, last)
    return tables_dir, landing


def _sql(tables_dir, sql):
    return duck(tables_dir).execute(sql).df()


def _arrival_loop(spark, tables_dir, timeout_s, threshold):
    lines = tables.read_packet_lines(spark, tables_dir).dropDuplicates(
        ["capture_file", "line_no"]).where(P.is_valid_line(F.col("line")))
    rows = (lines.select("capture_file", "line_no", F.unix_micros("received_at").alias("us"),
                         *P.packet_fields(F.col("line")))
            .orderBy("us", "capture_file", "line_no").collect())
    plain = [(i, r.us, (r.src_ip, r.src_port, r.dst_ip, r.dst_port)) for i, r in enumerate(rows)]
    out = export_loop(plain, None if timeout_s is None else timeout_s * 1_000_000, threshold)
    return sorted((k, reason, c, s, e) for k, reason, c, _, s, e in out)


def _as_tuples(df):
    return sorted(((r.src_ip, r.src_port, r.dst_ip, r.dst_port), r.reason, r.packet_count,
                   r.seq, r.export_seq) for r in df.collect())


def test_live_sensor_logs_hold_every_packet(spark):
    tables_dir = data_dir("sf0.001")
    got = streams.live_sensor_logs(spark, tables_dir).toPandas()
    assert_same(got, _sql(tables_dir, streams.LIVE_SENSOR_LOGS_SQL))
