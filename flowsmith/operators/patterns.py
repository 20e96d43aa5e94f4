"""Patterns of several steps in the ordered packets of each host.

A host that sends very much is cut into parts that different tasks follow at the
same time.  Each part first guesses that the host was quiet before it; parts whose
guess differs from how the part before really ended are followed again.  Old
packets stop mattering after a minute of quiet or a finished alarm, so few parts
need this.  A host whose parts never agree takes one step for each part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsmith.functions.keyed import keyed_sequence
from flowsmith.session import kept, scratch_dir, ship_package

#: Packets of one host that one task follows in a row.
PART_ROWS = 1 << 19
_DESTINATION = ["src_ip", "dst_ip", "dst_port"]
_FOUND = pa.list_(pa.struct([("scan_seq", pa.int64()), ("seq", pa.int64()), ("dst_ip", pa.string()),
                             ("dst_port", pa.string())]))
_FOLLOWED = pa.schema([("src_ip", pa.string()), ("part", pa.int64()), ("before", pa.string()),
                       ("after", pa.string()), ("found", _FOUND)])
_FOLLOWED_DDL = ("src_ip string, part long, before string, after string, "
                 "found array<struct<scan_seq: long, seq: long, dst_ip: string, dst_port: string>>")


@dataclass(frozen=True)
class ScanRule:
    """When a scan raises the alarm, and when a connection completes the pattern."""

    destinations: int = 10
    within: timedelta = timedelta(seconds=60)
    packets: int = 20
    alarm_lasts: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if self.destinations < 1 or self.packets < 1:
            raise ValueError("destinations and packets must be at least 1")


class HostWatch:
    """What one host's packets so far mean for its next ones.

    ``recent`` holds fewer than ``rule.destinations`` destinations with the time of
    their last packet, oldest first.  ``state`` is all of this as text, '' for a quiet host.
    """

    def __init__(self, rule: ScanRule, state: str) -> None:
        self.destinations, self.packets = rule.destinations, rule.packets
        self.within, self.alarm_lasts = (t // timedelta(microseconds=1) for t in (rule.within, rule.alarm_lasts))
        self.alarm, recent = json.loads(state) if state else (None, [])
        self.recent = {(ip, port): us for ip, port, us in recent}

    @property
    def state(self) -> str:
        recent = [(*destination, us) for destination, us in self.recent.items()]
        return json.dumps([self.alarm, recent]) if self.alarm or recent else ""

    def see(self, seq: int, us: int, destination: tuple[str, str], back: int | None) -> dict | None:
        """Take the next packet; the pattern, if this packet completes one.

        ``back`` is the packet with which this one makes ``rule.packets`` to the same destination.
        """
        if self.alarm and us - self.alarm[1] <= self.alarm_lasts:
            if back is None or back <= self.alarm[0]:
                return None
            found = {"scan_seq": self.alarm[0], "seq": seq, "dst_ip": destination[0], "dst_port": destination[1]}
            self.alarm = None
            return found
        self.alarm = None
        self.recent.pop(destination, None)
        self.recent[destination] = us
        while us - next(iter(self.recent.values())) >= self.within:
            del self.recent[next(iter(self.recent))]
        if len(self.recent) >= self.destinations:
            self.alarm = [seq, us]
            self.recent.clear()
        return None


def _follow(batches: Iterator[pa.RecordBatch], rule: ScanRule) -> Iterator[pa.RecordBatch]:
    """One row per part of a host, whose rows arrive together and in order."""
    current, watch, row = None, None, None
    for batch in batches:
        done = []
        for src_ip, part, before, seq, us, dst_ip, dst_port, back in zip(*(c.to_pylist() for c in batch.columns)):
            if (src_ip, part) != current:
                if row:
                    done.append(row | {"after": watch.state})
                current, watch = (src_ip, part), HostWatch(rule, before)
                row = {"src_ip": src_ip, "part": part, "before": before, "found": []}
            found = watch.see(seq, us, (dst_ip, dst_port), back)
            if found:
                row["found"].append(found)
        yield pa.RecordBatch.from_pylist(done, _FOLLOWED)
    if row:
        yield pa.RecordBatch.from_pylist([row | {"after": watch.state}], _FOLLOWED)


def _candidates(packets: DataFrame, rule: ScanRule, part_rows: int) -> DataFrame:
    """Packets of hosts that reach enough destinations and one of them often enough, with ``part`` and ``back``."""
    reach = packets.groupBy(*_DESTINATION).count().groupBy("src_ip").agg(
        F.count("*").alias("destinations"), F.max("count").alias("most"))
    hosts = reach.filter((F.col("destinations") >= rule.destinations) & (F.col("most") >= rule.packets))
    rows = packets.select("seq", F.unix_micros("ts").alias("us"), *_DESTINATION).join(hosts, "src_ip", "left_semi")
    rows = kept(keyed_sequence(kept(rows), ["src_ip"]).select(
        "seq", "us", *_DESTINATION, F.floor(F.col("key_rank") / part_rows).alias("part")))
    rows = kept(keyed_sequence(rows, _DESTINATION).select("seq", "us", *_DESTINATION, "part", "key_rank"))
    earlier = rows.select(*_DESTINATION, (F.col("key_rank") + rule.packets - 1).alias("key_rank"),
                          F.col("seq").alias("back"))
    return rows.join(earlier, [*_DESTINATION, "key_rank"], "left")


def scan_then_connection(packets: DataFrame, rule: ScanRule = ScanRule(), part_rows: int = PART_ROWS) -> DataFrame:
    """Hosts that reach many destinations within a short time and then exchange many packets with one.

    ``packets`` need ``seq`` in order of ``ts``.  One row per pattern: the host, the
    packet that raised the alarm (``scan_seq``), and the packet that completed it.
    """
    spark = packets.sparkSession
    ship_package(spark)
    folder = scratch_dir(spark, "scan-patterns")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def follow(rows: DataFrame) -> DataFrame:
        together = rows.select("src_ip", "part", "before", "seq", "us", "dst_ip", "dst_port", "back").repartition(
            "src_ip", "part").sortWithinPartitions("src_ip", "part", "seq")
        return together.mapInArrow(lambda batches: _follow(batches, rule), _FOLLOWED_DDL)

    rows = stored(_candidates(packets, rule, part_rows), "packets")
    parts = stored(follow(rows.withColumn("before", F.lit(""))), "parts-0")
    step = 0
    while True:
        ended = F.coalesce(F.lag("after").over(Window.partitionBy("src_ip").orderBy("part")), F.lit(""))
        wrong = parts.select("src_ip", "part", "before", ended.alias("ended")).filter("before != ended").select(
            "src_ip", "part", F.col("ended").alias("before"))
        wrong = stored(wrong, f"wrong-{step}")
        if wrong.isEmpty():
            return parts.select("src_ip", F.inline("found")).select("src_ip", "scan_seq", "seq", "dst_ip", "dst_port")
        step += 1
        again = follow(rows.join(wrong, ["src_ip", "part"]))
        parts = stored(parts.join(wrong, ["src_ip", "part"], "left_anti").unionByName(again), f"parts-{step}")
