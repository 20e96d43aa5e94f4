"""Reports on network addresses: traffic profiles and forward contact tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsmith.functions.parsing import FLOW_KEY
from flowsmith.session import ensure_checkpoint_dir


def host_traffic_profiles(packets: DataFrame) -> DataFrame:
    """Traffic sent and received, peers and destinations of every address.

    Packets are reduced to one row per flow first; each flow then counts once for
    its sender and once for its receiver.  A packet from an address to itself is
    both sent and received, and makes the address its own peer.
    """
    flows = packets.groupBy(*FLOW_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    target = F.struct("dst_ip", "dst_port")
    none = F.lit(0).cast("bigint")

    def end(address, peer, sent, received, destination):
        return F.struct(F.col(address).alias("address"), F.col(peer).alias("peer"), sent.alias("sent"),
                        received.alias("received"), destination.alias("destination"))

    ends = flows.select("first_seen", "last_seen", F.explode(F.array(
        end("src_ip", "dst_ip", F.col("n"), none, target),
        end("dst_ip", "src_ip", none, F.col("n"), F.when(F.lit(False), target)))).alias("e"))
    return ends.select("e.*", "first_seen", "last_seen").groupBy("address").agg(
        F.sum("sent").alias("packets_sent"), F.sum("received").alias("packets_received"),
        F.count_distinct("peer").alias("peers"), F.count_distinct("destination").alias("destinations"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def busiest_source(packets: DataFrame) -> str | None:
    """The source with the most distinct destinations; ties go to the least address."""
    found = (packets.groupBy("src_ip").agg(F.count_distinct("dst_ip").alias("n"))
             .orderBy(F.desc("n"), "src_ip").first())
    return found["src_ip"] if found else None


def contact_trace(packets: DataFrame, start: str) -> DataFrame:
    """Addresses that ``start`` could have reached, following packets forward in time.

    A packet spreads contact if its source was reached by an earlier packet
    (smaller ``seq``) or is ``start``.  Returns one row per reached address with
    the packet that first reached it and the number of hops.

    Each round follows the packets of the addresses whose record changed in the
    round before, so the number of rounds is about the largest number of hops.
    A later round may find an earlier contact; everything that depends on it is
    then followed again.
    """
    spark = packets.sparkSession
    ensure_checkpoint_dir(spark)
    contacts = (packets.where((F.col("src_ip") != F.col("dst_ip")) & (F.col("dst_ip") != F.lit(start)))
                .select("src_ip", "dst_ip", F.col("seq").alias("at"), "ts").checkpoint())
    schema = "address string, seq long, reached_at timestamp, via string, hops long"
    reached = spark.createDataFrame([], schema)
    changed = spark.createDataFrame([(start, -1, None, None, 0)], schema)
    while not changed.isEmpty():
        sent = contacts.join(changed, (F.col("src_ip") == F.col("address")) & (F.col("at") > F.col("seq")))
        first = F.min(F.struct(F.col("at").alias("seq"), F.col("ts").alias("reached_at"), F.col("src_ip").alias("via"),
                               (F.col("hops") + 1).alias("hops"))).alias("new")
        found = sent.groupBy("dst_ip").agg(first)
        known = reached.select("address", F.col("seq").alias("old_seq"), F.col("hops").alias("old_hops"))
        better = (F.col("old_seq").isNull() | (F.col("new.seq") < F.col("old_seq"))
                  | ((F.col("new.seq") == F.col("old_seq")) & (F.col("new.hops") != F.col("old_hops"))))
        changed = (found.join(known, found["dst_ip"] == known["address"], "left").where(better)
                   .select(F.col("dst_ip").alias("address"), "new.*").checkpoint())
        reached = reached.join(changed.select("address"), "address", "left_anti").unionByName(changed).checkpoint()
    return reached
