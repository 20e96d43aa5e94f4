"""Heavy networks: address prefixes that carry much traffic without their own heavy parts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMBER = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
#: Four numbers from 0 to 255 without leading zeros.
IPV4 = rf"\A{_NUMBER}\.{_NUMBER}\.{_NUMBER}\.{_NUMBER}\z"


def _dotted(number: int) -> str:
    return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0))


def heavy_prefixes(packets: DataFrame, address_col: str = "src_ip", share: str = "0.01") -> DataFrame:
    """IPv4 prefixes, and other address tokens, with at least ``share`` of all packets.

    Prefixes are judged from 32 bits down to 0.  What a reported prefix holds
    doesn't count for the shorter ones around it: ``rest_packets`` is what is left
    for a prefix, and decides.  Returns ``prefix`` (its lowest address, or the
    token), ``prefix_len`` (null for a token), ``packets`` and ``rest_packets``.

    A reported prefix has that share of packets in all, so only such prefixes are
    compared with each other: at most ``1 / share`` for each length, whatever the
    size of the log.
    """
    part = Decimal(share)
    if not 0 < part <= 1:
        raise ValueError("share must be above 0 and at most 1")
    up, down = part.as_integer_ratio()
    spark = packets.sparkSession
    tokens = packets.groupBy(F.col(address_col).alias("token")).agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = tokens.agg(F.sum("n")).first()[0] or 0
    enough = F.col("n") * F.lit(down) >= F.lit(total * up)
    octet = lambda i: F.regexp_extract("token", IPV4, i).cast("bigint")
    level = tokens.where(F.col("token").rlike(IPV4)).select(
        (octet(1) * (1 << 24) + octet(2) * (1 << 16) + octet(3) * 256 + octet(4)).alias("address"), "n")
    heavy = {}
    for longest in (32, 24, 16, 8):
        # Eight lengths at a time, from the counts of the longest of them.
        last = longest - 7 if longest > 8 else 0
        lengths = F.explode(F.array(*[F.struct(F.lit(b).alias("bits"), F.lit(1 << (32 - b)).cast("bigint").alias("size"))
                                      for b in range(longest, last - 1, -1)])).alias("p")
        start = F.col("address") - F.col("address") % F.col("p.size")
        sums = level.select("address", "n", lengths).groupBy("p.bits", start.alias("start")).agg(F.sum("n").alias("n"))
        heavy |= {(r["bits"], r["start"]): r["n"] for r in sums.where(enough).collect()}
        if longest > 8:
            size = 1 << (40 - longest)
            level = level.groupBy((F.col("address") - F.col("address") % size).alias("address")).agg(F.sum("n").alias("n"))
    taken, found = {}, []
    for (bits, start), n in sorted(heavy.items(), key=lambda p: (-p[0][0], p[0][1])):
        inside = taken.get((bits + 1, start), 0) + taken.get((bits + 1, start + (1 << (31 - bits)) if bits < 32 else -1), 0)
        is_heavy = (n - inside) * down >= total * up
        taken[bits, start] = n if is_heavy else inside
        if is_heavy:
            found.append((_dotted(start), bits, n, n - inside))
    other = tokens.where(~F.col("token").rlike(IPV4) & enough).select(
        F.col("token").alias("prefix"), F.lit(None).cast("int").alias("prefix_len"), F.col("n").alias("packets"),
        F.col("n").alias("rest_packets"))
    return spark.createDataFrame(found, "prefix string, prefix_len int, packets long, rest_packets long").unionByName(other)
