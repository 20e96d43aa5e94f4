"""History as of each packet: snapshots between a flow's packets, across block borders."""

import random

from flowsmith.operators import history, ingest
from frames import at, packets_from_flows


def test_newest_snapshot_before_each_packet(spark):
    draw = random.Random(8)
    flows_at = sorted(((draw.choice("AAAAB"), draw.randrange(300)) for _ in range(200)), key=lambda f: f[1])
    packets = ingest.parse_packets(packets_from_flows(spark, flows_at)).checkpoint()
    taken = [(c, draw.randrange(-5, 300), draw.randrange(100)) for c in "ABC" for _ in range(20)]
    taken += taken[:9] + [(c, ms, n + 1) for c, ms, n in taken[:5]]
    rows = [(f"10.0.0.{ord(c)}", "4000", "192.0.2.1", "443", n, None, at(ms)) for c, ms, n in taken]
    snapshots = spark.createDataFrame(rows, "src_ip string, src_port string, dst_ip string, dst_port string, "
                                            "packet_count long, last_seen timestamp, updated_at timestamp")
    wanted = {}
    for p in packets.collect():
        known = [(r[6].replace(tzinfo=None), r[4]) for r in rows if r[0] == p.src_ip
                 and r[6].timestamp() < p.ts.timestamp()]
        wanted[p.seq] = max(known, default=(None, None))
    for block_rows in (7, 64, 1 << 20):
        got = history.flow_history_as_of(packets, snapshots, block_rows).collect()
        assert {r.seq: (r.known_at, r.known_packets) for r in got} == wanted and len(got) == len(flows_at)
