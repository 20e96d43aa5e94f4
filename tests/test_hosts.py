"""Contact tracing against a plain pass over the packets in arrival order."""

import pytest

from flowsmith.operators import hosts, ingest
from flowsmith.plans import reports
from frames import at, data_dir, lines_frame


def plain_trace(packets, start):
    found = {}
    for p in packets:
        via = found.get(p.src_ip)
        if p.dst_ip != start and p.dst_ip not in found and (p.src_ip == start or via):
            found[p.dst_ip] = (p.seq, p.ts, p.src_ip, via[3] + 1 if via and p.src_ip != start else 1)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contact_trace_matches_a_plain_pass(spark, folder):
    packets = reports.packets(spark, data_dir(folder), with_seq=True).orderBy("seq").collect()
    targets = {}
    for p in packets:
        targets.setdefault(p.src_ip, set()).add(p.dst_ip)
    start = min(targets, key=lambda a: (-len(targets[a]), a.encode()))
    got = {r.address: tuple(r)[1:] for r in reports.contact_trace(spark, data_dir(folder)).collect()}
    assert got == plain_trace(packets, start) and len(got) > 10


def test_an_earlier_contact_found_later_is_followed_again(spark):
    # Made-up packets: d is reached directly late, and early over b and c.
    pairs = ["x a", "a b", "b c", "c d", "d e", "a d", "d f", "e a", "c x"]
    rows = [("f", i, at(i), at(i), "TCP {} 1 {} 2".format(*p.split())) for i, p in enumerate(pairs)]
    packets = ingest.parse_packets(lines_frame(spark, rows))
    got = {r.address: (r.seq, r.via, r.hops) for r in hosts.contact_trace(packets, "a").collect()}
    assert got == {"b": (1, "a", 1), "c": (2, "b", 2), "d": (3, "c", 3), "e": (4, "d", 4), "f": (6, "d", 4),
                   "x": (8, "c", 3)}
    assert hosts.contact_trace(packets, "nobody").count() == 0
