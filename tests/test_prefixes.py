"""Heavy prefixes against a plain pass over all prefixes of all addresses."""

import ipaddress
import random
from collections import Counter

import pytest

from flowsmith.operators.prefixes import heavy_prefixes
from flowsmith.plans import reports
from frames import data_dir


def plain_version(addresses, least):
    def number(token):
        try:
            return int(ipaddress.IPv4Address(token)) if token.isascii() else None
        except ipaddress.AddressValueError:
            return None

    counts = Counter(addresses)
    found = {(t, None, n, n) for t, n in counts.items() if number(t) is None and n >= least}
    left = [[number(t), n, n] for t, n in counts.items() if number(t) is not None]
    for bits in range(32, -1, -1):
        whole, rest = Counter(), Counter()
        for address, n, free in left:
            whole[address >> (32 - bits)] += n
            rest[address >> (32 - bits)] += free
        heavy = {p for p, n in rest.items() if n >= least}
        found |= {(str(ipaddress.IPv4Address(p << (32 - bits))), bits, whole[p], rest[p]) for p in heavy}
        left = [[a, n, 0 if a >> (32 - bits) in heavy else free] for a, n, free in left]
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_prefixes_equal_a_plain_pass(spark, seed):
    draw = random.Random(seed)
    tokens = ["10.0.0.1"] * 40 + ["01.2.3.4"] * 30 + ["::1"] * 30 + ["256.1.1.1", "1.2.3", "10.0.0.1\n"] * 3
    for _ in range(1500):
        a = draw.choice([10, 10, 10, 192, draw.randrange(256)])
        tokens.append(f"{a}.{draw.choice([0, 1, 200])}.{draw.randrange(4)}.{int(255 * draw.random() ** 3)}")
    packets = spark.createDataFrame([(t,) for t in tokens], "src_ip string")
    got = [tuple(r) for r in heavy_prefixes(packets, share="0.02").collect()]
    wanted = plain_version(tokens, len(tokens) * 2 / 100)
    assert len(got) == len(set(got)) and set(got) == wanted and len({b for _, b, *_ in wanted}) > 3
    assert heavy_prefixes(packets.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_sample(spark, folder):
    tokens = [r[0] for r in reports.packets(spark, data_dir(folder)).select("src_ip").collect()]
    got = {tuple(r) for r in reports.heavy_prefixes(spark, data_dir(folder)).collect()}
    assert got == plain_version(tokens, len(tokens) / 100) and got
