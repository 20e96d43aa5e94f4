"""Host importance, traffic shifts and shared addresses against exact solutions of small cases."""

import random
from datetime import datetime, timezone
from fractions import Fraction
from itertools import combinations
from math import log

import numpy as np
import pytest

from flowsmith.operators.change_points import segment_starts
from flowsmith.operators.importance import host_importance
from flowsmith.operators.site_overlap import site_address_overlap, write_address_summaries
from flowsmith.plans import reports
from frames import data_dir, duck


def exact_importance(pairs):
    hosts = sorted({h for pair in pairs for h in pair})
    place, n = {h: i for i, h in enumerate(hosts)}, len(hosts)
    moves = np.zeros((n, n))
    for a, b in {(a, b) for a, b in pairs if a != b}:
        moves[place[b], place[a]] = 1
    out, into = moves.sum(axis=0), moves.sum(axis=1)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / n)
    rank = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return {h: (rank[i], into[i], out[i]) for h, i in place.items()}


def check_importance(rows, pairs, error=1e-6):
    expected = exact_importance(pairs)
    assert len(rows) == len(expected)
    for row in rows:
        rank, into, out = expected[row["address"]]
        assert row["importance"] == pytest.approx(rank, rel=error)
        assert (row["links_in"], row["links_out"]) == (into, out)


def test_importance_equals_the_dense_solution(spark):
    # One-way rings make the accelerated steps fail; the others are dead ends, a hub and a host that only meets itself.
    pairs = [(f"r{i}", f"r{i // 4 * 4 + (i + 1) % 4}") for i in range(12)] + [("r0", "r5"), ("self", "self"), ("r1", "")]
    pairs += [(f"leaf{i}", "hub") for i in range(30)] * 2 + [("hub", "leaf1")]
    packets = spark.createDataFrame(pairs, "src_ip string, dst_ip string")
    check_importance(host_importance(packets, error=1e-4).collect(), pairs, 1e-4)
    assert host_importance(packets.limit(0)).count() == 0


def test_importance_in_the_log(spark):
    tables_dir = data_dir("sf0.001")
    pairs = [tuple(r) for r in reports.packets(spark, tables_dir).select("src_ip", "dst_ip").distinct().collect()]
    check_importance(reports.host_importance(spark, tables_dir).collect(), pairs)


def plain_starts(values):
    """The best of all ways to cut, with exact costs but for the logarithm."""
    n = len(values)
    v = Fraction(sum((a - b) ** 2 for a, b in zip(values, values[1:])), 2 * (n - 1)) if n > 1 else 0
    penalty = 2 * v * Fraction(log(n))

    def cost(cuts):
        parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
        return sum(sum(x * x for x in p) - Fraction(sum(p) ** 2, len(p)) + penalty for p in parts)

    every = [cuts for k in range(n) for cuts in combinations(range(1, n), k)]
    return [0, *min(every, key=lambda cuts: (cost(cuts), len(cuts), cuts))]


def test_segments_are_the_best_of_all():
    draw, cut = random.Random(3), 0
    for _ in range(150):
        n, level = draw.randrange(1, 11), draw.choice([1, 40])
        values = [draw.randrange(3) + (level if draw.random() < 0.5 or i > n // 2 else 0) for i in range(n)]
        values = values + values[::-1] if n < 5 else values
        assert segment_starts(np.array(values)) == plain_starts(values), values
        cut += len(plain_starts(values)) > 1
    assert cut > 20


def test_planted_shifts_are_found():
    noise = np.random.default_rng(5)
    values = np.concatenate([noise.poisson(level, 400) for level in (100, 160, 20, 100)])
    assert np.allclose(segment_starts(values), [0, 400, 800, 1200], atol=3)


def test_segments_hold_all_packets_of_a_site(spark):
    tables_dir = data_dir("sf0.001")
    got = reports.traffic_change_points(spark, tables_dir).toPandas()
    sites = reports.sensor_traffic_summary(spark, tables_dir).toPandas().groupby("site", dropna=False)["packets"].sum()
    assert got.groupby("site", dropna=False)["packets"].sum().to_dict() == pytest.approx(sites.to_dict(), nan_ok=True)
    assert got.groupby("site", dropna=False)["minutes"].sum().nunique() == 1
    for _, site in got.sort_values("segment_no").groupby("site", dropna=False):
        ends = site["start_minute"] + site["minutes"].astype("timedelta64[s]") * 60
        assert list(site["segment_no"]) == list(range(len(site))) and list(ends[:-1]) == list(site["start_minute"][1:])


def test_overlap_of_sites_within_three_percent(spark, scratch):
    hours = [datetime(2026, 5, 4, hour, 30, tzinfo=timezone.utc) for hour in (1, 2)]
    ranges = [(None, 0, 90_000), ("a", 60_000, 200_000), ("b", 199_000, 200_001)]
    parts = [spark.range(low, high).selectExpr(f"{site!r} as site" if site else "cast(null as string) as site",
             f"timestamp '{hour:%Y-%m-%d %H:%M}' as ts", "cast(id as string) as src_ip", "'' as dst_ip")
             for site, low, high in ranges for hour in hours[:1 if site == "b" else 2]]
    packets = parts[0]
    for part in parts[1:]:
        packets = packets.union(part)
    write_address_summaries(packets, f"{scratch}/summaries")
    sets = {site: set(range(low, high)) | {""} for site, low, high in ranges}
    rows = site_address_overlap(spark, f"{scratch}/summaries").collect()
    assert [(r["site_a"], r["site_b"]) for r in sorted(rows, key=str)] == [("a", "b"), (None, "a"), (None, "b")]
    for r in rows:
        a, b = sets[r["site_a"]], sets[r["site_b"]]
        for got, true in [(r["in_both"], a & b), (r["only_a"], a - b), (r["only_b"], b - a)]:
            assert abs(got - len(true)) <= 0.03 * len(a | b)
    later = site_address_overlap(spark, f"{scratch}/summaries", [hours[1].replace(minute=0)]).collect()
    assert [(r["site_a"], r["site_b"]) for r in later] == [(None, "a")]


def test_few_addresses_are_counted_exactly(spark):
    tables_dir = data_dir("sf0.001")
    seen = duck(tables_dir).execute(reports.PACKETS_SQL + """
        SELECT DISTINCT site, unnest([src_ip, dst_ip]) FROM packets
        LEFT JOIN capture_files USING (capture_file) LEFT JOIN sensors USING (sensor_id)""").fetchall()
    sets = {site: {a for s, a in seen if s == site} for site, _ in seen}
    rows = reports.site_address_overlap(spark, tables_dir).collect()
    assert len(rows) == len(sets) * (len(sets) - 1) // 2
    for a, b, both, only_a, only_b in rows:
        assert (both, only_a, only_b) == (len(sets[a] & sets[b]), len(sets[a] - sets[b]), len(sets[b] - sets[a]))
