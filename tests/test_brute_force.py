"""Distributed operators against brute-force versions on made-up points."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F

from curbwatch.operators import plates
from curbwatch.operators.components import connected_components
from curbwatch.sources import schemas


def _haversine(a_lat, a_lon, b_lat, b_lon):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lon - a_lon) / 2) ** 2)
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1.0, h)))


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    edges = [(f"n{rng.randrange(300):03d}", f"n{rng.randrange(300):03d}") for _ in range(250)]
    edges += [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(400)]
    edges += [("solo", "solo")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find(edges)
    assert got == want


def test_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(3)
    t0 = datetime.datetime(2025, 5, 1, 8, 0)
    rows = []
    for i in range(500):
        plate = rng.choice(["1AB 2345", "2CD 3456", "PARKING", "", None])
        lat = 50.08 + rng.uniform(-0.003, 0.003)
        lon = 14.43 + rng.uniform(-0.004, 0.004)
        minutes = rng.uniform(0, 600)
        created = None if rng.random() < 0.05 else t0 + datetime.timedelta(minutes=minutes)
        rows.append((f"r{i:04d}", "u", None, "https://x/y.jpg", plate, lat, lon, created, None))
    reports = spark.createDataFrame(rows, schemas.REPORTS)
    got = {r.id: (r.group_id, r.group_size) for r in plates.duplicate_report_groups(reports).collect()}
    linked = [r for r in rows if r[4] and r[7] is not None]
    edges = []
    for a in range(len(linked)):
        for b in range(a + 1, len(linked)):
            x, y = linked[a], linked[b]
            if (x[4] == y[4] and abs((x[7] - y[7]).total_seconds()) <= 1800
                    and _haversine(x[5], x[6], y[5], y[6]) <= 100.0):
                edges.append((x[0], y[0]))
    roots = _union_find(edges)
    sizes = {}
    for node, root in roots.items():
        sizes[root] = sizes.get(root, 0) + 1
    want = {node: (root, sizes[root]) for node, root in roots.items()}
    assert got == want
    assert len(want) > 20


def test_hotspot_clusters_equal_brute_force(spark):
    from curbwatch.operators.clusters import CELL_DEG, DENSITY, hotspot_clusters
    rng = random.Random(9)
    rows = []
    spots = [(50.0800, 14.4300), (50.0812, 14.4311), (50.0900, 14.4500), (49.2000, 16.6000)]
    for i in range(1500):
        lat, lon = rng.choice(spots)
        rows.append((f"r{i}", f"u{rng.randrange(40)}", None, "https://x/y.jpg", None,
                     lat + rng.gauss(0, 0.0008), lon + rng.gauss(0, 0.0008), None, None))
    reports = spark.createDataFrame(rows, schemas.REPORTS)
    got = {(r.reports, r.cells, r.reporters) for r in hotspot_clusters(reports).collect()}

    counts = {}
    for r in rows:
        cell = (math.floor(r[5] / CELL_DEG), math.floor(r[6] / CELL_DEG))
        counts.setdefault(cell, []).append(r)
    average = len(rows) / len(counts)
    dense = {c for c, members in counts.items() if len(members) >= DENSITY * average}
    edges = [(a, (a[0] + dy, a[1] + dx)) for a in dense for dy in (-1, 0, 1) for dx in (-1, 0, 1)
             if (a[0] + dy, a[1] + dx) in dense]
    roots = _union_find(edges)
    clusters = {}
    for cell, root in roots.items():
        clusters.setdefault(root, []).append(cell)
    want = set()
    for cells in clusters.values():
        members = [r for c in cells for r in counts[c]]
        want.add((len(members), len(cells), len({m[1] for m in members})))
    assert got == want
    assert len(want) >= 2

    # Twenty times the reports with the same pattern, and some without a position.
    more = reports.crossJoin(spark.range(20).select(F.col("id").alias("copy"))).drop("copy").unionByName(
        spark.createDataFrame([("z", "u1", None, "https://x/y.jpg", None, 0.0, 0.0, None, None)] * 5000,
                              schemas.REPORTS))
    found = {(r.reports, r.cells, r.reporters) for r in hotspot_clusters(more).collect()}
    assert found == {(20 * n, cells, reporters) for n, cells, reporters in want}


def test_distinct_plate_estimate_within_two_percent(spark, sf001):
    from curbwatch.plans import plates as plate_queries
    from curbwatch.sources.tables import read_table
    estimate = plate_queries.approx_distinct_plates(spark, sf001).first().distinct_plates
    exact = (read_table(spark, sf001, "reports").filter("license_plate IS NOT NULL")
             .select("license_plate").distinct().count())
    assert abs(estimate - exact) <= 0.02 * exact
