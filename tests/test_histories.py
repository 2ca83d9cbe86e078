"""Report versions, impossible travel and the audit against plain Python on made-up rows."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from curbwatch.operators import travel
from curbwatch.operators.history import report_history
from curbwatch.operators.ordering import with_previous
from curbwatch.plans import jobs
from curbwatch.sources import schemas, versioned
from tests.builders import T0, change, changes, report, reports
from tests.helpers import rows_of


def _versions(stored, events):
    """The same history by a loop over each report's events."""
    by_id = {r[0]: [("INSERT", r[7], r[1:])] for r in stored}
    for _, op, at, rid, *rest in sorted(set(events)):
        by_id.setdefault(rid, []).append((op, at, tuple(rest)))
    rows = []
    for rid, steps in by_id.items():
        number, current = 0, None
        for op, at, content in steps:
            if current and (op == "DELETE" or content != current[0]):
                rows.append((rid, number, *current[0], current[1], at))
                current = None
            if op != "DELETE" and not current:
                number, current = number + 1, (content, at)
        if current:
            rows.append((rid, number, *current[0], current[1], None))
    return sorted(map(repr, rows))


def test_report_history_equals_a_plain_loop(spark):
    rng = random.Random(1)
    stored = [report(f"r{i}", "u", minutes=None if i % 9 == 0 else i) for i in range(40)]
    events = []
    for seq in range(1, 400):
        rid, op = f"r{rng.randrange(60)}", rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        row = change(seq, op, rid, "u", status=rng.choice([None, "new", "resolved"]), minutes=5)
        events.append((seq, op, T0 + datetime.timedelta(minutes=rng.randrange(999)), *row[3:]))
    late = events + rng.sample(events, 80)
    rng.shuffle(late)
    got = report_history(reports(spark, stored), changes(spark, late))
    assert sorted(repr(tuple(r)) for r in got.collect()) == _versions(stored, events)


def test_report_counts_on_after_a_delete(spark):
    rows = [change(1, "INSERT", "a", "u"), change(2, "UPDATE", "a", "u"), change(3, "DELETE", "a"),
            change(4, "DELETE", "a"), change(5, "INSERT", "a", "u"), change(6, "UPDATE", "a", "u", status="new"),
            change(7, "DELETE", "never seen")]
    rows = [(seq, op, T0 + datetime.timedelta(hours=seq), *rest) for seq, op, _, *rest in rows]
    got = report_history(reports(spark, []), changes(spark, rows)).orderBy("version").collect()
    hours = [None if t is None else (t - T0).seconds // 3600 for r in got for t in (r.valid_from, r.valid_to)]
    assert [(r.id, r.version, r.status) for r in got] == [("a", 1, None), ("a", 2, None), ("a", 3, "new")]
    assert hours == [1, 3, 5, 6, 6, None]


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def _km(a, b):
    p1, p2 = math.radians(a[5]), math.radians(b[5])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[6] - a[6]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_impossible_travel_equals_brute_force(spark, many_partitions):
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        user = "hot" if i % 2 else f"u{rng.randrange(30)}"
        rows.append(report(f"r{i}", user, 50 + rng.random() * rng.choice([0.001, 0.3]), 14.4,
                           minutes=rng.choice([None, *range(0, 30000, 7)])))
    rows += [report("swapped", "hot", 14.4, 50.0), report("nowhere", "hot", 0.0, 0.0),
             report("edge", "u1", 51.1, 18.9), report("nan", "u1", math.nan, 14.4)]
    want = {}
    for user in {r[1] for r in rows}:
        own = sorted((r[7], r[0], r) for r in rows if r[1] == user and r[7]
                     and 48.5 <= r[5] <= 51.1 and 12 <= r[6] <= 18.9)
        for (t0, before, a), (t1, rid, b) in zip(own, own[1:]):
            km, hours = _km(a, b), (t1 - t0).total_seconds() / 3600
            if km > 1 and km > 200 * hours:
                want[rid] = (before, pytest.approx(km), pytest.approx(hours))
    got = travel.impossible_travel_reports(reports(spark, rows)).collect()
    assert {r.id: (r.previous_id, r.distance_km, r.hours) for r in got} == want and len(want) > 50


def test_a_large_group_is_compared_over_many_partitions(spark, many_partitions):
    rows = spark.range(5000).selectExpr("if(id % 10 = 0, 'small', 'hot') name", "id", "id * 2 twice")
    found = with_previous(rows, ["name"], ["id"], ["twice"])
    got = {r.id: r.previous and tuple(r.previous) for r in found.collect()}
    step = {i: 10 if i % 10 == 0 else 2 if i % 10 == 1 else 1 for i in got}
    assert got == {i: None if i < 2 else (i - step[i], 2 * (i - step[i])) for i in range(5000)}
    placed = rows.repartitionByRange("name", "id").selectExpr("spark_partition_id() part").groupBy("part").count()
    assert max(r["count"] for r in placed.collect()) < 1500


def test_audit_splits_all_reports(spark, scratch):
    photo = "https://x.example/storage/v1/object/public/report-photos/u/{}.jpg"
    rows = [report("fine", "u"), report("zero", "u", 0.0, 0.0), report("swapped", "u", 14.43, 50.08),
            report("far", "u", 10.0, 10.0), report("nan", "u", math.nan, 14.0), report("edge", "u", 48.5, 12.0),
            report("bad", "nobody", minutes=None, url="https://x.example/a.jpg"),
            report("query", "u", url=photo.format("fine") + "?v=1")]
    reports(spark, rows).write.parquet(f"{scratch}/reports")
    spark.createDataFrame([("u", None)], schemas.ACCOUNTS).write.parquet(f"{scratch}/accounts")
    stored = [("report-photos", f"u/{r[0]}.jpg", "image/jpg", "3600", b"x") for r in rows] * 2
    stored.append(("profile-photos", "u/fine.jpg?v=1", "image/jpg", "3600", b"x"))
    spark.createDataFrame(stored, schemas.PHOTO_OBJECTS).write.parquet(f"{scratch}/photos")
    for _ in range(2):
        jobs.run_audit_reports(spark, f"{scratch}/reports", f"{scratch}/accounts", f"{scratch}/photos",
                               f"{scratch}/out")
        bad = spark.read.parquet(versioned.latest_path(spark, f"{scratch}/out/quarantined_reports"))
        assert {r.id: r.defects for r in bad.collect()} == {
            "zero": ["no_position"], "swapped": ["swapped_position"], "far": ["outside_area"],
            "nan": ["outside_area"], "bad": ["no_time", "unknown_reporter", "no_photo"], "query": ["no_photo"]}
        sound = versioned.read_latest(spark, f"{scratch}/out/sound_reports", None)
        assert sound.columns == reports(spark, []).columns
        assert rows_of(sound) == rows_of(reports(spark, [rows[0], rows[5]]))


def test_an_interrupted_audit_is_finished_by_the_next_run(spark, sf001, scratch, monkeypatch):
    paths = [f"{sf001}/{t}.parquet" for t in ("reports", "accounts", "photo_objects")]

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(jobs.audit, "quarantined_reports", stop)
        with pytest.raises(RuntimeError):
            jobs.run_audit_reports(spark, *paths, f"{scratch}/out")
    jobs.run_audit_reports(spark, *paths, f"{scratch}/out")
    for name in ("report_defects", "sound_reports", "quarantined_reports"):
        assert list(versioned.published(spark, f"{scratch}/out/{name}")) == [0]
    parts = [versioned.read_latest(spark, f"{scratch}/out/{name}", None).select("id")
             for name in ("sound_reports", "quarantined_reports")]
    assert rows_of(parts[0].unionByName(parts[1])) == rows_of(spark.read.parquet(paths[0]).select("id"))
