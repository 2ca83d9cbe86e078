"""Marker clusters, retention, unexplained deletes and personal data on made-up rows and whole tables."""

from __future__ import annotations

import base64
import datetime
import json
import math
import os
from collections import defaultdict

import duckdb
import pytest

from curbwatch.operators.activity import reporter_retention
from curbwatch.operators.map_tiles import map_clusters
from curbwatch.operators.moderation import unauthorized_deletes
from curbwatch.plans import jobs
from curbwatch.sources import schemas, versioned
from tests.builders import T0, change, changes, report, reports
from tests.conftest import TABLES
from tests.helpers import duck_rows, rows_of


def test_clusters_of_four_tiles_add_up(spark):
    rows = [report("a", "u", 50.08, 14.43, 1), report("b", "u", 50.08, 14.43, 2), report("c", "u", 50.08, 14.43, 2),
            report("south", "u", -33.9, 151.2, 9), report("zero", "u", 0.0, 0.0, None),
            report("east", "u", 10.0, math.nextafter(180, 0)), report("off", "u", 85.1, 0.0),
            report("over", "u", 10.0, 180.0), report("nan", "u", math.nan, 14.4), report("nan2", "u", 1.0, math.nan)]
    found = {(r.zoom, r.tile_x, r.tile_y): r for r in map_clusters(reports(spark, rows)).collect()}
    assert found[0, 0, 0].reports == 6 and found[0, 0, 0].top_id == "zero"
    down = (1 - math.asinh(math.tan(math.radians(50.08))) / math.pi) / 2
    corner = found[16, int(65536 * (180 + 14.43) / 360), int(65536 * down)]
    assert (corner.reports, corner.top_id, corner.photo_url) == (3, "b", rows[1][3])
    assert (corner.latitude, corner.longitude) == (pytest.approx(50.08), pytest.approx(14.43))
    assert found[1, 1, 1].reports == 2  # south and zero lie below and right of the centre
    sums = defaultdict(int)
    for (zoom, x, y), r in found.items():
        assert 0 <= x < 2 ** zoom and 0 <= y < 2 ** zoom
        sums[zoom - 1, x // 2, y // 2] += r.reports
    assert all(sums[tile] == r.reports for tile, r in found.items() if tile[0] < 16)
    assert map_clusters(reports(spark, [])).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_clusters_match_sql(spark, data_root, table_set):
    tables = os.path.join(data_root, table_set)
    got = jobs.publish_map_clusters(spark, tables)
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW reports AS SELECT * FROM '{tables}/reports.parquet'")
        result = con.execute(jobs.MAP_CLUSTERS_SQL)
        assert got.columns == [d[0] for d in result.description]
        expected = {row[:3]: row[3:] for row in result.fetchall()}
    found = {tuple(row[:3]): tuple(row[3:]) for row in got.collect()}
    assert found.keys() == expected.keys()
    for tile, (count, *position, top, photo) in found.items():
        assert (count, top, photo) == (expected[tile][0], *expected[tile][3:])
        assert position == pytest.approx(expected[tile][1:3], abs=1e-9)


def test_one_zoom_level_is_one_folder_and_a_rerun_replaces_it(spark, sf001, scratch):
    for run in range(2):
        path = jobs.run_publish_map_clusters(spark, f"{sf001}/reports.parquet", scratch)
        assert versioned.version_number(path) == run
        assert sorted(d for d in os.listdir(path) if d[0] == "z") == sorted(f"zoom={z}" for z in range(17))
    latest = versioned.read_latest(spark, f"{scratch}/map_clusters", None)
    assert latest.filter("zoom = 0").collect()[0].reports == latest.filter("zoom = 9").groupBy().sum("reports").first()[0]


def test_retention_counts_each_reporter_once_a_month(spark):
    def at(user, *when):
        return (f"{user}{when}", user, None, "url", None, 50.0, 14.0, datetime.datetime(*when), None)

    rows = [at("a", 2025, 1, 5), at("a", 2025, 1, 6), at("a", 2025, 3, 31, 21, 59), at("a", 2025, 3, 30),
            at("b", 2025, 1, 1), at("c", 2024, 12, 31, 23, 0),  # already January in Prague
            at("d", 2024, 12, 31, 22, 59), at("d", 2025, 12, 1), report("x", "e", minutes=None)]
    got = [tuple(r) for r in reporter_retention(reports(spark, rows)).orderBy("cohort_month", "months_later").collect()]
    december, january = datetime.date(2024, 12, 1), datetime.date(2025, 1, 1)
    assert got == [(december, 0, 1, 1), (december, 12, 1, 1), (january, 0, 3, 3), (january, 2, 3, 1)]


def test_deletes_without_an_earlier_request_show_what_was_lost(spark):
    hour = datetime.timedelta(hours=1)
    stored = [report("1", "u"), report("2", "u"), report("3", "u"), report("07", "u"), report("8", "u")]
    events = [change(1, "DELETE", "1"), change(2, "UPDATE", "2", "u", status="new"), change(3, "DELETE", "2"),
              change(4, "DELETE", "2"), change(5, "DELETE", "3"), change(6, "DELETE", "never seen"),
              change(7, "DELETE", "07"), change(8, "DELETE", "8"), change(9, "INSERT", "8", "w"),
              (10, "DELETE", T0 + 2 * hour, *change(10, "DELETE", "8")[3:])]
    mail = "moderator@reports.example"
    asked = [(1, "001", mail, T0), (2, "2", mail.upper(), T0), (3, "3", mail, T0 + hour), (4, "2", None, T0),
             (5, "07", mail, T0), (6, "8", mail, T0 + hour), (7, " 2", mail, T0)]
    requests = spark.createDataFrame(asked, schemas.DELETE_REQUESTS)
    late = changes(spark, [*reversed(events), *events[2:4], *events])
    got = {r.seq: (r.id, r.user_id, r.status) for r in
           unauthorized_deletes(late, requests, reports(spark, stored)).collect()}
    assert got == {3: ("2", "u", "new"), 4: ("2", None, None), 5: ("3", "u", None), 6: ("never seen", None, None),
                   7: ("07", "u", None), 8: ("8", "u", None)}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_export_holds_every_record_of_every_account_once(spark, data_root, table_set):
    tables = os.path.join(data_root, table_set)
    export = jobs.export_personal_data(spark, tables)
    columns, expected = duck_rows(tables, TABLES, jobs.EXPORTED_RECORDS_SQL)
    assert export.columns == [*columns, "record"] and rows_of(export.drop("record")) == expected
    photos = {f"{r.bucket}/{r.path}": r for r in spark.read.parquet(f"{tables}/photo_objects.parquet").collect()}
    for row in export.filter("source = 'photo_objects'").collect():
        record, photo = json.loads(row.record), photos[row.record_id]
        assert list(record) == schemas.PHOTO_OBJECT_COLUMNS and base64.b64decode(record["content"]) == photo.content
