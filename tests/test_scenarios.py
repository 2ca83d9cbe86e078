"""Table-level behaviour on small hand-made tables."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from curbwatch.operators import feed, ingest, moderation, ranking
from curbwatch.operators import changes as ch
from curbwatch.sources import schemas
from tests.builders import T0, change, changes, profile, report, reports
from tests.builders import profiles as profile_table


def test_reports_without_author_stay_and_get_fallback_name(spark):
    reps = reports(spark, [report("1", "u1"), report("2", "u2"), report("3", "u3")])
    profs = profile_table(spark, [profile("u2", ""), profile("u3", "Jana")])
    shown = feed.display_defaults(feed.report_feed(reps, profs))
    names = {r.id: r.display_name for r in shown.collect()}
    assert names == {"1": "Neznámý uživatel", "2": "Neznámý uživatel", "3": "Jana"}


def _tie_board(spark, counts):
    rows = [report(f"{u}{i}", u) for u, n in counts.items() for i in range(n)]
    profs = profile_table(spark, [profile(u) for u in "abcde"])
    return ranking.leaderboard(reports(spark, rows).select("user_id"), profs)


def test_positions_and_ranks_with_ties(spark):
    board = _tie_board(spark, {"a": 3, "b": 2, "c": 2, "d": 1})
    ranked = ranking.with_positions(ranking.with_ranks(board))
    got = {r.user_id: (r.position, r.rank) for r in ranked.collect()}
    assert got == {"a": (1, 1), "b": (2, 2), "c": (3, 2), "d": (4, 4)}
    podium = [r.user_id for r in ranking.podium(board).orderBy("position").collect()]
    assert podium == ["a", "b", "c"]
    rest = {r.user_id: r.position for r in ranking.below_podium(board).collect()}
    assert rest == {"d": 4}


def test_short_board_has_empty_rest(spark):
    board = _tie_board(spark, {"a": 3, "b": 2})
    assert ranking.below_podium(board).count() == 0
    assert [r.position for r in ranking.podium(board).orderBy("position").collect()] == [1, 2]


def test_positions_equal_row_number_on_many_users(spark):
    from pyspark.sql import Window
    rows = [(f"u{i:04d}", i % 7) for i in range(2000)]
    board = spark.createDataFrame(rows, "user_id string, total_reports long").repartition(5)
    ours = ranking.with_positions(board)
    window = Window.orderBy(F.col("total_reports").desc(), "user_id")
    want = board.withColumn("expected", F.row_number().over(window))
    joined = ours.join(want, ["user_id", "total_reports"])
    assert joined.filter(F.col("position") != F.col("expected")).count() == 0
    assert ours.count() == 2000


def test_lookup_matches_only_single_rows(spark):
    table = spark.createDataFrame([("k1", 1), ("k2", 2), ("k2", 3)], "id string, v int")
    keys = spark.createDataFrame([("k0",), ("k1",), ("k2",)], "id string")
    assert [r.id for r in feed.lookup_single(table, keys, "id").collect()] == ["k1"]


def test_submission_rejects(spark):
    def sub(sid, lat=50.0, content=b"x", ocr="not json", uri="file:///c/a.jpg", ms=0):
        return (sid, "u", "", uri, content, lat, 14.0 if lat is not None else None,
                T0 + datetime.timedelta(milliseconds=ms), ocr)
    subs = spark.createDataFrame([sub("s1"), sub("s2", lat=None, ms=1), sub("s3", content=None, ms=2),
                                  sub("s1"), sub("s4", ms=3), sub("s0", ms=3)], schemas.SUBMISSIONS)
    store = spark.createDataFrame([], schemas.PHOTO_OBJECTS)
    got = {r.submission_id: (r.accepted, r.reject_reason, r.license_plate, r.description)
           for r in ingest.ingest_submissions(subs, store).collect()}
    assert got == {"s1": (True, None, None, None), "s2": (False, "no_location", None, None),
                   "s3": (False, "upload_failed", None, None),
                   "s0": (True, None, None, None), "s4": (False, "path_conflict", None, None)}


def test_delete_with_foreign_photo_and_unknown_id(spark):
    reps = reports(spark, [report("1", "u", url="https://cdn.example/1.jpg"), report("2", "u")])
    requests = spark.createDataFrame(
        [(1, "1", moderation.MODERATOR_EMAIL, T0), (2, "999", moderation.MODERATOR_EMAIL, T0),
         (3, "002", moderation.MODERATOR_EMAIL, T0), (4, "2", moderation.MODERATOR_EMAIL, T0),
         (5, "2", "Moderator@reports.example", T0)], schemas.DELETE_REQUESTS)
    store = spark.createDataFrame([("report-photos", "u/2.jpg", "image/jpg", "3600", b"x")],
                                  schemas.PHOTO_OBJECTS)
    got = {r.request_id: (r.outcome, r.photo_path, r.photo_removed)
           for r in moderation.moderation_outcomes(requests, reps, store).collect()}
    assert got == {1: ("deleted", None, False), 2: ("not_found", None, None),
                   3: ("deleted", "u/2.jpg", True), 4: ("duplicate", None, None),
                   5: ("unauthorized", None, None)}
    outcomes = moderation.delete_outcomes(requests, reps)
    after = moderation.reports_after_delete(reps, outcomes)
    assert after.count() == 0
    assert moderation.verify_deletes(requests, after).count() == 0
    assert moderation.purge_photos(store, moderation.deleted_reports(reps, outcomes)).count() == 0


def test_change_scenarios(spark):
    profs = profile_table(spark, [profile("u")])
    empty = reports(spark, [])
    events = changes(spark, [change(1, "INSERT", "1", "u"), change(2, "INSERT", "2", "u"),
                             change(3, "UPDATE", "1", "u", status="resolved"),
                             change(4, "DELETE", "2")])
    feed_ids = {r.id: r.status for r in ch.current_reports(empty, events, ch.FEED_OPS).collect()}
    assert feed_ids == {"1": None}
    map_ids = sorted(r.id for r in ch.current_reports(empty, events, ch.MAP_OPS).collect())
    assert map_ids == ["1", "2"]
    board = ranking.leaderboard(ch.merge_report_changes(empty, events).select("user_id"), profs)
    assert [r.total_reports for r in board.collect()] == [1]
    late = changes(spark, [change(5, "DELETE", "7"), change(2, "INSERT", "7", "u"),
                           change(3, "INSERT", "8", "u"), change(3, "INSERT", "8", "u")])
    assert sorted(r.id for r in ch.current_reports(empty, late, ch.FEED_OPS).collect()) == ["8"]


def test_empty_inputs_keep_schema(spark):
    empty = reports(spark, [])
    profs = profile_table(spark, [])
    assert feed.report_count(empty).first().reports == 0
    assert feed.report_feed(empty, profs).columns == feed.FEED_COLUMNS
    assert ranking.leaderboard(empty, profs).count() == 0
    assert ranking.with_positions(ranking.leaderboard(empty, profs)).count() == 0
