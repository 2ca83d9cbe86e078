"""Hot keys: one reporter with a third of all reports, one crowded spot."""

from __future__ import annotations

import datetime
import random

from curbwatch.operators import feed, plates, ranking
from curbwatch.sources import schemas
from tests.builders import profile
from tests.builders import profiles as profile_table

from curbwatch.sources.tables import read_table


def test_hot_reporter_is_counted_and_embedded(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        user = "hot" if i % 3 == 0 else f"u{rng.randrange(200)}"
        rows.append((str(i), user, None, "https://x/y.jpg", None, 50.0, 14.0, None, None))
    reports = spark.createDataFrame(rows, schemas.REPORTS).repartition(6)
    profs = profile_table(spark, [profile("hot")] + [profile(f"u{i}") for i in range(200)])
    board = {r.user_id: r.total_reports for r in ranking.leaderboard(reports, profs).collect()}
    assert board["hot"] == 1000
    assert sum(board.values()) == 3000
    assert feed.report_feed(reports, profs).count() == 3000


def test_crowded_spot_links_linearly(spark, monkeypatch):
    t0 = datetime.datetime(2025, 5, 1, 8, 0)
    rng = random.Random(2)
    rows = [(f"r{i:04d}", "u", None, "https://x/y.jpg", "1AB 2345",
             50.08 + rng.uniform(0, 0.0002), 14.43 + rng.uniform(0, 0.0003),
             t0 + datetime.timedelta(seconds=rng.uniform(0, 1700)), None) for i in range(400)]
    reports = spark.createDataFrame(rows, schemas.REPORTS)
    seen = {}
    original = plates.connected_components

    def counting(edges):
        seen["edges"] = edges.count()
        return original(edges)
    monkeypatch.setattr(plates, "connected_components", counting)
    groups = plates.duplicate_report_groups(reports).collect()
    assert {r.group_size for r in groups} == {400}
    assert {r.group_id for r in groups} == {"r0000"}
    assert seen["edges"] <= 400 * 8


def joined_rows(frame) -> int:
    """Collect the frame and sum the rows that all joins of its plan put out."""
    frame.collect()

    def count(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return count(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return count(node.plan())
        own = node.metrics().apply("numOutputRows").value() if "Join" in kind else 0
        return own + sum(count(node.children().apply(i)) for i in range(node.children().size()))
    return count(frame._jdf.queryExecution().executedPlan())


def test_merging_changes_reads_no_stored_reports(spark, data_root):
    from curbwatch.operators import changes as ch
    events = ch.counted_events(None, read_table(spark, f"{data_root}/odd", "report_changes"), ch.ALL_OPS)
    plan = ch.latest_events(events)._jdf.queryExecution().executedPlan().toString()
    assert "report_changes.parquet" in plan and "/reports.parquet" not in plan


def test_status_forms_are_counted_together(spark):
    rows = [("new",)] * 3 + [("NEW",)] * 2 + [(" new",), (None,), ("",)]
    from curbwatch.operators.activity import status_normalization
    got = {tuple(r) for r in status_normalization(spark.createDataFrame(rows, "status string")).collect()}
    assert got == {("new", "new", 3, 6), ("NEW", "new", 2, 6), (" new", "new", 1, 6),
                   (None, None, 1, 1), ("", "", 1, 1)}
