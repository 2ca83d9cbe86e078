"""Writing jobs publish complete versions, and a rerun on the same input changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from curbwatch.operators import moderation
from curbwatch.plans import jobs
from curbwatch.sources import versioned
from curbwatch.sources.tables import table_path
from tests.helpers import rows_of


def _latest(spark, root, name):
    return spark.read.parquet(versioned.latest_path(spark, os.path.join(root, name)))


def _tables(data_root):
    return os.path.join(data_root, "odd")


def _current(spark, root, name, src):
    """The changing table ``name`` of a job's output folder, as of its latest run."""
    return jobs.Output(root).table(name, table_path(src, name)).current(spark)


def test_ingest_rerun_adds_nothing(spark, data_root, scratch):
    src = _tables(data_root)
    args = (table_path(src, "submissions"), table_path(src, "reports"),
            table_path(src, "photo_objects"), scratch)
    jobs.run_ingest_submissions(spark, *args)
    reports = rows_of(_current(spark, scratch, "reports", src))
    photos = _current(spark, scratch, "photo_objects", src).count()
    outcomes = _latest(spark, scratch, "outcomes")
    accepted = outcomes.filter("accepted").count()
    assert len(reports) == spark.read.parquet(table_path(src, "reports")).count() + accepted
    assert _latest(spark, scratch, "quarantine").count() == outcomes.filter(~F.col("accepted")).count()
    jobs.run_ingest_submissions(spark, *args)
    assert rows_of(_current(spark, scratch, "reports", src)) == reports
    assert _current(spark, scratch, "photo_objects", src).count() == photos


def test_moderation_rerun_deletes_nothing_more(spark, data_root, scratch):
    src = _tables(data_root)
    args = (table_path(src, "delete_requests"), table_path(src, "reports"),
            table_path(src, "photo_objects"), scratch)
    jobs.run_moderate_deletes(spark, *args)
    after = rows_of(_current(spark, scratch, "reports", src))
    store = _current(spark, scratch, "photo_objects", src).count()
    first = _latest(spark, scratch, "outcomes")
    deleted = first.filter(F.col("outcome") == "deleted").count()
    original = spark.read.parquet(table_path(src, "reports")).count()
    assert len(after) == original - deleted
    requests = spark.read.parquet(table_path(src, "delete_requests"))
    assert moderation.verify_deletes(requests, _current(spark, scratch, "reports", src)).count() == 0
    jobs.run_moderate_deletes(spark, *args)
    assert rows_of(_current(spark, scratch, "reports", src)) == after
    assert _current(spark, scratch, "photo_objects", src).count() == store
    assert _latest(spark, scratch, "outcomes").filter(F.col("outcome") == "deleted").count() == 0
    assert _latest(spark, scratch, "deleted_reports").count() == 0


def test_profile_edits_rerun_changes_nothing(spark, data_root, scratch):
    src = _tables(data_root)
    args = (table_path(src, "profile_edits"), table_path(src, "profiles"),
            table_path(src, "photo_objects"), scratch)
    jobs.run_apply_profile_edits(spark, *args)
    profiles = rows_of(_current(spark, scratch, "profiles", src))
    store = rows_of(_current(spark, scratch, "photo_objects", src))
    assert _latest(spark, scratch, "quarantine").count() > 0
    jobs.run_apply_profile_edits(spark, *args)
    assert rows_of(_current(spark, scratch, "profiles", src)) == profiles
    assert rows_of(_current(spark, scratch, "photo_objects", src)) == store


def test_merge_and_append_reruns_change_nothing(spark, data_root, scratch):
    src = _tables(data_root)
    merge_root, append_root = os.path.join(scratch, "merge"), os.path.join(scratch, "append")
    jobs.run_merge_report_changes(spark, table_path(src, "report_changes"),
                                  table_path(src, "reports"), merge_root)
    merged = rows_of(_current(spark, merge_root, "reports", src))
    jobs.run_merge_report_changes(spark, table_path(src, "report_changes"),
                                  table_path(src, "reports"), merge_root)
    assert rows_of(_current(spark, merge_root, "reports", src)) == merged
    jobs.run_append_reports(spark, table_path(src, "report_changes"),
                            table_path(src, "reports"), append_root)
    appended = rows_of(_current(spark, append_root, "reports", src))
    jobs.run_append_reports(spark, table_path(src, "report_changes"),
                            table_path(src, "reports"), append_root)
    assert rows_of(_current(spark, append_root, "reports", src)) == appended


def test_publish_rerun_replaces(spark, data_root, scratch):
    src = _tables(data_root)
    jobs.run_publish_leaderboard(spark, table_path(src, "reports"), table_path(src, "profiles"),
                                 scratch)
    first = rows_of(_latest(spark, scratch, "leaderboard"))
    jobs.run_publish_leaderboard(spark, table_path(src, "reports"), table_path(src, "profiles"),
                                 scratch)
    assert rows_of(_latest(spark, scratch, "leaderboard")) == first
    assert versioned.published_version(spark, os.path.join(scratch, "leaderboard")) == 1


def test_runs_publish_only_their_changes(spark, data_root, scratch):
    """A delete run writes one row per deleted report, not the whole table."""
    src = _tables(data_root)
    jobs.run_delete_reports(spark, table_path(src, "delete_requests"), table_path(src, "reports"),
                            scratch)
    deltas = os.path.join(scratch, "reports", "deltas")
    written = spark.read.parquet(versioned.latest_path(spark, deltas))
    deleted = _latest(spark, scratch, "outcomes").filter(F.col("outcome") == "deleted").count()
    assert written.count() == deleted
    assert _current(spark, scratch, "reports", src).count() == \
        spark.read.parquet(table_path(src, "reports")).count() - deleted


def test_merging_versions_keeps_the_table(spark, data_root, scratch, monkeypatch):
    from curbwatch.sources import keyed
    monkeypatch.setattr(keyed, "MERGE_EVERY", 2)
    src = _tables(data_root)
    args = (table_path(src, "report_changes"), table_path(src, "reports"), scratch)
    jobs.run_merge_report_changes(spark, *args)
    merged = rows_of(_current(spark, scratch, "reports", src))
    jobs.run_merge_report_changes(spark, *args)
    assert versioned.latest_path(spark, os.path.join(scratch, "reports", "merged")) is not None
    assert rows_of(_current(spark, scratch, "reports", src)) == merged


class _Stopped(Exception):
    pass


def _stop_after(monkeypatch, writes):
    """Let a job write so many versions, then fail before the next one."""
    write, left = versioned.write_version, [writes]

    def limited(*args, **kwargs):
        if not left[0]:
            raise _Stopped
        left[0] -= 1
        return write(*args, **kwargs)

    monkeypatch.setattr(versioned, "write_version", limited)


def _state(spark, root, src, results):
    tables = [rows_of(_current(spark, root, name, src).drop("content"))
              for name in ("reports", "photo_objects")]
    return tables + [rows_of(_latest(spark, root, name)) for name in results]


@pytest.mark.parametrize("job, source, results", [
    (jobs.run_ingest_submissions, "submissions", ("outcomes", "quarantine")),
    (jobs.run_moderate_deletes, "delete_requests", ("outcomes", "deleted_reports")),
])
def test_interrupted_job_is_finished_by_the_next_run(spark, data_root, monkeypatch, job, source,
                                                     results):
    src = _tables(data_root)
    inputs = [table_path(src, t) for t in (source, "reports", "photo_objects")]
    whole = tempfile.mkdtemp(prefix="curbwatch-test-")
    job(spark, *inputs, whole)
    want = _state(spark, whole, src, results)
    for writes in range(1, 5):
        root = tempfile.mkdtemp(prefix="curbwatch-test-")
        with monkeypatch.context() as patch:
            _stop_after(patch, writes)
            with pytest.raises(_Stopped):
                job(spark, *inputs, root)
        job(spark, *inputs, root)
        assert _state(spark, root, src, results) == want


def test_ingest_rerun_leaves_outcomes_and_quarantine(spark, data_root, scratch):
    src = _tables(data_root)
    inputs = [table_path(src, t) for t in ("submissions", "reports", "photo_objects")]
    first = jobs.run_ingest_submissions(spark, *inputs, scratch)
    want = _state(spark, scratch, src, ("outcomes", "quarantine"))
    assert jobs.run_ingest_submissions(spark, *inputs, scratch) == first
    assert _state(spark, scratch, src, ("outcomes", "quarantine")) == want
