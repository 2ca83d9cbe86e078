"""Streams fed in several reordered files, stopped and restarted from their
checkpoint, end in the same state as the batch jobs on the whole table."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbwatch.operators import changes as ch
from curbwatch.operators import ingest, moderation
from curbwatch.sources.tables import read_table, table_path
from curbwatch.streaming import changes as live
from curbwatch.streaming import ingest as stream_ingest
from curbwatch.streaming import moderation as stream_moderation
from curbwatch.streaming.runner import StreamLocations, finish
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def odd(data_root):
    """The small table set with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def _write_chunks(spark, df, order_col, source_dir, chunks, reverse=False):
    """Write ``df`` as ``chunks`` files, in a scrambled order of ``order_col``."""
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in df.schema.fields])
    scrambled = df.withColumn("__k", F.xxhash64(F.col(order_col).cast("string")))
    pdf = scrambled.orderBy(F.col("__k").desc() if reverse else "__k").drop("__k").toPandas()
    size = max(1, -(-len(pdf) // chunks))
    paths = []
    for k in range(chunks):
        part = pdf.iloc[k * size:(k + 1) * size]
        path = os.path.join(source_dir, f"part-{k:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(part, schema=arrow_schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _arrow_type(dtype):
    name = dtype.simpleString()
    return {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64(),
            "timestamp": pa.timestamp("us", tz="UTC"), "binary": pa.binary(),
            "date": pa.date32()}[name]


def _staged(spark, df, order_col, chunks=4, reverse=False):
    """Source folder holding the first half of the chunks, and the rest aside."""
    stage = tempfile.mkdtemp(prefix="curbwatch-stage-")
    source = tempfile.mkdtemp(prefix="curbwatch-source-")
    paths = _write_chunks(spark, df, order_col, stage, chunks, reverse)
    first, rest = paths[: chunks // 2], paths[chunks // 2:]
    for p in first:
        os.link(p, os.path.join(source, os.path.basename(p)))
    return source, rest


def _release(source, rest):
    for p in rest:
        os.link(p, os.path.join(source, os.path.basename(p)))


def _locations():
    root = tempfile.mkdtemp(prefix="curbwatch-stream-")
    return StreamLocations(output_root=f"{root}/out", checkpoint=f"{root}/checkpoint")


def _twice(run, source, rest):
    """Run to the end of the first files, add the rest, resume from the checkpoint."""
    finish(run())
    _release(source, rest)
    finish(run())


def test_ingest_stream_equals_batch(spark, odd, monkeypatch):
    from curbwatch.sources import keyed as state
    monkeypatch.setattr(state, "MERGE_EVERY", 2)
    subs = read_table(spark, odd, "submissions")
    source, rest = _staged(spark, subs, "id", chunks=4, reverse=True)
    loc = _locations()
    _twice(lambda: stream_ingest.run_ingest_stream(
        spark, source, table_path(odd, "reports"), table_path(odd, "photo_objects"), loc,
        max_files_per_trigger=1), source, rest)
    store = read_table(spark, odd, "photo_objects")
    want = ingest.ingest_submissions(subs, store)
    assert rows_of(stream_ingest.ingest_view(spark, loc)) == rows_of(want)
    assert rows_of(stream_ingest.quarantine_view(spark, loc)) == \
        rows_of(want.filter(~F.col("accepted")))
    classified = ingest.classify_submissions(subs, store)
    want_reports = ingest.append_reports(read_table(spark, odd, "reports"),
                                         ingest.new_reports(want))
    assert rows_of(stream_ingest.reports_view(spark, loc, table_path(odd, "reports"))) == \
        rows_of(want_reports)
    want_store = store.unionByName(ingest.new_photo_objects(classified, subs))
    assert rows_of(stream_ingest.photo_store_view(spark, loc, table_path(odd, "photo_objects"))) \
        == rows_of(want_store)


def test_moderation_stream_equals_batch(spark, odd, monkeypatch):
    from curbwatch.sources import keyed as state
    monkeypatch.setattr(state, "MERGE_EVERY", 2)
    requests = read_table(spark, odd, "delete_requests")
    source, rest = _staged(spark, requests, "request_id", chunks=4, reverse=True)
    loc = _locations()
    _twice(lambda: stream_moderation.run_moderation_stream(
        spark, source, table_path(odd, "reports"), table_path(odd, "photo_objects"), loc,
        max_files_per_trigger=1), source, rest)
    reports, store = read_table(spark, odd, "reports"), read_table(spark, odd, "photo_objects")
    want = moderation.moderation_outcomes(requests, reports, store)
    assert rows_of(stream_moderation.moderation_view(spark, loc)) == rows_of(want)
    outcomes = moderation.delete_outcomes(requests, reports)
    assert rows_of(stream_moderation.reports_view(spark, loc, table_path(odd, "reports"))) == \
        rows_of(moderation.reports_after_delete(reports, outcomes))
    want_store = moderation.purge_photos(store, moderation.deleted_reports(reports, outcomes))
    assert rows_of(stream_moderation.photo_store_view(
        spark, loc, table_path(odd, "photo_objects"))) == rows_of(want_store)


def test_enrichment_and_subscription_across_restart(spark, odd):
    events = read_table(spark, odd, "report_changes")
    profiles_path = table_path(odd, "profiles")
    source, rest = _staged(spark, events, "seq", chunks=4)
    loc = _locations()
    _twice(lambda: live.run_enrich_inserts(spark, source, profiles_path, loc,
                                           max_files_per_trigger=1), source, rest)
    from curbwatch.sources import versioned
    got = spark.read.parquet(*versioned.published_paths(spark, loc.table("enriched")))
    want = ch.enrich_inserts(events, read_table(spark, odd, "profiles"))
    assert rows_of(got) == rows_of(want)

    source, rest = _staged(spark, events, "seq", chunks=3, reverse=True)
    loc = _locations()
    _twice(lambda: live.run_read_report_changes(spark, source, loc, ops="*",
                                                max_files_per_trigger=1), source, rest)
    delivered = spark.read.parquet(loc.table("events")).select(*ch.CHANGE_COLUMNS)
    assert rows_of(delivered) == rows_of(ch.read_changes(events, "*"))
