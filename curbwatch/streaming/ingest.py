"""Continuous ingestion of device submissions.

The stream drops retried captures with streaming de-duplication on the
submission id, so each submission reaches ``foreachBatch`` once.  Only the
storage paths a batch's submissions claim are decided again: among all passing
submissions on such a path the smallest id wins, unless the path was already
in the photo store the job started from.  A smaller id arriving late takes
over its path; its earlier rival turns into a conflict and the rival's report
is withdrawn.  Once the whole input is consumed the outcomes equal a single
batch run.

Outcomes, quarantine, reports and photo store are keyed states: each batch
publishes only the rows it changes, ordered by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbwatch.functions.keys import DEFAULT_PUBLIC_BASE, REPORT_PHOTOS_BUCKET
from curbwatch.operators import ingest
from curbwatch.sources.schemas import PHOTO_OBJECT_COLUMNS, REPORT_COLUMNS, REPORTS
from curbwatch.sources.tables import read_path, stream_location, table_path
from curbwatch.streaming.runner import StreamLocations, finish, start_foreach_batch
from curbwatch.sources.keyed import KeyedState

RECEIVED_COLUMNS = ["id", "user_id", "description", "photo_uri", "latitude", "longitude",
                    "submitted_at", "ocr_json", "bucket", "path", "content_type", "cache_control",
                    "public_url", "candidate"]


class IngestState:
    """The keyed tables an ingestion stream keeps under its output folder."""

    def __init__(self, locations: StreamLocations):
        self.received = KeyedState(locations.table("received"), "id")
        self.outcomes = KeyedState(locations.table("outcomes"), "submission_id")
        self.quarantine = KeyedState(locations.table("quarantine"), "submission_id")
        self.reports = KeyedState(locations.table("reports"), "id")
        self.photos = KeyedState(locations.table("photo_objects"), ["bucket", "path"])


def _stored_reports(spark: SparkSession, reports_path: str) -> DataFrame:
    return read_path(spark, reports_path, "reports").select(
        "id", F.lit(-1).cast("bigint").alias("key"), F.lit("INSERT").alias("op"),
        *REPORT_COLUMNS[1:])


def _stored_photos(spark: SparkSession, photo_objects_path: str) -> DataFrame:
    return read_path(spark, photo_objects_path, "photo_objects").select(
        "bucket", "path", F.lit(-1).cast("bigint").alias("key"), F.lit("PUT").alias("op"),
        *PHOTO_OBJECT_COLUMNS[2:])


def _decide(rows: DataFrame, candidates_on_paths: DataFrame, original_paths: DataFrame) -> DataFrame:
    """Reject reasons for ``rows`` given every candidate claiming their paths."""
    firsts = candidates_on_paths.groupBy("path").agg(F.min("id").alias("__first"))
    stored = original_paths.withColumn("__stored", F.lit(True))
    decided = rows.join(firsts, "path", "left").join(stored, "path", "left")
    reason = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_location"))
              .when(~F.col("candidate"), F.lit("upload_failed"))
              .when(F.col("__stored").isNotNull() | (F.col("id") != F.col("__first")),
                    F.lit("path_conflict")))
    return decided.withColumn("reject_reason", reason).drop("__first", "__stored")


def run_ingest_stream(spark: SparkSession, submissions_location: str, reports_path: str,
                      photo_objects_path: str, locations: StreamLocations,
                      base_url: str = DEFAULT_PUBLIC_BASE, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Follow submissions and keep outcomes, quarantine, reports and photo store current."""
    stream = stream_location(spark, submissions_location, "submissions", max_files_per_trigger)
    firsts = stream.dropDuplicates(["id"])
    manifest = ingest.manifest_columns(base_url)
    state = IngestState(locations)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        key = F.lit(batch_id).cast("bigint").alias("key")
        arrived = batch.select("*", *[manifest[k].alias(k) for k in
                                  ("bucket", "path", "content_type", "cache_control",
                                   "public_url")])
        arrived = arrived.withColumn("candidate", F.col("latitude").isNotNull()
                             & F.col("longitude").isNotNull() & F.col("content").isNotNull())
        # Decisions read what was just stored; only accepted photos go back to the batch.
        new = state.received.publish(session, arrived.select(*RECEIVED_COLUMNS, key), batch_id)

        claimed = new.filter("candidate").select("path").distinct()
        seen = state.received.log(session, upto=batch_id)
        rivals = (seen.filter("candidate").join(claimed, "path", "left_semi")
                  .select(*RECEIVED_COLUMNS))
        original_paths = (read_path(session, photo_objects_path, "photo_objects")
                          .filter(F.col("bucket") == REPORT_PHOTOS_BUCKET).select("path"))
        rows = (rivals.join(new.select("id"), "id", "left_anti")
                .unionByName(new.select(*RECEIVED_COLUMNS)))
        decided = ingest.ingest_outcomes(_decide(rows, rivals, original_paths))
        outcome_rows = state.outcomes.publish(
            session, decided.select("*", key), batch_id).drop("key")
        state.quarantine.publish(
            session, outcome_rows.select("*", (~F.col("accepted")).alias("quarantined"), key),
            batch_id)

        if not state.reports.published(session, batch_id):
            before = state.outcomes.rows(session, None, upto=batch_id - 1,
                                         only=outcome_rows.select("submission_id"))
            withdrawn = (outcome_rows.filter(~F.col("accepted")).select("submission_id")
                         .join(before.filter("accepted").select("submission_id"),
                               "submission_id", "left_semi")
                         if before is not None else outcome_rows.filter(F.lit(False))
                         .select("submission_id"))
            stored_ids = read_path(session, reports_path, "reports").select("id")
            added = (ingest.new_reports(outcome_rows).join(stored_ids, "id", "left_anti")
                     .select("id", key, F.lit("INSERT").alias("op"), *REPORT_COLUMNS[1:]))
            removed = withdrawn.select(
                F.col("submission_id").alias("id"), key, F.lit("DELETE").alias("op"),
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in REPORTS.fields[1:]])
            state.reports.publish(session, added.unionByName(removed), batch_id)

        winners = (arrived.filter("candidate").join(outcome_rows.filter("accepted")
                            .select(F.col("submission_id").alias("id")), "id", "left_semi")
                   .select("bucket", "path", key, F.lit("PUT").alias("op"), *PHOTO_OBJECT_COLUMNS[2:]))
        state.photos.publish(session, winners, batch_id)

    return start_foreach_batch(firsts, handle, locations, "ingest", available_now=available_now)


def ingest_view(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    """Current outcome of every submission ingested so far."""
    outcomes = IngestState(locations).outcomes.rows(spark, None)
    if outcomes is None:
        raise RuntimeError("no submissions have been ingested yet")
    return outcomes.select(*ingest.INGEST_COLUMNS)


def quarantine_view(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    rows = IngestState(locations).quarantine.rows(spark, None)
    return rows.filter("quarantined").select(*ingest.INGEST_COLUMNS)


def reports_view(spark: SparkSession, locations: StreamLocations, reports_path: str) -> DataFrame:
    rows = IngestState(locations).reports.rows(spark, lambda: _stored_reports(spark, reports_path))
    return rows.filter(F.col("op") != "DELETE").select(*REPORT_COLUMNS)


def photo_store_view(spark: SparkSession, locations: StreamLocations,
                     photo_objects_path: str) -> DataFrame:
    rows = IngestState(locations).photos.rows(
        spark, lambda: _stored_photos(spark, photo_objects_path))
    return rows.filter(F.col("op") != "DELETE").select(*PHOTO_OBJECT_COLUMNS)


def ingest_submissions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole submissions table as a stream; return the outcomes."""
    loc = StreamLocations.fresh(spark, "ingest-stream")
    finish(run_ingest_stream(spark, table_path(tables_dir, "submissions"),
                             table_path(tables_dir, "reports"),
                             table_path(tables_dir, "photo_objects"), loc))
    return ingest_view(spark, loc)
