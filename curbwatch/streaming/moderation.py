"""Moderator delete requests applied as they arrive.

Streaming de-duplication on request_id hands each request to ``foreachBatch``
once.  Only the report keys named by a batch's authorized requests are
decided again: among all authorized requests for a key the smallest request_id is
the one that deletes, so a smaller request arriving late takes the 'deleted'
outcome from a larger one, which becomes 'duplicate'.  Deletes are idempotent,
so the written reports and photo store equal a single batch run.

Requests, outcomes, reports and photo store are keyed states: each batch
publishes only the rows it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbwatch.functions.keys import REPORT_PHOTOS_BUCKET, photo_path, report_key
from curbwatch.operators import moderation
from curbwatch.sources.schemas import PHOTO_OBJECT_COLUMNS, PHOTO_OBJECTS, REPORT_COLUMNS, REPORTS
from curbwatch.sources.tables import read_path, stream_location, table_path
from curbwatch.streaming.runner import StreamLocations, finish, start_foreach_batch
from curbwatch.sources.keyed import KeyedState

OUTCOME_COLUMNS = ["request_id", "report_key", "outcome", "photo_path", "photo_removed"]


class ModerationState:
    def __init__(self, locations: StreamLocations):
        self.requests = KeyedState(locations.table("requests"), "request_id")
        self.outcomes = KeyedState(locations.table("outcomes"), "request_id")
        self.reports = KeyedState(locations.table("reports"), "id")
        self.photos = KeyedState(locations.table("photo_objects"), ["bucket", "path"])


def _stored_reports(spark: SparkSession, reports_path: str) -> DataFrame:
    return read_path(spark, reports_path, "reports").select(
        "id", F.lit(-1).cast("bigint").alias("key"), F.lit("KEEP").alias("op"), *REPORT_COLUMNS[1:])


def _stored_photos(spark: SparkSession, photo_objects_path: str) -> DataFrame:
    return read_path(spark, photo_objects_path, "photo_objects").select(
        "bucket", "path", F.lit(-1).cast("bigint").alias("key"), F.lit("KEEP").alias("op"),
        *PHOTO_OBJECT_COLUMNS[2:])


def run_moderation_stream(spark: SparkSession, requests_location: str, reports_path: str,
                          photo_objects_path: str, locations: StreamLocations,
                          moderator_email: str = moderation.MODERATOR_EMAIL,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    stream = stream_location(spark, requests_location, "delete_requests", max_files_per_trigger)
    firsts = stream.dropDuplicates(["request_id"])
    state = ModerationState(locations)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        key = F.lit(batch_id).cast("bigint").alias("key")
        arrived = batch.select(
            "request_id", report_key("report_id").alias("report_key"),
            moderation.is_authorized(F.col("requester_email"), moderator_email).alias("authorized"))
        new = state.requests.publish(session, arrived.select("*", key), batch_id)

        touched = new.filter("authorized").select("report_key").distinct()
        group = (state.requests.log(session, upto=batch_id).filter("authorized")
                 .join(touched, "report_key", "left_semi").select("request_id", "report_key"))
        firsts_per_key = group.groupBy("report_key").agg(F.min("request_id").alias("__first"))
        originals = (read_path(session, reports_path, "reports")
                     .select(F.col("id").alias("report_key"), "photo_url")
                     .join(touched, "report_key", "left_semi")
                     .withColumn("__hit", F.lit(True)))
        stored = (read_path(session, photo_objects_path, "photo_objects")
                  .filter(F.col("bucket") == REPORT_PHOTOS_BUCKET)
                  .select(F.col("path").alias("photo_path")).distinct()
                  .withColumn("__stored", F.lit(True)))
        outcome = (F.when(F.col("request_id") != F.col("__first"), F.lit("duplicate"))
                   .when(F.col("__hit").isNotNull(), F.lit("deleted"))
                   .otherwise(F.lit("not_found")))
        redecided = (group.join(firsts_per_key, "report_key").join(originals, "report_key", "left")
                    .withColumn("outcome", outcome)
                    .withColumn("photo_path", F.when(F.col("outcome") == "deleted",
                                                     photo_path("photo_url"))))
        redecided = (redecided.join(stored, "photo_path", "left")
                    .withColumn("photo_removed", F.when(F.col("outcome") == "deleted",
                                                        F.coalesce("__stored", F.lit(False))))
                    .select(*OUTCOME_COLUMNS))
        refused = new.filter(~F.col("authorized")).select(
            "request_id", "report_key", F.lit("unauthorized").alias("outcome"),
            F.lit(None).cast("string").alias("photo_path"),
            F.lit(None).cast("boolean").alias("photo_removed"))
        changed = state.outcomes.publish(
            session, redecided.unionByName(refused).select("*", key), batch_id).drop("key")

        gone = changed.filter(F.col("outcome") == "deleted")
        deletions = gone.select(F.col("report_key").alias("id"), key, F.lit("DELETE").alias("op"),
                                *[F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in REPORTS.fields[1:]])
        state.reports.publish(session, deletions, batch_id)
        removals = (gone.filter(F.col("photo_path").isNotNull())
                    .select(F.lit(REPORT_PHOTOS_BUCKET).alias("bucket"),
                            F.col("photo_path").alias("path"), key, F.lit("DELETE").alias("op"),
                            *[F.lit(None).cast(f.dataType).alias(f.name)
                              for f in PHOTO_OBJECTS.fields[2:]]))
        state.photos.publish(session, removals, batch_id)

    return start_foreach_batch(firsts, handle, locations, "moderation",
                               available_now=available_now)


def moderation_view(spark: SparkSession, locations: StreamLocations) -> DataFrame:
    outcomes = ModerationState(locations).outcomes.rows(spark, None)
    if outcomes is None:
        raise RuntimeError("no delete requests have been processed yet")
    return outcomes.select(*OUTCOME_COLUMNS)


def reports_view(spark: SparkSession, locations: StreamLocations, reports_path: str) -> DataFrame:
    rows = ModerationState(locations).reports.rows(
        spark, lambda: _stored_reports(spark, reports_path))
    return rows.filter(F.col("op") != "DELETE").select(*REPORT_COLUMNS)


def photo_store_view(spark: SparkSession, locations: StreamLocations,
                     photo_objects_path: str) -> DataFrame:
    rows = ModerationState(locations).photos.rows(
        spark, lambda: _stored_photos(spark, photo_objects_path))
    return rows.filter(F.col("op") != "DELETE").select(*PHOTO_OBJECT_COLUMNS)


def moderate_deletes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = StreamLocations.fresh(spark, "moderation-stream")
    finish(run_moderation_stream(spark, table_path(tables_dir, "delete_requests"),
                                 table_path(tables_dir, "reports"),
                                 table_path(tables_dir, "photo_objects"), loc))
    return moderation_view(spark, loc)
