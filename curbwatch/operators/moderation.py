"""Moderated deletes: authorize, normalize ids, de-duplicate, delete, remove
photos and verify; plus photo-store consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.functions.keys import REPORT_PHOTOS_BUCKET, photo_path, report_key
from curbwatch.operators.changes import event_key
from curbwatch.sources.schemas import PHOTO_OBJECT_COLUMNS, REPORT_COLUMNS

# The moderator account, the only one allowed to delete reports.
MODERATOR_EMAIL = "moderator@reports.example"


def is_authorized(email_col, moderator_email: str = MODERATOR_EMAIL):
    """Exact, case-sensitive match; NULL never matches."""
    return F.coalesce(email_col == F.lit(moderator_email), F.lit(False))


def authorize_deletes(requests: DataFrame, moderator_email: str = MODERATOR_EMAIL) -> DataFrame:
    """Requests made by the moderator account."""
    return (requests.filter(is_authorized(F.col("requester_email"), moderator_email))
            .select("request_id", "report_id", "requester_email"))


def normalize_report_ids(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "report_id", report_key("report_id").alias("report_key"))


def distinct_delete_requests(requests: DataFrame,
                             moderator_email: str = MODERATOR_EMAIL) -> DataFrame:
    """One authorized request per report key: the one with the smallest request_id."""
    return (requests.filter(is_authorized(F.col("requester_email"), moderator_email))
            .groupBy(report_key("report_id").alias("report_key"))
            .agg(F.min("request_id").alias("request_id")))


def delete_outcomes(requests: DataFrame, reports: DataFrame,
                    moderator_email: str = MODERATOR_EMAIL) -> DataFrame:
    """One row per request: ``request_id, report_key, outcome, user_id, photo_url``.

    outcome is 'unauthorized', 'duplicate' (an authorized request with a smaller
    request_id names the same report), 'deleted' or 'not_found'.  The reports
    table is first cut down to the requested ids with a semi join, so only the
    hit rows travel to the requests.
    """
    keyed = requests.select(
        "request_id", report_key("report_id").alias("report_key"),
        is_authorized(F.col("requester_email"), moderator_email).alias("authorized"))
    firsts = (keyed.filter("authorized").groupBy("report_key")
              .agg(F.min("request_id").alias("first_request")))
    wanted = firsts.select(F.col("report_key").alias("id"))
    hits = (reports.select("id", "user_id", "photo_url").join(wanted, "id", "left_semi")
            .withColumnRenamed("id", "report_key"))
    joined = keyed.join(firsts, "report_key", "left").join(hits, "report_key", "left")
    outcome = (F.when(~F.col("authorized"), F.lit("unauthorized"))
               .when(F.col("request_id") != F.col("first_request"), F.lit("duplicate"))
               .when(F.col("user_id").isNotNull(), F.lit("deleted"))
               .otherwise(F.lit("not_found")))
    deleted = outcome == "deleted"
    return joined.select(
        "request_id", "report_key", outcome.alias("outcome"),
        F.when(deleted, F.col("user_id")).alias("user_id"),
        F.when(deleted, F.col("photo_url")).alias("photo_url"))


def deleted_ids(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") == "deleted").select(F.col("report_key").alias("id"))


def reports_after_delete(reports: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The next reports table: every report not deleted."""
    return reports.join(deleted_ids(outcomes), "id", "left_anti")


def deleted_reports(reports: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The deleted rows themselves, returned as a side output."""
    return reports.join(deleted_ids(outcomes), "id", "left_semi")


def report_photo_paths(reports: DataFrame) -> DataFrame:
    return reports.select("id", photo_path("photo_url").alias("photo_path"))


def report_objects(photo_objects: DataFrame) -> DataFrame:
    """Paths of the report-photos bucket (the bytes are never read)."""
    return (photo_objects.filter(F.col("bucket") == REPORT_PHOTOS_BUCKET)
            .select("path").distinct())


def purge_photos(photo_objects: DataFrame, deleted: DataFrame) -> DataFrame:
    """The next photo store without the photos of ``deleted`` reports.

    Unparsable URLs give no path and are skipped; other buckets are untouched.
    The removed paths are few next to the store, so the anti join can keep the
    store's bytes where they are and ship only the paths.
    """
    paths = (deleted.select(photo_path("photo_url").alias("path"))
             .filter(F.col("path").isNotNull()).distinct()
             .withColumn("bucket", F.lit(REPORT_PHOTOS_BUCKET)))
    return photo_objects.join(paths, ["bucket", "path"], "left_anti").select(*PHOTO_OBJECT_COLUMNS)


def moderation_outcomes(requests: DataFrame, reports: DataFrame, photo_objects: DataFrame,
                        moderator_email: str = MODERATOR_EMAIL) -> DataFrame:
    """Outcome per request with the removed photo's path and whether it existed."""
    outcomes = delete_outcomes(requests, reports, moderator_email)
    with_path = outcomes.withColumn(
        "photo_path", F.when(F.col("outcome") == "deleted", photo_path("photo_url")))
    stored = report_objects(photo_objects).withColumn("__stored", F.lit(True))
    return (with_path.join(stored, with_path.photo_path == stored.path, "left")
            .select("request_id", "report_key", "outcome", "photo_path",
                    F.when(F.col("outcome") == "deleted",
                           F.coalesce(F.col("__stored"), F.lit(False))).alias("photo_removed")))


def verify_deletes(requests: DataFrame, reports_after: DataFrame,
                   moderator_email: str = MODERATOR_EMAIL) -> DataFrame:
    """Authorized requests whose report still exists (empty after a good delete)."""
    keyed = (requests.filter(is_authorized(F.col("requester_email"), moderator_email))
             .select("request_id", report_key("report_id").alias("report_key")))
    present = reports_after.select(F.col("id").alias("report_key"))
    return keyed.join(present, "report_key", "left_semi").select("request_id", "report_key")


def orphan_report_photos(photo_objects: DataFrame, reports: DataFrame) -> DataFrame:
    """Stored report photos that no report points to."""
    used = (reports.select(photo_path("photo_url").alias("path"))
            .filter(F.col("path").isNotNull()).distinct())
    return (photo_objects.filter(F.col("bucket") == REPORT_PHOTOS_BUCKET)
            .select("bucket", "path").join(used, "path", "left_anti").select("bucket", "path"))


def reports_without_photo_object(reports: DataFrame, photo_objects: DataFrame) -> DataFrame:
    """Reports whose photo path is missing or names no stored object."""
    with_path = reports.select("id", "user_id", "photo_url",
                               photo_path("photo_url").alias("photo_path"))
    stored = report_objects(photo_objects)
    return with_path.join(stored, with_path.photo_path == stored.path, "left_anti")


def report_photo_bytes(reports: DataFrame, photo_objects: DataFrame) -> DataFrame:
    """Each report with its stored photo's type and bytes (NULL when not stored)."""
    paths = reports.select("id", photo_path("photo_url").alias("path"))
    objects = (photo_objects.filter(F.col("bucket") == REPORT_PHOTOS_BUCKET)
               .select("path", "content_type", "content"))
    return paths.join(objects, "path", "left").select("id", "path", "content_type", "content")


def unauthorized_deletes(changes: DataFrame, requests: DataFrame, reports: DataFrame,
                         moderator_email: str = MODERATOR_EMAIL) -> DataFrame:
    """DELETE events without an earlier request of the moderator, with the report as it was before.

    The content is NULL if the report was not there.  Repeated deliveries count
    once and arrival order makes no difference.  Only events of reports that have
    such a delete are put in order.
    """
    allowed = requests.filter(is_authorized(F.col("requester_email"), moderator_email)).groupBy(
        report_key("report_id").alias("id")).agg(F.min("requested_at").alias("allowed_from"))
    unexplained = F.coalesce(F.col("allowed_from") > F.col("commit_ts"), F.lit(True))
    suspects = changes.filter(F.col("op") == "DELETE").select("id", "commit_ts").join(
        allowed, "id", "left").filter(unexplained).select("id", "allowed_from").distinct()
    content = F.struct(*REPORT_COLUMNS[1:]).alias("content")
    events = reports.select("id", event_key(True).alias("key"), F.lit("INSERT").alias("op"),
                            F.lit(None).cast("timestamp").alias("commit_ts"), content).unionByName(
        changes.select("id", event_key(False).alias("key"), "op", "commit_ts", content)).join(suspects, "id")
    before = F.lag(F.struct("key", "op", "content")).over(Window.partitionBy("id").orderBy("key"))
    deletes = events.withColumn("before", before).filter(
        (F.col("op") == "DELETE") & unexplained & ~F.col("before.key").eqNullSafe(F.col("key")))
    lost = F.when(F.col("before.op") != "DELETE", F.col("before.content"))
    return deletes.select(F.col("key.seq").alias("seq"), "id", F.col("commit_ts").alias("deleted_at"),
                          lost.alias("lost")).select("seq", "id", "deleted_at", "lost.*")
