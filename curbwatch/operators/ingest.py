"""Ingestion of device submissions: OCR text, plates, photo manifest, photo
storage without overwrites, and the append of new reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.keys import (CACHE_CONTROL, DEFAULT_PUBLIC_BASE, REPORT_PHOTOS_BUCKET,
                                      file_extension, public_url)
from curbwatch.functions.text import license_plate, nz, ocr_text
from curbwatch.sources.schemas import PHOTO_OBJECT_COLUMNS, REPORT_COLUMNS

INGEST_COLUMNS = ["submission_id", "user_id", "accepted", "reject_reason", "report_id",
                  "photo_url", "license_plate", "description", "latitude", "longitude",
                  "created_at"]


def parse_ocr_text(submissions: DataFrame) -> DataFrame:
    return submissions.select("id", ocr_text("ocr_json").alias("ocr_text"))


def extract_license_plates(submissions: DataFrame) -> DataFrame:
    return submissions.select("id", license_plate(ocr_text("ocr_json")).alias("license_plate"))


def manifest_columns(base_url: str = DEFAULT_PUBLIC_BASE) -> dict[str, F.Column]:
    """Storage path, type, cache setting and public URL of a submission's photo.

    The file name is the capture time in epoch milliseconds plus the URI's
    extension, under the user's folder.
    """
    ext = file_extension("photo_uri")
    path = F.concat(F.col("user_id"), F.lit("/"),
                    F.unix_millis("submitted_at").cast("string"), F.lit("."), ext)
    return {"bucket": F.lit(REPORT_PHOTOS_BUCKET), "path": path,
            "content_type": F.concat(F.lit("image/"), ext),
            "cache_control": F.lit(CACHE_CONTROL),
            "public_url": public_url(REPORT_PHOTOS_BUCKET, path, base_url)}


def photo_manifest(submissions: DataFrame, base_url: str = DEFAULT_PUBLIC_BASE) -> DataFrame:
    m = manifest_columns(base_url)
    return submissions.select("id", *[m[k].alias(k) for k in
                                      ("bucket", "path", "content_type", "cache_control",
                                       "public_url")])


# Columns a decision needs; the photo bytes stay out of every decision shuffle.
DECISION_COLUMNS = ["id", "user_id", "description", "photo_uri", "latitude", "longitude",
                    "submitted_at", "ocr_json"]


def decision_rows(submissions: DataFrame) -> DataFrame:
    """One narrow row per submission id: the bytes are replaced by whether they exist."""
    return (submissions.select(*DECISION_COLUMNS, F.col("content").isNotNull().alias("has_content"))
            .dropDuplicates(["id"]))


def photo_bytes(submissions: DataFrame) -> DataFrame:
    """``id, content`` once per submission id with bytes and a location.

    Photos without a location are never stored, so their bytes stay where they are.  Retried copies collapse in the map-side partial aggregation, so each
    photo's bytes cross the network once.
    """
    return (submissions.filter(F.col("content").isNotNull() & F.col("latitude").isNotNull()
                               & F.col("longitude").isNotNull())
            .groupBy("id").agg(F.first("content").alias("content")))


def _stored_report_paths(photo_objects: DataFrame) -> DataFrame:
    return (photo_objects.filter(F.col("bucket") == REPORT_PHOTOS_BUCKET)
            .select("path").distinct())


def classify_submissions(submissions: DataFrame, photo_objects: DataFrame,
                         base_url: str = DEFAULT_PUBLIC_BASE) -> DataFrame:
    """Distinct submissions with their photo manifest and reject reason (NULL = accepted).

    Checks in order: no location, failed upload (no bytes), path conflict (the
    path is already stored, or a passing submission with a smaller id claims the
    same path).  The smallest id per path comes from an aggregation joined
    back, so a crowded path never lands whole in one window task.  Rows are
    narrow: the photo bytes are attached only to accepted photos, later.
    """
    m = manifest_columns(base_url)
    subs = decision_rows(submissions).select(
        "*", *[m[k].alias(k) for k in ("bucket", "path", "content_type", "cache_control",
                                       "public_url")])
    no_location = F.col("latitude").isNull() | F.col("longitude").isNull()
    no_bytes = ~F.col("has_content")
    subs = subs.withColumn("__candidate", ~no_location & ~no_bytes)
    claims = (subs.filter("__candidate").groupBy("path")
              .agg(F.min("id").alias("__first_claim")))
    stored = _stored_report_paths(photo_objects).withColumn("__stored", F.lit(True))
    checked = subs.join(claims, "path", "left").join(stored, "path", "left")
    conflict = F.col("__stored").isNotNull() | (F.col("id") != F.col("__first_claim"))
    reason = (F.when(no_location, F.lit("no_location"))
              .when(no_bytes, F.lit("upload_failed"))
              .when(conflict, F.lit("path_conflict")))
    return checked.withColumn("reject_reason", reason).drop("__candidate", "__stored",
                                                            "__first_claim")


def ingest_outcomes(classified: DataFrame) -> DataFrame:
    """One row per distinct submission: the new report's columns or the reject reason."""
    accepted = F.col("reject_reason").isNull()
    plate = license_plate(ocr_text("ocr_json"))
    return classified.select(
        F.col("id").alias("submission_id"), "user_id",
        accepted.alias("accepted"), "reject_reason",
        F.when(accepted, F.col("id")).alias("report_id"),
        F.when(accepted, F.col("public_url")).alias("photo_url"),
        F.when(accepted, plate).alias("license_plate"),
        nz("description").alias("description"),
        "latitude", "longitude",
        F.col("submitted_at").alias("created_at"))


def ingest_submissions(submissions: DataFrame, photo_objects: DataFrame,
                       base_url: str = DEFAULT_PUBLIC_BASE) -> DataFrame:
    return ingest_outcomes(classify_submissions(submissions, photo_objects, base_url))


def new_reports(outcomes: DataFrame) -> DataFrame:
    """Accepted submissions as reports rows (status NULL, as the app inserts them)."""
    return outcomes.filter("accepted").select(
        F.col("report_id").alias("id"), "user_id", "description", "photo_url", "license_plate",
        "latitude", "longitude", "created_at", F.lit(None).cast("string").alias("status"))


def new_photo_objects(classified: DataFrame, submissions: DataFrame) -> DataFrame:
    """Photo objects of the accepted submissions, with their bytes."""
    accepted = classified.filter(F.col("reject_reason").isNull()).select(
        "id", "bucket", "path", "content_type", "cache_control")
    return accepted.join(photo_bytes(submissions), "id").select(*PHOTO_OBJECT_COLUMNS)


def store_report_photos(photo_objects: DataFrame, submissions: DataFrame,
                        base_url: str = DEFAULT_PUBLIC_BASE) -> DataFrame:
    """Every stored object ('kept') and the outcome of every candidate photo.

    kept plus stored rows are the next photo store.
    """
    return kept_photos(photo_objects).unionByName(
        candidate_photos(photo_objects, submissions, base_url))


def kept_photos(photo_objects: DataFrame) -> DataFrame:
    """The objects of a photo store, which no submission replaces."""
    return photo_objects.select(*PHOTO_OBJECT_COLUMNS,
                                F.lit(None).cast("string").alias("submission_id"),
                                F.lit("kept").alias("outcome"))


def candidate_photos(photo_objects: DataFrame, submissions: DataFrame,
                     base_url: str = DEFAULT_PUBLIC_BASE) -> DataFrame:
    """Each candidate photo that gets a new path ('stored'), and the others ('conflict').

    An existing path is never overwritten.  Outcomes are decided on narrow rows;
    bytes join once, by submission id.
    """
    m = manifest_columns(base_url)
    candidates = (decision_rows(submissions)
                  .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & F.col("has_content"))
                  .select(F.col("id").alias("submission_id"),
                          *[m[k].alias(k) for k in ("bucket", "path", "content_type",
                                                    "cache_control")]))
    claims = candidates.groupBy("bucket", "path").agg(F.min("submission_id").alias("__first"))
    stored_paths = photo_objects.select("bucket", "path").distinct() \
        .withColumn("__stored", F.lit(True))
    decided = (candidates.join(claims, ["bucket", "path"])
              .join(stored_paths, ["bucket", "path"], "left"))
    outcome = F.when(F.col("__stored").isNull() & (F.col("submission_id") == F.col("__first")),
                     F.lit("stored")).otherwise(F.lit("conflict"))
    bytes_by_id = photo_bytes(submissions).withColumnRenamed("id", "submission_id")
    return (decided.withColumn("outcome", outcome).join(bytes_by_id, "submission_id")
            .select(*PHOTO_OBJECT_COLUMNS, "submission_id", "outcome"))


def append_reports(reports: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``reports`` plus the rows of ``new_rows`` whose id is not present yet.

    ``new_rows`` must hold one row per id.  The anti join makes a retried
    append add nothing.
    """
    fresh = new_rows.select(*REPORT_COLUMNS).join(reports.select("id"), "id", "left_anti")
    return reports.select(*REPORT_COLUMNS).unionByName(fresh.select(*REPORT_COLUMNS))
