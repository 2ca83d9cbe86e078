"""Queries of the capture flow: OCR text, plates, photo manifest, photo storage
and the ingestion of submissions into reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators import changes as ch
from curbwatch.operators import ingest
from curbwatch.plans.sql_parts import ocr_text_sql, plate_sql
from curbwatch.sources.tables import read_table


def parse_ocr_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_ocr_text(read_table(spark, tables_dir, "submissions"))


PARSE_OCR_TEXT_SQL = f"SELECT id, {ocr_text_sql()} AS ocr_text FROM submissions"


def extract_license_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.extract_license_plates(read_table(spark, tables_dir, "submissions"))


EXTRACT_LICENSE_PLATES_SQL = f"SELECT id, {plate_sql(ocr_text_sql())} AS license_plate FROM submissions"

_BASE = "https://qzkfrtmvbnplxyaw.objstore.example/storage/v1/object/public/report-photos/"
_EXT = ("coalesce(NULLIF(CASE WHEN strpos(photo_uri, '.') > 0 "
        "THEN regexp_extract(photo_uri, '[^.]*$', 0) ELSE photo_uri END, ''), 'jpg')")
_MANIFEST = f"""
SELECT *, {_EXT} AS ext,
       user_id || '/' || epoch_ms(submitted_at)::VARCHAR || '.' || {_EXT} AS path
FROM submissions
"""


def photo_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.photo_manifest(read_table(spark, tables_dir, "submissions"))


PHOTO_MANIFEST_SQL = f"""
SELECT id, 'report-photos' AS bucket, path, 'image/' || ext AS content_type,
       '3600' AS cache_control, '{_BASE}' || path AS public_url
FROM ({_MANIFEST})
"""

_CLASSIFIED = f"""
WITH subs AS (SELECT DISTINCT ON (id) * FROM ({_MANIFEST}) ORDER BY id),
cand AS (SELECT * FROM subs WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                                AND content IS NOT NULL),
firsts AS (SELECT path, min(id) AS first_id FROM cand GROUP BY path),
stored AS (SELECT DISTINCT path FROM photo_objects WHERE bucket = 'report-photos')
SELECT s.*, CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN 'no_location'
                 WHEN s.content IS NULL THEN 'upload_failed'
                 WHEN s.path IN (SELECT path FROM stored) OR s.id <> f.first_id THEN 'path_conflict'
            END AS reject_reason
FROM subs s LEFT JOIN firsts f ON f.path = s.path
"""


def ingest_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct submission accepted as a new report or rejected with a reason."""
    return ingest.ingest_submissions(read_table(spark, tables_dir, "submissions"),
                                     read_table(spark, tables_dir, "photo_objects"))


INGEST_SUBMISSIONS_SQL = f"""
SELECT id AS submission_id, user_id, reject_reason IS NULL AS accepted, reject_reason,
       CASE WHEN reject_reason IS NULL THEN id END AS report_id,
       CASE WHEN reject_reason IS NULL THEN '{_BASE}' || path END AS photo_url,
       CASE WHEN reject_reason IS NULL THEN {plate_sql(ocr_text_sql())} END AS license_plate,
       NULLIF(description, '') AS description, latitude, longitude, submitted_at AS created_at
FROM ({_CLASSIFIED})
"""


def submission_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    outcomes = ingest.ingest_submissions(read_table(spark, tables_dir, "submissions"),
                                         read_table(spark, tables_dir, "photo_objects"))
    return (outcomes.groupBy(F.coalesce("reject_reason", F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("submissions")))


SUBMISSION_REJECT_COUNTS_SQL = f"""
SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*)::BIGINT AS submissions
FROM ({_CLASSIFIED}) GROUP BY 1
"""


def store_report_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.store_report_photos(read_table(spark, tables_dir, "photo_objects"),
                                      read_table(spark, tables_dir, "submissions"))


STORE_REPORT_PHOTOS_SQL = f"""
WITH subs AS (SELECT DISTINCT ON (id) * FROM ({_MANIFEST}) ORDER BY id),
cand AS (SELECT * FROM subs WHERE latitude IS NOT NULL AND longitude IS NOT NULL
                                AND content IS NOT NULL),
firsts AS (SELECT path, min(id) AS first_id FROM cand GROUP BY path)
SELECT bucket, path, content_type, cache_control, content, NULL::VARCHAR AS submission_id,
       'kept' AS outcome
FROM photo_objects
UNION ALL
SELECT 'report-photos', c.path, 'image/' || c.ext, '3600', c.content, c.id,
       CASE WHEN c.id = f.first_id AND NOT EXISTS (
              SELECT 1 FROM photo_objects o WHERE o.bucket = 'report-photos' AND o.path = c.path)
            THEN 'stored' ELSE 'conflict' END
FROM cand c JOIN firsts f ON f.path = c.path
"""


def append_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports plus inserted reports not yet stored (first INSERT per id)."""
    reports = read_table(spark, tables_dir, "reports")
    changes = read_table(spark, tables_dir, "report_changes")
    return ingest.append_reports(reports, ch.first_inserts(changes))


APPEND_REPORTS_SQL = """
SELECT id, user_id, description, photo_url, license_plate, latitude, longitude, created_at, status
FROM reports
UNION ALL
SELECT id, user_id, description, photo_url, license_plate, latitude, longitude, created_at, status
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS k
      FROM report_changes WHERE op = 'INSERT') e
WHERE k = 1 AND id NOT IN (SELECT id FROM reports)
"""
