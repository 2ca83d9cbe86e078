"""Queries of moderated deletes and photo-store consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators import moderation as mod
from curbwatch.plans.sql_parts import AUTHORIZED, photo_path_sql, report_key_sql
from curbwatch.sources.tables import read_table


def authorize_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mod.authorize_deletes(read_table(spark, tables_dir, "delete_requests"))


AUTHORIZE_DELETES_SQL = f"SELECT request_id, report_id, requester_email FROM delete_requests WHERE {AUTHORIZED}"


def normalize_report_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mod.normalize_report_ids(read_table(spark, tables_dir, "delete_requests"))


NORMALIZE_REPORT_IDS_SQL = f"SELECT request_id, report_id, {report_key_sql()} AS report_key FROM delete_requests"


def distinct_delete_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mod.distinct_delete_requests(read_table(spark, tables_dir, "delete_requests"))


DISTINCT_DELETE_REQUESTS_SQL = f"""
SELECT {report_key_sql()} AS report_key, min(request_id) AS request_id
FROM delete_requests WHERE {AUTHORIZED} GROUP BY 1
"""

_OUTCOMES = f"""
WITH req AS (SELECT request_id, {report_key_sql()} AS report_key, {AUTHORIZED} AS authorized
             FROM delete_requests),
firsts AS (SELECT report_key, min(request_id) AS first_id FROM req WHERE authorized GROUP BY 1)
SELECT q.request_id, q.report_key,
       CASE WHEN NOT q.authorized THEN 'unauthorized'
            WHEN q.request_id <> f.first_id THEN 'duplicate'
            WHEN r.id IS NOT NULL THEN 'deleted' ELSE 'not_found' END AS outcome,
       r.user_id AS r_user_id, r.photo_url AS r_photo_url
FROM req q LEFT JOIN firsts f ON f.report_key = q.report_key
LEFT JOIN reports r ON r.id = q.report_key
"""


def delete_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each delete request and the deleted report's author."""
    outcomes = mod.delete_outcomes(read_table(spark, tables_dir, "delete_requests"),
                                   read_table(spark, tables_dir, "reports"))
    return outcomes.select("request_id", "report_key", "outcome", "user_id")


DELETE_REPORTS_SQL = f"""
SELECT request_id, report_key, outcome,
       CASE WHEN outcome = 'deleted' THEN r_user_id END AS user_id
FROM ({_OUTCOMES})
"""


def moderate_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of each delete request with the removed photo path."""
    return mod.moderation_outcomes(read_table(spark, tables_dir, "delete_requests"),
                                   read_table(spark, tables_dir, "reports"),
                                   read_table(spark, tables_dir, "photo_objects"))


MODERATE_DELETES_SQL = f"""
WITH o AS (SELECT *, CASE WHEN outcome = 'deleted' THEN {photo_path_sql('r_photo_url')} END
                     AS photo_path FROM ({_OUTCOMES}))
SELECT request_id, report_key, outcome, photo_path,
       CASE WHEN outcome = 'deleted' THEN EXISTS (
         SELECT 1 FROM photo_objects p WHERE p.bucket = 'report-photos' AND p.path = o.photo_path)
       END AS photo_removed
FROM o
"""


def report_photo_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mod.report_photo_paths(read_table(spark, tables_dir, "reports"))


REPORT_PHOTO_PATHS_SQL = f"SELECT id, {photo_path_sql()} AS photo_path FROM reports"


def purge_report_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The photo store without the photos of reports deleted by authorized requests."""
    reports = read_table(spark, tables_dir, "reports")
    outcomes = mod.delete_outcomes(read_table(spark, tables_dir, "delete_requests"), reports)
    deleted = mod.deleted_reports(reports, outcomes)
    return mod.purge_photos(read_table(spark, tables_dir, "photo_objects"), deleted)


PURGE_REPORT_PHOTOS_SQL = f"""
WITH gone AS (
  SELECT {photo_path_sql()} AS path FROM reports
  WHERE id IN (SELECT {report_key_sql()} FROM delete_requests WHERE {AUTHORIZED}))
SELECT bucket, path, content_type, cache_control, content FROM photo_objects o
WHERE NOT (bucket = 'report-photos' AND path IN (SELECT path FROM gone WHERE path IS NOT NULL))
"""


def verify_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authorized requests whose report is still in the stored reports table."""
    return mod.verify_deletes(read_table(spark, tables_dir, "delete_requests"),
                              read_table(spark, tables_dir, "reports"))


VERIFY_DELETES_SQL = f"""
SELECT request_id, report_key FROM (
  SELECT request_id, {report_key_sql()} AS report_key FROM delete_requests WHERE {AUTHORIZED})
WHERE report_key IN (SELECT id FROM reports)
"""


def orphan_report_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mod.orphan_report_photos(read_table(spark, tables_dir, "photo_objects"),
                                    read_table(spark, tables_dir, "reports"))


ORPHAN_REPORT_PHOTOS_SQL = f"""
SELECT bucket, path FROM photo_objects
WHERE bucket = 'report-photos'
  AND path NOT IN (SELECT p FROM (SELECT {photo_path_sql()} AS p FROM reports) WHERE p IS NOT NULL)
"""


def reports_without_photo_object(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mod.reports_without_photo_object(read_table(spark, tables_dir, "reports"),
                                            read_table(spark, tables_dir, "photo_objects"))


REPORTS_WITHOUT_PHOTO_OBJECT_SQL = f"""
SELECT id, user_id, photo_url, photo_path FROM (
  SELECT id, user_id, photo_url, {photo_path_sql()} AS photo_path FROM reports)
WHERE photo_path IS NULL
   OR photo_path NOT IN (SELECT path FROM photo_objects WHERE bucket = 'report-photos')
"""


def report_photo_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mod.report_photo_bytes(read_table(spark, tables_dir, "reports"),
                                  read_table(spark, tables_dir, "photo_objects"))


REPORT_PHOTO_BYTES_SQL = f"""
SELECT r.id, r.path, o.content_type, o.content
FROM (SELECT id, {photo_path_sql()} AS path FROM reports) r
LEFT JOIN photo_objects o ON o.bucket = 'report-photos' AND o.path = r.path
"""


def unauthorized_deletes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deletions that no moderator request explains, with the lost report."""
    return mod.unauthorized_deletes(read_table(spark, tables_dir, "report_changes"),
                                    read_table(spark, tables_dir, "delete_requests"),
                                    read_table(spark, tables_dir, "reports"))


UNAUTHORIZED_DELETES_SQL = f"""
WITH events AS (SELECT -1 AS seq, 'INSERT' AS op, NULL AS commit_ts, * FROM reports
                UNION SELECT * FROM report_changes),
steps AS (SELECT seq, op, id, commit_ts AS deleted_at, lag(user_id) OVER w AS user_id,
                 lag(description) OVER w AS description, lag(photo_url) OVER w AS photo_url,
                 lag(license_plate) OVER w AS license_plate, lag(latitude) OVER w AS latitude,
                 lag(longitude) OVER w AS longitude, lag(created_at) OVER w AS created_at,
                 lag(status) OVER w AS status
          FROM events WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT * EXCLUDE (op) FROM steps WHERE op = 'DELETE' AND NOT EXISTS (
  SELECT 1 FROM delete_requests WHERE {AUTHORIZED} AND {report_key_sql()} = steps.id
                                  AND requested_at <= deleted_at)
"""
