"""Batch queries over the change stream: subscriptions, merges and the state
the live views converge to once the whole stream has been consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators import changes as ch
from curbwatch.plans.sql_parts import address_sql, coordinate_label_sql
from curbwatch.sources.tables import read_table
from curbwatch.plans.ingest import INGEST_SUBMISSIONS_SQL
from curbwatch.plans.moderation import MODERATE_DELETES_SQL
from curbwatch.plans.profiles import APPLY_PROFILE_EDITS_SQL
from curbwatch.streaming import changes as live
from curbwatch.streaming import ingest as stream_ingest
from curbwatch.streaming import moderation as stream_moderation
from curbwatch.streaming import profiles as stream_profiles


def live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed after the whole change stream, computed by the streaming job."""
    return live.live_feed(spark, tables_dir)


def live_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map markers after the whole change stream, computed by the streaming job."""
    return live.live_map(spark, tables_dir)


def live_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard after the whole change stream, computed by the streaming job."""
    return live.live_leaderboard(spark, tables_dir)


def live_report_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map's report count after the whole change stream."""
    return live.live_report_count(spark, tables_dir)


def enrich_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted reports with authors, computed by the streaming job."""
    return live.enrich_inserts(spark, tables_dir)


def subscribe_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT and DELETE events delivered through the streaming subscription."""
    return live.read_report_changes(spark, tables_dir)

_COUNTED = """
WITH ev AS (
  SELECT id, 'INSERT' AS op, 0 AS stage, NULL::BIGINT AS seq, user_id, description, photo_url,
         license_plate, latitude, longitude, created_at, status FROM reports
  UNION ALL
  SELECT id, op, 1, seq, user_id, description, photo_url, license_plate, latitude, longitude,
         created_at, status FROM report_changes WHERE op IN ({ops}))
SELECT DISTINCT ON (id) * FROM ev ORDER BY id, stage DESC, seq DESC
"""


def latest_state_sql(ops: str) -> str:
    """Reports left after the counted events: the latest event per id unless a DELETE."""
    return f"""
SELECT id, user_id, description, photo_url, license_plate, latitude, longitude, created_at, status
FROM ({_COUNTED.format(ops=ops)}) WHERE op <> 'DELETE'
"""


def read_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INSERT and DELETE events, repeated deliveries kept."""
    return ch.read_changes(read_table(spark, tables_dir, "report_changes"), ch.FEED_OPS)


READ_REPORT_CHANGES_SQL = """
SELECT seq, op, commit_ts, id, user_id, description, photo_url, license_plate, latitude,
       longitude, created_at, status
FROM report_changes WHERE op IN ('INSERT', 'DELETE')
"""


def merge_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next reports table after every change event."""
    return ch.merge_report_changes(read_table(spark, tables_dir, "reports"),
                                   read_table(spark, tables_dir, "report_changes"))


MERGE_REPORT_CHANGES_SQL = latest_state_sql("'INSERT', 'UPDATE', 'DELETE'")


ENRICH_INSERTS_SQL = """
SELECT c.seq, c.id, c.user_id, c.description, c.photo_url, c.license_plate, c.latitude,
       c.longitude, c.created_at, c.status, p.username, p.profile_photo_url
FROM report_changes c LEFT JOIN profiles p ON p.user_id = c.user_id
WHERE c.op = 'INSERT'
"""

LIVE_FEED_SQL = f"""
SELECT s.*, p.username, p.profile_photo_url
FROM ({latest_state_sql("'INSERT', 'DELETE'")}) s LEFT JOIN profiles p ON p.user_id = s.user_id
"""

LIVE_REPORT_COUNT_SQL = """
SELECT count(DISTINCT id)::BIGINT AS reports FROM (
  SELECT id FROM reports UNION ALL SELECT id FROM report_changes WHERE op = 'INSERT')
"""

LIVE_LEADERBOARD_SQL = f"""
WITH cur AS ({latest_state_sql("'INSERT', 'UPDATE', 'DELETE'")}),
board AS (SELECT c.user_id, p.username, p.profile_photo_url, count(*)::BIGINT AS total_reports
          FROM cur c JOIN profiles p ON p.user_id = c.user_id
          GROUP BY c.user_id, p.username, p.profile_photo_url)
SELECT *, row_number() OVER (ORDER BY total_reports DESC, user_id)::BIGINT AS position,
       rank() OVER (ORDER BY total_reports DESC)::BIGINT AS rank
FROM board
"""

_MAP_DIST = ("2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(p.latitude - e.latitude) / 2), 2) "
             "+ cos(radians(e.latitude)) * cos(radians(p.latitude)) "
             "* pow(sin(radians(p.longitude - e.longitude) / 2), 2))))")

LIVE_MAP_SQL = f"""
WITH ev AS ({_COUNTED.format(ops="'INSERT'")}),
near AS (SELECT DISTINCT ON (e.id) e.id, p.place_id
         FROM ev e, places p WHERE e.stage = 1 AND {_MAP_DIST} <= 600
         ORDER BY e.id, {_MAP_DIST}, p.place_id)
SELECT e.id, e.user_id, e.photo_url, e.license_plate, e.latitude, e.longitude, e.created_at,
       e.status, pr.username, pr.profile_photo_url,
       coalesce(CASE WHEN e.stage = 1 THEN {address_sql('pl.')} END,
                {coordinate_label_sql('e.latitude', 'e.longitude')}) AS display_address
FROM ev e LEFT JOIN near n ON n.id = e.id
LEFT JOIN places pl ON pl.place_id = n.place_id
LEFT JOIN profiles pr ON pr.user_id = e.user_id
"""


def ingest_submissions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingestion outcomes after the whole submissions table arrived as a stream."""
    return stream_ingest.ingest_submissions_stream(spark, tables_dir)


INGEST_SUBMISSIONS_STREAM_SQL = INGEST_SUBMISSIONS_SQL


def moderate_deletes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete outcomes after the whole request table arrived as a stream."""
    return stream_moderation.moderate_deletes_stream(spark, tables_dir)


MODERATE_DELETES_STREAM_SQL = MODERATE_DELETES_SQL


def apply_profile_edits_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles after the whole edit table arrived as a stream."""
    return stream_profiles.apply_profile_edits_stream(spark, tables_dir)


APPLY_PROFILE_EDITS_STREAM_SQL = APPLY_PROFILE_EDITS_SQL
