"""Queries about reporting activity over local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators import activity, travel
from curbwatch.plans.sql_parts import JS_WS_CLASS
from curbwatch.sources.tables import read_table


def reporter_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active days and longest run of consecutive active days per reporter."""
    return activity.reporter_streaks(read_table(spark, tables_dir, "reports"))


REPORTER_STREAKS_SQL = """
WITH days AS (SELECT DISTINCT user_id, timezone('Europe/Prague', created_at)::DATE AS day
              FROM reports WHERE created_at IS NOT NULL),
isl AS (SELECT user_id, day,
               day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island
        FROM days),
runs AS (SELECT user_id, island, count(*) AS run, max(day) AS run_end FROM isl GROUP BY 1, 2)
SELECT user_id, sum(run)::BIGINT AS active_days, max(run)::BIGINT AS longest_streak_days,
       max(run_end) AS last_active_day
FROM runs GROUP BY 1
"""


def weekly_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per local weekday and hour."""
    return activity.weekly_hour_profile(read_table(spark, tables_dir, "reports"))


WEEKLY_HOUR_PROFILE_SQL = """
SELECT isodow(timezone('Europe/Prague', created_at))::INTEGER AS weekday,
       hour(timezone('Europe/Prague', created_at))::INTEGER AS hour,
       count(*)::BIGINT AS reports, count(DISTINCT user_id)::BIGINT AS reporters
FROM reports WHERE created_at IS NOT NULL GROUP BY 1, 2
"""


def repeat_offender_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plates reported on at least two distinct local days."""
    return activity.repeat_offender_plates(read_table(spark, tables_dir, "reports"))


REPEAT_OFFENDER_PLATES_SQL = """
SELECT license_plate, count(DISTINCT timezone('Europe/Prague', created_at)::DATE)::BIGINT AS days,
       count(*)::BIGINT AS reports, count(DISTINCT user_id)::BIGINT AS reporters,
       count(DISTINCT (floor(latitude * 100)::BIGINT, floor(longitude * 100)::BIGINT))::BIGINT AS cells,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM reports WHERE NULLIF(license_plate, '') IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT timezone('Europe/Prague', created_at)::DATE) >= 2
"""


def report_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from report creation to the update that resolved or rejected it."""
    return activity.report_resolution_times(read_table(spark, tables_dir, "reports"),
                                            read_table(spark, tables_dir, "report_changes"))


REPORT_RESOLUTION_TIMES_SQL = """
WITH closes AS (
  SELECT DISTINCT ON (id) id, lower(trim(status)) AS closed_as, commit_ts
  FROM report_changes WHERE op = 'UPDATE' AND lower(trim(status)) IN ('resolved', 'rejected')
  ORDER BY id, seq),
ins AS (SELECT DISTINCT ON (id) id, created_at AS inserted_at
        FROM report_changes WHERE op = 'INSERT' ORDER BY id, seq)
SELECT c.id, c.closed_as, coalesce(r.created_at, i.inserted_at) AS opened_at,
       c.commit_ts AS closed_at,
       (epoch_us(c.commit_ts) - epoch_us(coalesce(r.created_at, i.inserted_at))) / 3.6e9
         AS hours_to_close
FROM closes c LEFT JOIN reports r ON r.id = c.id LEFT JOIN ins i ON i.id = c.id
"""


def status_normalization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per stored status, before and after trimming and lower-casing."""
    return activity.status_normalization(read_table(spark, tables_dir, "reports"))


STATUS_NORMALIZATION_REPORT_SQL = f"""
WITH forms AS (SELECT status AS stored_status, lower(regexp_replace(status,
                          '^[{JS_WS_CLASS}]+|[{JS_WS_CLASS}]+$', '', 'g')) AS normalized_status,
                      count(*) AS reports FROM reports GROUP BY 1, 2)
SELECT *, sum(reports) OVER (PARTITION BY normalized_status)::BIGINT AS normalized_reports FROM forms
"""


def impossible_travel_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports too far from the same reporter's previous one for the time between."""
    return travel.impossible_travel_reports(read_table(spark, tables_dir, "reports"))


IMPOSSIBLE_TRAVEL_REPORTS_SQL = """
WITH usable AS (SELECT id, user_id, created_at, radians(latitude) AS y, radians(longitude) AS x FROM reports
                WHERE created_at IS NOT NULL AND latitude BETWEEN 48.5 AND 51.1
                  AND longitude BETWEEN 12.0 AND 18.9),
pairs AS (SELECT *, lag(id) OVER w AS previous_id, lag(y) OVER w AS y0, lag(x) OVER w AS x0,
                 (epoch_us(created_at) - epoch_us(lag(created_at) OVER w)) / 3.6e9 AS hours
          FROM usable WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)),
ways AS (SELECT *, 12742 * asin(sqrt(least(1, pow(sin((y - y0) / 2), 2)
                     + cos(y0) * cos(y) * pow(sin((x - x0) / 2), 2)))) AS distance_km FROM pairs)
SELECT id, user_id, previous_id, distance_km, hours FROM ways
WHERE distance_km > 1 AND distance_km > 200 * hours
"""


def reporter_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first report, how many reporters report again in each later month."""
    return activity.reporter_retention(read_table(spark, tables_dir, "reports"))


REPORTER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT user_id, date_trunc('month', timezone('Europe/Prague', created_at))::DATE AS month
                FROM reports WHERE created_at IS NOT NULL),
firsts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_later, cohort_size,
       count(*) AS reporters
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY ALL
"""
