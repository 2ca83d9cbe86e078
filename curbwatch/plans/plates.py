"""Queries about licence plates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators import plates
from curbwatch.sources.tables import read_table


def plate_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_report_counts(read_table(spark, tables_dir, "reports"))


PLATE_REPORT_COUNTS_SQL = """
SELECT license_plate, count(*)::BIGINT AS reports, count(DISTINCT user_id)::BIGINT AS reporters,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM reports WHERE NULLIF(license_plate, '') IS NOT NULL GROUP BY 1
"""


def approx_distinct_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.approx_distinct_plates(read_table(spark, tables_dir, "reports"))


def approx_top_plates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.top_plates(read_table(spark, tables_dir, "reports"))


APPROX_TOP_PLATES_SQL = """
SELECT license_plate, count(*)::DOUBLE AS reports FROM reports
WHERE license_plate IS NOT NULL GROUP BY 1 ORDER BY reports DESC, license_plate LIMIT 10
"""


def duplicate_report_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that likely show the same parked car, grouped transitively."""
    return plates.duplicate_report_groups(read_table(spark, tables_dir, "reports"))


DUPLICATE_REPORT_GROUPS_SQL = """
WITH RECURSIVE b AS (
  SELECT id, license_plate AS plate, latitude, longitude, epoch_us(created_at) AS t FROM reports
  WHERE NULLIF(license_plate, '') IS NOT NULL AND created_at IS NOT NULL),
e AS (
  SELECT x.id AS s, y.id AS d FROM b x JOIN b y ON x.plate = y.plate AND x.id <> y.id
  WHERE abs(x.t - y.t) <= 30 * 60 * 1000000
    AND 2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin(radians(y.latitude - x.latitude) / 2), 2)
        + cos(radians(x.latitude)) * cos(radians(y.latitude))
        * pow(sin(radians(y.longitude - x.longitude) / 2), 2)))) <= 100),
reach(id, l) AS (
  SELECT s, s FROM e
  UNION
  SELECT e.d, reach.l FROM reach JOIN e ON e.s = reach.id),
groups AS (SELECT id, min(l) AS group_id FROM reach GROUP BY id)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size FROM groups
"""
