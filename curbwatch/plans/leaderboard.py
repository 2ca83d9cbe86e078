"""Queries of the leaderboard screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators import ranking
from curbwatch.plans.sql_parts import BOARD_SQL
from curbwatch.sources.tables import read_table


def _board(spark: SparkSession, tables_dir: str) -> DataFrame:
    reports = read_table(spark, tables_dir, "reports").select("user_id")
    return ranking.leaderboard(reports, read_table(spark, tables_dir, "profiles"))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per reporter who has a profile."""
    return _board(spark, tables_dir)


LEADERBOARD_SQL = BOARD_SQL

_POSITIONED = f"""
SELECT *, row_number() OVER (ORDER BY total_reports DESC, user_id ASC)::BIGINT AS position,
       rank() OVER (ORDER BY total_reports DESC)::BIGINT AS rank
FROM ({BOARD_SQL})
"""


def leaderboard_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    board = _board(spark, tables_dir).select("user_id", "total_reports")
    return ranking.with_positions(board)


LEADERBOARD_POSITIONS_SQL = f"SELECT user_id, total_reports, position FROM ({_POSITIONED})"


def leaderboard_podium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.podium(_board(spark, tables_dir))


LEADERBOARD_PODIUM_SQL = f"""
SELECT user_id, username, profile_photo_url, total_reports, position
FROM ({_POSITIONED}) WHERE position <= 3
"""


def leaderboard_below_podium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.below_podium(_board(spark, tables_dir))


LEADERBOARD_BELOW_PODIUM_SQL = f"""
SELECT user_id, username, profile_photo_url, total_reports, position
FROM ({_POSITIONED}) WHERE position > 3
"""


def user_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's rank and total, for accounts on the board."""
    accounts = read_table(spark, tables_dir, "accounts")
    return ranking.user_ranking(_board(spark, tables_dir), accounts)


USER_RANKING_SQL = f"""
SELECT user_id, rank, total_reports FROM ({_POSITIONED})
WHERE user_id IN (SELECT user_id FROM accounts)
"""


def rank_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = ranking.with_positions(ranking.with_ranks(_board(spark, tables_dir)))
    return ranking.with_rank_labels(ranked).select(
        "user_id", "position", "medal", "points_label", "reports_label", "rank_label")


_LABELS = """
CASE position WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END AS medal,
total_reports::VARCHAR || ' bodů' AS points_label
"""

RANK_LABELS_SQL = f"""
SELECT user_id, position, {_LABELS},
       total_reports::VARCHAR || ' reportů' AS reports_label, rank::VARCHAR || '.' AS rank_label
FROM ({_POSITIONED})
"""


def user_rank_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.user_rank_cards(_board(spark, tables_dir))


USER_RANK_CARDS_SQL = f"""
SELECT user_id, rank, total_reports, coalesce(NULLIF(username, ''), 'Uživatel') AS display_name,
       NULLIF(profile_photo_url, '') AS profile_photo_url
FROM ({_POSITIONED})
"""

PUBLISHED_LEADERBOARD_SQL = f"""
SELECT user_id, username, profile_photo_url, total_reports, position, rank, {_LABELS}
FROM ({_POSITIONED})
"""
