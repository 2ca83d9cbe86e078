"""Leaderboard: reports per reporter, list positions, ranks, podium and labels.

One report is one point.  A reporter is on the board when they own at least one
report and have a profile.  Positions follow the list order (ties broken by
``user_id``), ranks share a value among ties and skip after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.functions import labels
from curbwatch.operators.ordering import number_rows



def board_order() -> tuple:
    """Total descending, then user_id in binary string order."""
    return (F.col("total_reports").desc(), F.col("user_id").asc())

PODIUM_SIZE = 3


def leaderboard(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id, username, profile_photo_url, total_reports`` per ranked reporter.

    Counting happens before the join (partial counts per task, then one shuffle
    of one row per user and task), so a reporter who owns a large share of all
    reports costs no more than any other.
    """
    totals = reports.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_reports"))
    return (totals.join(profiles.select("user_id", "username", "profile_photo_url"),
                        "user_id", "inner")
                  .select("user_id", "username", "profile_photo_url", "total_reports"))


def with_ranks(board: DataFrame) -> DataFrame:
    """Add ``rank`` = 1 + number of board users with a larger total.

    Ranks come from a histogram of the distinct totals: k distinct totals need
    at least 1 + 2 + ... + k reports, so the histogram has at most
    sqrt(2 * reports) rows (about 450,000 for 10^11 reports) and is broadcast
    back.  No window ever spans the users.
    """
    histogram = board.groupBy("total_reports").agg(F.count(F.lit(1)).alias("__users"))
    ranks = histogram.select(
        "total_reports",
        (F.sum("__users").over(Window.orderBy(F.col("total_reports").desc()))
         - F.col("__users") + 1).cast("bigint").alias("rank"))
    return board.join(F.broadcast(ranks), "total_reports").select(*board.columns, "rank")


def with_positions(board: DataFrame) -> DataFrame:
    """Add ``position``: 1-based list index by total descending, then user_id."""
    return number_rows(board, board_order(), "position")


def podium(board: DataFrame, k: int = PODIUM_SIZE) -> DataFrame:
    """The first ``k`` board rows with their positions (fewer when the board is shorter).

    Planned as a top-k (each task keeps its best k), never a full sort.
    """
    top = board.orderBy(*board_order()).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*board_order()))
                          .cast("bigint"))


def below_podium(board: DataFrame, k: int = PODIUM_SIZE) -> DataFrame:
    """Board rows after the first ``k``, keeping their list positions (from k + 1)."""
    return with_positions(board).filter(F.col("position") > k)


def user_ranking(board: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``user_id, rank, total_reports`` for each wanted user who is on the board.

    Ranks are computed over the whole board first; the wanted users are picked
    afterwards with a semi join.
    """
    ranked = with_ranks(board)
    wanted = user_ids.select("user_id")
    return (ranked.join(wanted, "user_id", "left_semi")
                  .select("user_id", "rank", "total_reports"))


def with_rank_labels(ranked: DataFrame) -> DataFrame:
    """Add medal and the point, report and rank labels to a board with position and rank."""
    return (ranked.withColumn("medal", labels.medal("position"))
                  .withColumn("points_label", labels.points_label("total_reports"))
                  .withColumn("reports_label", labels.reports_label("total_reports"))
                  .withColumn("rank_label", labels.rank_label("rank")))


def published_board(board: DataFrame) -> DataFrame:
    """The whole board with position, rank, medal and points label."""
    ranked = with_positions(with_ranks(board))
    return ranked.select(
        "user_id", "username", "profile_photo_url", "total_reports", "position", "rank",
        labels.medal("position").alias("medal"),
        labels.points_label("total_reports").alias("points_label"))


def user_rank_cards(board: DataFrame) -> DataFrame:
    """Each ranked user's own card: rank and total with display name and avatar."""
    ranked = with_ranks(board)
    return ranked.select(
        "user_id", "rank", "total_reports",
        labels.display_name("username", labels.DEFAULT_USER).alias("display_name"),
        F.nullif(F.col("profile_photo_url"), F.lit("")).alias("profile_photo_url"))
