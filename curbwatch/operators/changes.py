"""Report change events: subscriptions, the latest event per report, merges
into the stored table and the live views' list semantics.

The stored reports count as INSERT events ordered before every change event.
Per report id the counted event with the largest ``seq`` wins, so repeated
deliveries, arrival order and late events never change the result, and a
DELETE keeps winning over any INSERT with a smaller ``seq`` that arrives later.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.feed import FEED_COLUMNS, report_feed
from curbwatch.sources.schemas import REPORT_COLUMNS

ALL_OPS = ("INSERT", "UPDATE", "DELETE")
FEED_OPS = ("INSERT", "DELETE")
MAP_OPS = ("INSERT",)
CHANGE_COLUMNS = ["seq", "op", "commit_ts"] + REPORT_COLUMNS


def resolve_ops(ops: Iterable[str] | str) -> tuple[str, ...]:
    """'*' means every kind of change."""
    if ops == "*" or (not isinstance(ops, str) and "*" in tuple(ops)):
        return ALL_OPS
    return (ops,) if isinstance(ops, str) else tuple(ops)


def read_changes(changes: DataFrame, ops: Iterable[str] | str = FEED_OPS) -> DataFrame:
    """Change events of the chosen kinds, all columns unchanged."""
    return changes.filter(F.col("op").isin(*resolve_ops(ops))).select(*CHANGE_COLUMNS)


def event_key(snapshot: bool) -> F.Column:
    """Order of counted events: stored rows first, then change events by seq."""
    if snapshot:
        return F.struct(F.lit(0).alias("stage"), F.lit(None).cast("bigint").alias("seq"))
    return F.struct(F.lit(1).alias("stage"), F.col("seq").alias("seq"))


def counted_events(reports: DataFrame | None, changes: DataFrame,
                   ops: Iterable[str] | str) -> DataFrame:
    """``id, op, key`` plus the report columns of every counted event."""
    events = read_changes(changes, ops).select(
        "id", "op", event_key(False).alias("key"), *REPORT_COLUMNS[1:])
    if reports is None:
        return events
    snapshot = reports.select("id", F.lit("INSERT").alias("op"), event_key(True).alias("key"),
                              *REPORT_COLUMNS[1:])
    return snapshot.unionByName(events)


def latest_events(events: DataFrame) -> DataFrame:
    """The winning event per id (partial aggregation keeps hot ids cheap)."""
    payload = F.struct("op", *REPORT_COLUMNS[1:])
    return (events.groupBy("id").agg(F.max_by(payload, F.col("key")).alias("w"),
                                      F.max("key").alias("key"))
            .select("id", "key", "w.op", *[F.col(f"w.{c}").alias(c) for c in REPORT_COLUMNS[1:]]))


def current_reports(reports: DataFrame | None, changes: DataFrame,
                    ops: Iterable[str] | str = ALL_OPS) -> DataFrame:
    """Reports after applying the counted events: the latest event per id unless a DELETE."""
    latest = latest_events(counted_events(reports, changes, ops))
    return latest.filter(F.col("op") != "DELETE").select(*REPORT_COLUMNS)


def merge_report_changes(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """The next reports table after every INSERT, UPDATE and DELETE event."""
    return current_reports(reports, changes, ALL_OPS)


def insert_rows(changes: DataFrame) -> DataFrame:
    """INSERT events as report rows with their seq, repeated deliveries kept."""
    return changes.filter(F.col("op") == "INSERT").select("seq", *REPORT_COLUMNS)


def first_inserts(changes: DataFrame) -> DataFrame:
    """One report row per inserted id, from its INSERT with the smallest seq."""
    inserts = insert_rows(changes)
    first = inserts.groupBy("id").agg(F.min_by(F.struct(*REPORT_COLUMNS[1:]), F.col("seq")).alias("w"))
    return first.select("id", *[F.col(f"w.{c}").alias(c) for c in REPORT_COLUMNS[1:]])


def enrich_inserts(changes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each INSERT event with its author's name and avatar (NULL without a profile)."""
    inserts = insert_rows(changes)
    return (inserts.join(profiles.select("user_id", "username", "profile_photo_url"),
                         "user_id", "left")
            .select("seq", *FEED_COLUMNS))


def add_inserts_to_feed(reports: DataFrame, changes: DataFrame, profiles: DataFrame) -> DataFrame:
    """The loaded feed with every INSERT event put on top, duplicates kept."""
    rows = reports.select(*REPORT_COLUMNS).unionByName(
        insert_rows(changes).select(*REPORT_COLUMNS))
    return report_feed(rows, profiles)


def remove_deleted_from_feed(reports: DataFrame, changes: DataFrame,
                             profiles: DataFrame) -> DataFrame:
    deleted = changes.filter(F.col("op") == "DELETE").select("id").distinct()
    return report_feed(reports.join(deleted, "id", "left_anti"), profiles)


def live_report_count(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct report ids among the stored reports and INSERT events."""
    ids = reports.select("id").unionByName(changes.filter(F.col("op") == "INSERT").select("id"))
    return ids.agg(F.count_distinct("id").alias("reports"))
