"""Every version a report ever had, with the time it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.operators.changes import event_key
from curbwatch.sources.schemas import REPORT_COLUMNS

HISTORY_COLUMNS = ["id", "version", *REPORT_COLUMNS[1:], "valid_from", "valid_to"]


def report_history(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version of each report: its columns, ``valid_from`` and ``valid_to``.

    A stored report counts as inserted before all changes, at its creation.  An
    INSERT or UPDATE starts a version unless it changes nothing; a DELETE ends the
    open one.  ``valid_to`` is NULL while a version is open, so the open versions
    are the reports that remain after all changes.  Repeated deliveries of an event
    and arrival order make no difference.

    The events are shuffled and sorted once, by report; a second pass over the same
    order only sees the events that started or ended a version.
    """
    content = F.struct(*REPORT_COLUMNS[1:]).alias("content")
    stored = reports.select("id", event_key(True).alias("key"), F.lit("INSERT").alias("op"),
                            F.col("created_at").alias("at"), content)
    events = stored.unionByName(changes.select("id", event_key(False).alias("key"), "op",
                                               F.col("commit_ts").alias("at"), content))
    in_order = Window.partitionBy("id").orderBy("key")
    # An event that changed nothing equals the open version, so the last event tells what is open.
    before = F.lag(F.struct((F.col("op") != "DELETE").alias("open"), "content")).over(in_order)
    was_open = F.coalesce(F.col("before.open"), F.lit(False))
    deletes = F.col("op") == "DELETE"
    turns = events.withColumn("before", before).filter(
        F.when(deletes, was_open).otherwise(
            ~was_open | ~F.col("content").eqNullSafe(F.col("before.content"))))
    versions = turns.withColumn("valid_to", F.lead("at").over(in_order)).withColumn(
        "version", F.sum(F.when(deletes, 0).otherwise(1)).over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return versions.filter(~deletes).select(
        "id", F.col("version").cast("bigint").alias("version"), "content.*",
        F.col("at").alias("valid_from"), "valid_to").select(*HISTORY_COLUMNS)
