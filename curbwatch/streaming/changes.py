"""Live views kept current from the report change stream.

The stored reports count as INSERT events ordered before every change event;
per report id the counted event with the largest ``seq`` wins.  The streaming
aggregation ``max_by(event, seq)`` per id keeps exactly that in the state
store, in update mode, so each micro-batch hands ``foreachBatch`` the ids whose
winning event may have changed.  The handler publishes those rows as the
batch's delta of a ``KeyedState`` (the stored reports plus merged deltas), so
a batch costs in proportion to its changes; views are merged on read.

State kept: one winning event per id ever seen (a DELETE is a tombstone that
outlives any late INSERT with a smaller ``seq``), the view's deltas,
and for the leaderboard one count per reporter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from curbwatch.functions import labels
from curbwatch.operators import changes as ch
from curbwatch.operators import feed, geo, ranking
from curbwatch.sources import versioned
from curbwatch.sources.schemas import REPORT_CHANGES, REPORT_COLUMNS, REPORTS
from curbwatch.sources.tables import read_path, stream_location, table_path
from curbwatch.streaming.runner import StreamLocations, finish, start_foreach_batch
from curbwatch.sources.keyed import KeyedState

COUNT_SCHEMA = StructType([StructField("reports", LongType(), False)])


def winning_changes(changes: DataFrame, ops: Iterable[str] | str) -> DataFrame:
    """Streaming aggregate: the winning counted change event per report id, with its key."""
    events = ch.read_changes(changes, ops)
    payload = F.struct("op", *REPORT_COLUMNS[1:])
    return (events.groupBy("id").agg(F.max_by(payload, F.col("seq")).alias("w"),
                                      F.max("seq").alias("seq"))
            .select("id", ch.event_key(False).alias("key"), "w.op",
                    *[F.col(f"w.{c}").alias(c) for c in REPORT_COLUMNS[1:]]))


def snapshot_events(spark: SparkSession, reports_path: str) -> DataFrame:
    """The stored reports as INSERT events ordered before every change."""
    reports = read_path(spark, reports_path, "reports")
    return reports.select("id", ch.event_key(True).alias("key"), F.lit("INSERT").alias("op"),
                          *REPORT_COLUMNS[1:])


def reports_state(locations: StreamLocations, name: str) -> KeyedState:
    return KeyedState(locations.table(name))


def current_reports(spark: SparkSession, state: KeyedState, reports_path: str) -> DataFrame:
    """Reports as of the latest batch: the winning event per id unless a DELETE."""
    rows = state.rows(spark, lambda: snapshot_events(spark, reports_path))
    return rows.filter(F.col("op") != "DELETE").select(*REPORT_COLUMNS)


# --- live feed -------------------------------------------------------------

def run_live_feed(spark: SparkSession, changes_location: str, reports_path: str,
                  locations: StreamLocations, ops: Iterable[str] | str = ch.FEED_OPS,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the feed's reports current: inserts added, deletes removed, updates ignored."""
    changes = stream_location(spark, changes_location, "report_changes", max_files_per_trigger)
    state = reports_state(locations, "feed_state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state.publish(session, batch, batch_id)

    return start_foreach_batch(winning_changes(changes, ops), handle, locations, "feed",
                               output_mode="update", available_now=available_now)


def live_feed_view(spark: SparkSession, locations: StreamLocations, reports_path: str,
                   profiles_path: str) -> DataFrame:
    """The current feed with authors from the current profiles."""
    reports = current_reports(spark, reports_state(locations, "feed_state"), reports_path)
    return feed.report_feed(reports, read_path(spark, profiles_path, "profiles"))


def live_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the whole change stream into a fresh feed and return it."""
    loc = StreamLocations.fresh(spark, "live-feed")
    reports_path = table_path(tables_dir, "reports")
    finish(run_live_feed(spark, table_path(tables_dir, "report_changes"), reports_path, loc))
    return live_feed_view(spark, loc, reports_path, table_path(tables_dir, "profiles"))


# --- live leaderboard ------------------------------------------------------

COUNTS_SCHEMA = StructType([StructField("user_id", REPORTS["user_id"].dataType, True),
                            StructField("total_reports", LongType(), True)])


def leaderboard_of(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    return board_from_counts(reports.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_reports")), profiles)


def board_from_counts(counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Board rows with positions and ranks from per-reporter counts."""
    board = (counts.filter(F.col("total_reports") > 0)
             .join(profiles.select("user_id", "username", "profile_photo_url"), "user_id")
             .select("user_id", "username", "profile_photo_url", "total_reports"))
    ranked = ranking.with_positions(ranking.with_ranks(board))
    return ranked.select("user_id", "username", "profile_photo_url", "total_reports",
                         "position", "rank")


def count_changes(previous: DataFrame, winners: DataFrame) -> DataFrame:
    """Per reporter, how a batch's winning events change their report count.

    A report counts for the author of its winning event unless that event is
    a DELETE; the batch moves each changed report from its previous state to
    its new one.
    """
    before = (previous.filter(F.col("op") != "DELETE")
              .select("user_id", F.lit(-1).cast("bigint").alias("d")))
    after = (winners.filter(F.col("op") != "DELETE")
             .select("user_id", F.lit(1).cast("bigint").alias("d")))
    return before.unionByName(after).groupBy("user_id").agg(F.sum("d").alias("d"))


def run_live_leaderboard(spark: SparkSession, changes_location: str, reports_path: str,
                         profiles_path: str, locations: StreamLocations,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Apply every change to per-reporter counts, then re-rank the board.

    Each batch reads the previous winners of only the ids it changes, turns
    them into count changes per reporter, and adds those to the previous
    counts: work in proportion to the batch and the number of reporters.
    """
    changes = stream_location(spark, changes_location, "report_changes", max_files_per_trigger)
    state = reports_state(locations, "reports_state")
    counts_root = locations.table("counts")
    board_root = locations.table("board")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def initial() -> DataFrame:
            return snapshot_events(session, reports_path)

        winners = state.publish(session, batch, batch_id)
        if versioned.version_path(session, counts_root, batch_id) is None:
            previous = state.rows(session, initial, upto=batch_id - 1, only=winners.select("id"))
            counts = versioned.read_latest(session, counts_root, COUNTS_SCHEMA, below=batch_id)
            if counts is None:
                counts = (read_path(session, reports_path, "reports").groupBy("user_id")
                          .agg(F.count(F.lit(1)).alias("total_reports")))
            delta = count_changes(previous, winners)
            updated = (counts.join(delta, "user_id", "full")
                       .select("user_id", (F.coalesce("total_reports", F.lit(0))
                                           + F.coalesce("d", F.lit(0))).alias("total_reports"))
                       .filter(F.col("total_reports") > 0))
            versioned.write_version(updated, counts_root, batch_id)
        if versioned.version_path(session, board_root, batch_id) is None:
            counts = session.read.parquet(versioned.version_path(session, counts_root, batch_id))
            board = board_from_counts(counts, read_path(session, profiles_path, "profiles"))
            versioned.write_version(board, board_root, batch_id)

    return start_foreach_batch(winning_changes(changes, ch.ALL_OPS), handle, locations,
                               "leaderboard", output_mode="update", available_now=available_now)


def live_leaderboard_view(spark: SparkSession, locations: StreamLocations, reports_path: str,
                          profiles_path: str) -> DataFrame:
    board = versioned.latest_path(spark, locations.table("board"))
    if board is not None:
        return spark.read.parquet(board)
    return leaderboard_of(read_path(spark, reports_path, "reports"),
                          read_path(spark, profiles_path, "profiles"))


def live_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = StreamLocations.fresh(spark, "live-leaderboard")
    reports_path = table_path(tables_dir, "reports")
    profiles_path = table_path(tables_dir, "profiles")
    finish(run_live_leaderboard(spark, table_path(tables_dir, "report_changes"), reports_path,
                                profiles_path, loc))
    return live_leaderboard_view(spark, loc, reports_path, profiles_path)


# --- live map --------------------------------------------------------------

MARKER_COLUMNS = [c for c in REPORT_COLUMNS if c != "description"]


def snapshot_markers(spark: SparkSession, reports_path: str) -> DataFrame:
    """Loaded markers show their coordinates, not an address."""
    reports = read_path(spark, reports_path, "reports")
    return reports.select("id", ch.event_key(True).alias("key"), *MARKER_COLUMNS[1:],
                          labels.coordinate_label("latitude", "longitude").alias("display_address"))


def run_live_map(spark: SparkSession, changes_location: str, reports_path: str, places_path: str,
                 locations: StreamLocations, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Add each inserted report as a marker with the nearest place's address."""
    changes = stream_location(spark, changes_location, "report_changes", max_files_per_trigger)
    state = KeyedState(locations.table("markers"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        places = read_path(session, places_path, "places")
        located = geo.reverse_geocode(batch.select("id", "latitude", "longitude"), places)
        markers = (batch.join(located.select("id", "display_address"), "id")
                   .select("id", "key", *MARKER_COLUMNS[1:], "display_address"))
        state.publish(session, markers, batch_id)

    return start_foreach_batch(winning_changes(changes, ch.MAP_OPS), handle, locations, "map",
                               output_mode="update", available_now=available_now)


def live_map_view(spark: SparkSession, locations: StreamLocations, reports_path: str,
                  profiles_path: str) -> DataFrame:
    state = KeyedState(locations.table("markers"))
    markers = state.rows(spark, lambda: snapshot_markers(spark, reports_path))
    authors = feed.authors(read_path(spark, profiles_path, "profiles"))
    return markers.join(authors, "user_id", "left").select(
        *MARKER_COLUMNS, "username", "profile_photo_url", "display_address")


def live_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = StreamLocations.fresh(spark, "live-map")
    reports_path = table_path(tables_dir, "reports")
    finish(run_live_map(spark, table_path(tables_dir, "report_changes"), reports_path,
                        table_path(tables_dir, "places"), loc))
    return live_map_view(spark, loc, reports_path, table_path(tables_dir, "profiles"))


# --- live report count -------------------------------------------------------

def run_live_report_count(spark: SparkSession, changes_location: str, reports_path: str,
                          locations: StreamLocations, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Count distinct report ids among the stored reports and INSERT events.

    Streaming de-duplication emits each inserted id once ever; each batch adds
    the ids the stored reports did not already hold to the previous count.
    """
    changes = stream_location(spark, changes_location, "report_changes", max_files_per_trigger)
    first_seen = changes.filter(F.col("op") == "INSERT").select("id").dropDuplicates(["id"])
    root = locations.table("count")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if versioned.version_path(session, root, batch_id) is not None:
            return
        previous = versioned.read_latest(session, root, COUNT_SCHEMA, below=batch_id)
        stored = read_path(session, reports_path, "reports").select("id")
        if previous is None:
            previous = stored.agg(F.count_distinct("id").alias("reports"))
        added = batch.join(stored, "id", "left_anti").count()
        nxt = previous.select((F.col("reports") + F.lit(added)).cast("bigint").alias("reports"))
        versioned.write_version(nxt, root, batch_id)

    return start_foreach_batch(first_seen, handle, locations, "count", available_now=available_now)


def live_report_count_view(spark: SparkSession, locations: StreamLocations,
                           reports_path: str) -> DataFrame:
    state = versioned.read_latest(spark, locations.table("count"), COUNT_SCHEMA)
    if state is not None:
        return state
    return read_path(spark, reports_path, "reports").agg(F.count_distinct("id").alias("reports"))


def live_report_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = StreamLocations.fresh(spark, "live-count")
    reports_path = table_path(tables_dir, "reports")
    finish(run_live_report_count(spark, table_path(tables_dir, "report_changes"), reports_path, loc))
    return live_report_count_view(spark, loc, reports_path)


# --- subscriptions and enrichment --------------------------------------------

def run_read_report_changes(spark: SparkSession, changes_location: str, locations: StreamLocations,
                            ops: Iterable[str] | str = ch.FEED_OPS,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Subscribe to change events of the chosen kinds into an exactly-once Parquet sink."""
    changes = stream_location(spark, changes_location, "report_changes", max_files_per_trigger)
    writer = (ch.read_changes(changes, ops).writeStream.format("parquet")
              .option("path", locations.table("events"))
              .option("checkpointLocation", f"{locations.checkpoint}/events"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_report_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = StreamLocations.fresh(spark, "changes")
    finish(run_read_report_changes(spark, table_path(tables_dir, "report_changes"), loc))
    return spark.read.schema(REPORT_CHANGES).parquet(loc.table("events")).select(*ch.CHANGE_COLUMNS)


def run_enrich_inserts(spark: SparkSession, changes_location: str, profiles_path: str,
                       locations: StreamLocations, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Attach authors to inserted reports, re-reading profiles for every batch."""
    changes = stream_location(spark, changes_location, "report_changes", max_files_per_trigger)
    root = locations.table("enriched")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if versioned.version_path(session, root, batch_id) is not None:
            return
        enriched = ch.enrich_inserts(batch, read_path(session, profiles_path, "profiles"))
        versioned.write_version(enriched, root, batch_id)

    inserts = changes.filter(F.col("op") == "INSERT")
    return start_foreach_batch(inserts, handle, locations, "enrich", available_now=available_now)


def enrich_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = StreamLocations.fresh(spark, "enrich")
    finish(run_enrich_inserts(spark, table_path(tables_dir, "report_changes"),
                              table_path(tables_dir, "profiles"), loc))
    paths = versioned.published_paths(spark, loc.table("enriched"))
    if not paths:
        return ch.enrich_inserts(spark.createDataFrame([], REPORT_CHANGES),
                                 read_path(spark, table_path(tables_dir, "profiles"), "profiles"))
    return spark.read.parquet(*paths)
