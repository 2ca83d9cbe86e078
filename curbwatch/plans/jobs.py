"""End-to-end jobs: read input tables, compute, and publish outputs.

Every job takes the locations of its inputs and an ``output_root``.  Tables a
job changes (reports, profiles, the photo store) live under ``output_root`` as
changing tables: the first run starts from the given input table, and each run
publishes only its puts and deletes as the next delta (older deltas are merged
with each other), so a run never rewrites the rows that no run changed.  Later
runs start from the current table, so a rerun on the same input changes
nothing.  Per-run results (outcomes, quarantine, published views) are
versioned tables.  Everything is published only when completely written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators import changes as ch
from curbwatch.operators import (audit, feed, history, ingest, map_tiles, moderation, personal_data, profiles,
                                 ranking)
from curbwatch.operators.geo import in_viewport
from curbwatch.functions import labels
from curbwatch.functions.geo import curve_place
from curbwatch.plans.leaderboard import PUBLISHED_LEADERBOARD_SQL
from curbwatch.plans.sql_parts import FEED_SQL, coordinate_label_sql, photo_path_sql, time_label_sql
from curbwatch.session import new_work_dir
from curbwatch.sources import versioned
from curbwatch.sources.keyed import ChangingTable
from curbwatch.sources.tables import read_path, table_path

# Key columns of the tables jobs change.
KEYS = {"reports": ["id"], "profiles": ["user_id"], "photo_objects": ["bucket", "path"]}


@dataclass(frozen=True)
class Output:
    """A job's output folder: versioned per-run results and changing tables, by name."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, input_path: str) -> ChangingTable:
        """The changing table ``name`` kept here, starting from ``input_path``."""
        return ChangingTable(self.path(name), name, KEYS[name], input_path)

    def publish(self, df: DataFrame, name: str, run: int | None = None) -> str:
        """Publish a version: the next one, or that of ``run`` unless it is there already."""
        return versioned.write_version(df, self.path(name), run)

    def unfinished_run(self, spark: SparkSession, first: str, last: str) -> int | None:
        """The latest run that published ``first`` but not ``last``, if it was interrupted."""
        run = versioned.published_version(spark, self.path(first))
        if run is None or versioned.version_path(spark, self.path(last), run) is not None:
            return None
        return run

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(versioned.latest_path(spark, self.path(name)))


def _fresh(spark: SparkSession, purpose: str) -> Output:
    return Output(new_work_dir(spark, purpose))


# --- published views -------------------------------------------------------

def run_publish_report_feed(spark: SparkSession, reports_path: str, profiles_path: str,
                            output_root: str) -> str:
    """Write the home feed as shown; a rerun publishes a new version that replaces it."""
    shown = feed.published_feed(read_path(spark, reports_path, "reports"),
                                read_path(spark, profiles_path, "profiles"))
    return Output(output_root).publish(shown, "feed")


def publish_report_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "feed")
    run_publish_report_feed(spark, table_path(tables_dir, "reports"),
                            table_path(tables_dir, "profiles"), out.root)
    return out.read(spark, "feed")


def map_view(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Markers with coordinate labels and whether they lie in the default region."""
    markers = feed.map_markers(reports, profiles)
    return markers.select(
        *markers.columns,
        labels.coordinate_label("latitude", "longitude").alias("display_address"),
        in_viewport(F.col("latitude"), F.col("longitude")).alias("in_default_viewport"))


def run_publish_map_markers(spark: SparkSession, reports_path: str, profiles_path: str,
                            output_root: str) -> str:
    view = map_view(read_path(spark, reports_path, "reports"),
                    read_path(spark, profiles_path, "profiles"))
    return Output(output_root).publish(view, "markers")


def publish_map_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "markers")
    run_publish_map_markers(spark, table_path(tables_dir, "reports"),
                            table_path(tables_dir, "profiles"), out.root)
    return out.read(spark, "markers")


def run_publish_leaderboard(spark: SparkSession, reports_path: str, profiles_path: str,
                            output_root: str) -> str:
    reports = read_path(spark, reports_path, "reports").select("user_id")
    board = ranking.leaderboard(reports, read_path(spark, profiles_path, "profiles"))
    return Output(output_root).publish(ranking.published_board(board), "leaderboard")


def publish_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "leaderboard")
    run_publish_leaderboard(spark, table_path(tables_dir, "reports"),
                            table_path(tables_dir, "profiles"), out.root)
    return out.read(spark, "leaderboard")


def run_publish_search_copy(spark: SparkSession, reports_path: str, output_root: str,
                            rows_per_file: int = 2_000_000) -> str:
    """Write a copy of the reports that map regions and single ids are looked up in.

    Reports lie along a Z-order curve, so each file covers a small region and the
    minima and maxima in its footer rule it out for others.  Ids get Bloom filters,
    which rule out files that do not hold a looked-up id.
    """
    place = curve_place("latitude", "longitude")
    reports = read_path(spark, reports_path, "reports")
    placed = reports.repartitionByRange(place, F.col("id")).sortWithinPartitions(place, "id")
    return versioned.write_version(placed, Output(output_root).path("search_copy"), options={
        "maxRecordsPerFile": str(rows_per_file),
        "parquet.bloom.filter.enabled#id": "true",
        "parquet.bloom.filter.expected.ndv#id": str(rows_per_file)})


def publish_search_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "search-copy")
    run_publish_search_copy(spark, table_path(tables_dir, "reports"), out.root)
    return out.read(spark, "search_copy")


PUBLISH_SEARCH_COPY_SQL = "SELECT * FROM reports"


def run_publish_map_clusters(spark: SparkSession, reports_path: str, output_root: str) -> str:
    """Write the map's marker clusters, one folder per zoom level, neighbouring tiles together.

    A rerun publishes a new version that replaces them.
    """
    tile = ["zoom", "tile_x", "tile_y"]
    clusters = map_tiles.map_clusters(read_path(spark, reports_path, "reports"))
    return versioned.write_version(clusters.repartitionByRange(*tile).sortWithinPartitions(*tile),
                                   Output(output_root).path("map_clusters"), partition_by=("zoom",))


def publish_map_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "map-clusters")
    run_publish_map_clusters(spark, table_path(tables_dir, "reports"), out.root)
    clusters = out.read(spark, "map_clusters")
    return clusters.select("zoom", *[c for c in clusters.columns if c != "zoom"])


# Means may differ from the job's in their last bits.
MAP_CLUSTERS_SQL = """
WITH placed AS (SELECT *, (longitude + 180) / 360 AS across,
                       (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 AS down
                FROM reports WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180)
SELECT zoom::INTEGER AS zoom, floor(pow(2, zoom) * across)::BIGINT AS tile_x,
       floor(pow(2, zoom) * down)::BIGINT AS tile_y, count(*) AS reports, avg(latitude) AS latitude,
       avg(longitude) AS longitude, first(id ORDER BY created_at DESC NULLS FIRST, id) AS top_id,
       first(photo_url ORDER BY created_at DESC NULLS FIRST, id) AS photo_url
FROM placed, range(17) AS zooms(zoom) GROUP BY 1, 2, 3
"""


def run_export_personal_data(spark: SparkSession, tables_dir: str, output_root: str) -> str:
    """Write every account's records, ordered by user so that one user's lie in few files.

    A filter on ``user_id`` skips the other files by their footers.  A rerun
    publishes the same export again.
    """
    tables = {name: read_path(spark, table_path(tables_dir, name), name) for name in personal_data.RECORDS}
    return Output(output_root).publish(personal_data.personal_data(tables), "personal_data")


def export_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "personal-data")
    run_export_personal_data(spark, tables_dir, out.root)
    return out.read(spark, "personal_data")


# Which records the export holds; each record's JSON is left out.
EXPORTED_RECORDS_SQL = """
WITH records AS (
  SELECT user_id, 'accounts' AS source, user_id AS record_id, NULL::TIMESTAMPTZ AS recorded_at FROM accounts
  UNION SELECT user_id, 'profiles', user_id, updated_at FROM profiles
  UNION SELECT user_id, 'profile_edits', seq::VARCHAR, edited_at FROM profile_edits
  UNION SELECT user_id, 'submissions', id, submitted_at FROM submissions
  UNION SELECT user_id, 'reports', id, created_at FROM reports
  UNION SELECT user_id, 'report_changes', seq::VARCHAR, commit_ts FROM report_changes
  UNION SELECT split_part(path, '/', 1), 'photo_objects', bucket || '/' || path, NULL FROM photo_objects
        WHERE contains(path, '/'))
SELECT * FROM records WHERE user_id IN (SELECT user_id FROM accounts)
"""


# --- ingestion -------------------------------------------------------------

def run_ingest_submissions(spark: SparkSession, submissions_path: str, reports_path: str,
                           photo_objects_path: str, output_root: str) -> str:
    """Store accepted photos without overwriting, append accepted reports (ids already
    present are skipped), quarantine rejects with their reason, record outcomes.

    Each submission is decided once.  A run first publishes its decisions and
    last its quarantine, both under the run's number.  A run that finds decisions
    without a quarantine finishes that interrupted run; one that finds nothing
    undecided changes nothing and returns the latest outcomes.
    """
    out = Output(output_root)
    submissions = read_path(spark, submissions_path, "submissions")
    photos = out.table("photo_objects", photo_objects_path)
    reports = out.table("reports", reports_path)
    run = out.unfinished_run(spark, "decisions", "quarantine")
    if run is None:
        known = versioned.published_paths(spark, out.path("decisions"))
        fresh = submissions
        if known:
            fresh = submissions.join(spark.read.parquet(*known).select("id"), "id", "left_anti")
            if fresh.select("id").isEmpty():
                return versioned.latest_path(spark, out.path("outcomes"))
        out.publish(ingest.classify_submissions(fresh, photos.current(spark)), "decisions")
        run = versioned.published_version(spark, out.path("decisions"))
    decided = spark.read.parquet(versioned.version_path(spark, out.path("decisions"), run))
    # Decided photos have new paths, so storing them again after a stop changes nothing.
    photos.apply(spark, puts=ingest.new_photo_objects(decided, submissions))
    outcomes_path = out.publish(ingest.ingest_outcomes(decided), "outcomes", run)
    written = spark.read.parquet(outcomes_path)
    reports.apply(spark, puts=ingest.new_reports(written).join(
        reports.current(spark).select("id"), "id", "left_anti"))
    out.publish(written.filter(~F.col("accepted")), "quarantine", run)
    return outcomes_path


def ingest_submissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingestion job on a table folder into a fresh output folder; return outcomes."""
    out = _fresh(spark, "ingest")
    run_ingest_submissions(spark, table_path(tables_dir, "submissions"),
                           table_path(tables_dir, "reports"),
                           table_path(tables_dir, "photo_objects"), out.root)
    return out.read(spark, "outcomes")


def run_store_report_photos(spark: SparkSession, submissions_path: str, photo_objects_path: str,
                            output_root: str) -> str:
    """Store candidate photos under new paths only; record each candidate's outcome.

    Photos that are stored already are neither read for their bytes nor written.
    """
    out = Output(output_root)
    photos = out.table("photo_objects", photo_objects_path)
    decided = ingest.candidate_photos(photos.current(spark),
                                      read_path(spark, submissions_path, "submissions"))
    outcomes_path = out.publish(decided, "photo_outcomes")
    written = spark.read.parquet(outcomes_path)
    photos.apply(spark, puts=written.filter(F.col("outcome") == "stored"))
    return outcomes_path


def store_report_photos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job into a fresh output folder; return the photos kept and every outcome."""
    out = _fresh(spark, "store-photos")
    objects = table_path(tables_dir, "photo_objects")
    kept = ingest.kept_photos(out.table("photo_objects", objects).current(spark))
    run_store_report_photos(spark, table_path(tables_dir, "submissions"), objects, out.root)
    return kept.unionByName(out.read(spark, "photo_outcomes"))


def run_append_reports(spark: SparkSession, changes_path: str, reports_path: str,
                       output_root: str) -> int:
    """Append inserted reports whose id is not stored yet (first INSERT per id)."""
    reports = Output(output_root).table("reports", reports_path)
    new_rows = ch.first_inserts(read_path(spark, changes_path, "report_changes"))
    fresh = new_rows.join(reports.current(spark).select("id"), "id", "left_anti")
    return reports.apply(spark, puts=fresh)


def append_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "append")
    run_append_reports(spark, table_path(tables_dir, "report_changes"),
                       table_path(tables_dir, "reports"), out.root)
    return out.table("reports", table_path(tables_dir, "reports")).current(spark)


def run_merge_report_changes(spark: SparkSession, changes_path: str, reports_path: str,
                             output_root: str) -> int:
    """Merge every change event into the reports: each id whose latest event is a
    change gets that event's row, or is deleted by it."""
    reports = Output(output_root).table("reports", reports_path)
    events = ch.counted_events(None, read_path(spark, changes_path, "report_changes"), ch.ALL_OPS)
    changed = ch.latest_events(events).filter(F.col("key.stage") == 1)
    return reports.apply(spark, puts=changed.filter(F.col("op") != "DELETE"),
                         deletes=changed.filter(F.col("op") == "DELETE").select("id"))


def merge_report_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "merge")
    run_merge_report_changes(spark, table_path(tables_dir, "report_changes"),
                             table_path(tables_dir, "reports"), out.root)
    return out.table("reports", table_path(tables_dir, "reports")).current(spark)


def run_write_tables(spark: SparkSession, reports_path: str, profiles_path: str,
                     photo_objects_path: str, output_root: str) -> dict[str, str]:
    """Write each table that jobs have changed under ``output_root`` as a whole new version.

    Run it now and then: readers open fewer versions afterwards, and the older ones
    can be removed.  A table without changes since its last version is left alone.
    """
    out = Output(output_root)
    inputs = {"reports": reports_path, "profiles": profiles_path, "photo_objects": photo_objects_path}
    written = {name: out.table(name, path).write_table(spark) for name, path in inputs.items()}
    return {name: path for name, path in written.items() if path is not None}


# --- moderation ------------------------------------------------------------

def run_moderate_deletes(spark: SparkSession, requests_path: str, reports_path: str,
                         photo_objects_path: str, output_root: str,
                         moderator_email: str = moderation.MODERATOR_EMAIL) -> str:
    """Authorize, de-duplicate and apply delete requests; remove the deleted reports'
    photos; verify that no deleted id remains; record one outcome per request.

    The decisions are published before anything is deleted and the outcomes last,
    both under the run's number.  A run that finds decisions without outcomes
    finishes that interrupted run, so its photos are removed too.
    """
    out = Output(output_root)
    requests = read_path(spark, requests_path, "delete_requests")
    reports = out.table("reports", reports_path)
    photos = out.table("photo_objects", photo_objects_path)
    current = reports.current(spark)
    run = out.unfinished_run(spark, "decisions", "outcomes")
    if run is None:
        out.publish(moderation.moderation_outcomes(requests, current, photos.current(spark),
                                                   moderator_email), "decisions")
        run = versioned.published_version(spark, out.path("decisions"))
    written = spark.read.parquet(versioned.version_path(spark, out.path("decisions"), run))
    gone = written.filter(F.col("outcome") == "deleted")
    out.publish(current.join(gone.select(F.col("report_key").alias("id")), "id", "left_semi"),
                "deleted_reports", run)
    reports.apply(spark, deletes=gone.select(F.col("report_key").alias("id")))
    photos.apply(spark, deletes=gone.filter(F.col("photo_removed")).select(
        F.lit(moderation.REPORT_PHOTOS_BUCKET).alias("bucket"), F.col("photo_path").alias("path")))
    survivors = moderation.verify_deletes(requests, reports.current(spark), moderator_email).count()
    if survivors:
        raise RuntimeError(f"{survivors} deleted reports are still present after the delete")
    return out.publish(written, "outcomes", run)


def moderate_deletes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "moderate")
    run_moderate_deletes(spark, table_path(tables_dir, "delete_requests"),
                         table_path(tables_dir, "reports"),
                         table_path(tables_dir, "photo_objects"), out.root)
    return out.read(spark, "outcomes")


def run_delete_reports(spark: SparkSession, requests_path: str, reports_path: str,
                       output_root: str, moderator_email: str = moderation.MODERATOR_EMAIL) -> str:
    """Apply delete requests to the reports only; deleted rows go to a side output."""
    out = Output(output_root)
    requests = read_path(spark, requests_path, "delete_requests")
    reports = out.table("reports", reports_path)
    current = reports.current(spark)
    outcomes = moderation.delete_outcomes(requests, current, moderator_email).select(
        "request_id", "report_key", "outcome", "user_id")
    outcomes_path = out.publish(outcomes, "outcomes")
    gone = (spark.read.parquet(outcomes_path).filter(F.col("outcome") == "deleted")
            .select(F.col("report_key").alias("id")))
    out.publish(current.join(gone, "id", "left_semi"), "deleted_reports")
    reports.apply(spark, deletes=gone)
    return outcomes_path


def delete_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "delete")
    run_delete_reports(spark, table_path(tables_dir, "delete_requests"),
                       table_path(tables_dir, "reports"), out.root)
    return out.read(spark, "outcomes")


def run_purge_report_photos(spark: SparkSession, requests_path: str, reports_path: str,
                            photo_objects_path: str, output_root: str,
                            moderator_email: str = moderation.MODERATOR_EMAIL) -> int:
    """Remove the photos of reports deleted by authorized requests from the store."""
    reports = read_path(spark, reports_path, "reports")
    outcomes = moderation.delete_outcomes(read_path(spark, requests_path, "delete_requests"),
                                          reports, moderator_email)
    deleted = moderation.deleted_reports(reports, outcomes)
    paths = (deleted.select(moderation.photo_path("photo_url").alias("path"))
             .filter(F.col("path").isNotNull()).distinct()
             .select(F.lit(moderation.REPORT_PHOTOS_BUCKET).alias("bucket"), "path"))
    return Output(output_root).table("photo_objects", photo_objects_path).apply(
        spark, deletes=paths)


def purge_report_photos_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "purge")
    run_purge_report_photos(spark, table_path(tables_dir, "delete_requests"),
                            table_path(tables_dir, "reports"),
                            table_path(tables_dir, "photo_objects"), out.root)
    return out.table("photo_objects", table_path(tables_dir, "photo_objects")).current(spark)


# --- profiles --------------------------------------------------------------

def run_apply_profile_edits(spark: SparkSession, edits_path: str, profiles_path: str,
                            photo_objects_path: str, output_root: str) -> str:
    """Validate edits, quarantine the invalid ones with their errors, store uploaded
    avatars (overwriting the same path) and upsert the latest valid edit per user."""
    out = Output(output_root)
    edits = read_path(spark, edits_path, "profile_edits")
    checked = profiles.checked_edits(edits)
    quarantine_path = out.publish(profiles.quarantined_edits(checked), "quarantine")
    out.table("photo_objects", photo_objects_path).apply(
        spark, puts=profiles.avatar_uploads(profiles.checked_rows(edits)))
    out.table("profiles", profiles_path).apply(spark, puts=profiles.winning_edits(checked))
    return quarantine_path


def apply_profile_edits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "profile-edits")
    run_apply_profile_edits(spark, table_path(tables_dir, "profile_edits"),
                            table_path(tables_dir, "profiles"),
                            table_path(tables_dir, "photo_objects"), out.root)
    return out.table("profiles", table_path(tables_dir, "profiles")).current(spark)


def run_store_avatars(spark: SparkSession, edits_path: str, photo_objects_path: str,
                      output_root: str) -> int:
    """Write uploaded avatars into the photo store, replacing the same path."""
    edits = read_path(spark, edits_path, "profile_edits")
    return Output(output_root).table("photo_objects", photo_objects_path).apply(
        spark, puts=profiles.avatar_uploads(profiles.checked_rows(edits)))


def store_avatars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "avatars")
    run_store_avatars(spark, table_path(tables_dir, "profile_edits"),
                      table_path(tables_dir, "photo_objects"), out.root)
    return out.table("photo_objects", table_path(tables_dir, "photo_objects")).current(spark)


# --- history and audit -----------------------------------------------------

def run_report_history(spark: SparkSession, changes_path: str, reports_path: str,
                       output_root: str) -> str:
    """Write every version of every report; a rerun publishes the same table again."""
    versions = history.report_history(read_path(spark, reports_path, "reports"),
                                      read_path(spark, changes_path, "report_changes"))
    return Output(output_root).publish(versions, "report_history")


def report_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _fresh(spark, "history")
    run_report_history(spark, table_path(tables_dir, "report_changes"),
                       table_path(tables_dir, "reports"), out.root)
    return out.read(spark, "report_history")


def run_audit_reports(spark: SparkSession, reports_path: str, accounts_path: str,
                      photo_objects_path: str, output_root: str) -> str:
    """Split the reports into ``sound_reports`` and ``quarantined_reports`` with their defects.

    The defects found are published first and both tables are split by them, so
    every report is in exactly one table.  All three carry the run's number; a run
    that finds defects without a quarantine finishes that interrupted run.
    """
    out = Output(output_root)
    reports = read_path(spark, reports_path, "reports")
    run = out.unfinished_run(spark, "report_defects", "quarantined_reports")
    if run is None:
        out.publish(audit.report_defects(reports, read_path(spark, accounts_path, "accounts"),
                                         read_path(spark, photo_objects_path, "photo_objects")), "report_defects")
        run = versioned.published_version(spark, out.path("report_defects"))
    defects = spark.read.parquet(versioned.version_path(spark, out.path("report_defects"), run))
    out.publish(audit.sound_reports(reports, defects), "sound_reports", run)
    return out.publish(audit.quarantined_reports(reports, defects), "quarantined_reports", run)


def audit_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the audit into a fresh output folder; return one row per report and defect."""
    out = _fresh(spark, "audit")
    run_audit_reports(spark, table_path(tables_dir, "reports"), table_path(tables_dir, "accounts"),
                      table_path(tables_dir, "photo_objects"), out.root)
    return out.read(spark, "quarantined_reports").select("id", F.explode("defects").alias("defect"))


REPORT_HISTORY_SQL = """
WITH events AS (
  SELECT id, -1 AS seq, 'INSERT' AS op, created_at AS since,
         {'u': user_id, 'd': description, 'p': photo_url, 'l': license_plate, 'a': latitude, 'o': longitude,
          'c': created_at, 's': status} AS content FROM reports
  UNION ALL
  SELECT id, seq, op, commit_ts,
         {'u': user_id, 'd': description, 'p': photo_url, 'l': license_plate, 'a': latitude, 'o': longitude,
          'c': created_at, 's': status} FROM report_changes),
steps AS (SELECT *, lag(op) OVER w AS last_op, lag(content) OVER w AS last_content
          FROM events WINDOW w AS (PARTITION BY id ORDER BY seq)),
turns AS (SELECT * FROM steps WHERE CASE WHEN op = 'DELETE' THEN last_op <> 'DELETE'
            ELSE last_op IS NULL OR last_op = 'DELETE' OR content IS DISTINCT FROM last_content END)
SELECT id, count(*) FILTER (op <> 'DELETE') OVER w AS version, content.u AS user_id, content.d AS description,
       content.p AS photo_url, content.l AS license_plate, content.a AS latitude, content.o AS longitude,
       content.c AS created_at, content.s AS status, since AS valid_from, lead(since) OVER w AS valid_to
FROM turns WINDOW w AS (PARTITION BY id ORDER BY seq) QUALIFY op <> 'DELETE'
"""

AUDIT_REPORTS_SQL = f"""
WITH r AS (SELECT *, {photo_path_sql()} AS path,
                  latitude BETWEEN 48.5 AND 51.1 AND longitude BETWEEN 12.0 AND 18.9 AS inside,
                  longitude BETWEEN 48.5 AND 51.1 AND latitude BETWEEN 12.0 AND 18.9 AS swapped FROM reports)
SELECT id, CASE WHEN latitude = 0 AND longitude = 0 THEN 'no_position' WHEN swapped THEN 'swapped_position'
                ELSE 'outside_area' END AS defect FROM r WHERE NOT inside
UNION ALL SELECT id, 'no_time' FROM r WHERE created_at IS NULL
UNION ALL SELECT id, 'unknown_reporter' FROM r WHERE user_id NOT IN (
  SELECT user_id FROM accounts WHERE user_id IS NOT NULL)
UNION ALL SELECT id, 'no_photo' FROM r WHERE path IS NULL OR path NOT IN (
  SELECT path FROM photo_objects WHERE bucket = 'report-photos')
"""

PUBLISH_REPORT_FEED_SQL = f"""
SELECT id, user_id, coalesce(NULLIF(username, ''), 'Neznámý uživatel') AS display_name,
       NULLIF(profile_photo_url, '') AS profile_photo_url, NULLIF(description, '') AS description,
       NULLIF(license_plate, '') AS license_plate, photo_url, status,
       {coordinate_label_sql()} AS coordinate_label, {time_label_sql()} AS created_label,
       row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id)::BIGINT AS position
FROM ({FEED_SQL})
"""

PUBLISH_MAP_MARKERS_SQL = f"""
SELECT * EXCLUDE (description), {coordinate_label_sql()} AS display_address,
       (latitude BETWEEN 50.0755 - 0.05 / 2 AND 50.0755 + 0.05 / 2
        AND longitude BETWEEN 14.4378 - 0.05 / 2 AND 14.4378 + 0.05 / 2) AS in_default_viewport
FROM ({FEED_SQL})
"""

PUBLISH_LEADERBOARD_SQL = PUBLISHED_LEADERBOARD_SQL
