"""Profile form edits applied as they arrive.

Per user the valid edit with the largest seq wins, even when it arrived before
an edit with a smaller seq; per avatar path the upload of the largest seq wins.
Profiles and the photo store are keyed states ordered by seq (rows the job
started from order below every edit): a batch reads the current winners of
only the users and paths it touches and publishes the ones it improves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbwatch.functions.keys import DEFAULT_PUBLIC_BASE
from curbwatch.operators import profiles
from curbwatch.sources.schemas import PHOTO_OBJECT_COLUMNS, PROFILE_COLUMNS
from curbwatch.sources.tables import read_path, stream_location, table_path
from curbwatch.streaming.runner import StreamLocations, finish, start_foreach_batch
from curbwatch.sources.keyed import KeyedState


class ProfileState:
    def __init__(self, locations: StreamLocations):
        self.profiles = KeyedState(locations.table("profiles"), "user_id", order_column="seq")
        self.photos = KeyedState(locations.table("photo_objects"), ["bucket", "path"],
                                 order_column="seq")
        self.quarantine = KeyedState(locations.table("quarantine"), "seq", order_column="key")


def _stored_profiles(spark: SparkSession, profiles_path: str) -> DataFrame:
    return read_path(spark, profiles_path, "profiles").select(
        *PROFILE_COLUMNS, F.lit(-1).cast("bigint").alias("seq"))


def _stored_photos(spark: SparkSession, photo_objects_path: str) -> DataFrame:
    return read_path(spark, photo_objects_path, "photo_objects").select(
        *PHOTO_OBJECT_COLUMNS, F.lit(-1).cast("bigint").alias("seq"))


def _improved(candidates: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates whose seq beats the current winner of their key (or that have none)."""
    prev = current.select(*keys, F.col("seq").alias("__prev_seq"))
    return (candidates.join(prev, keys, "left")
            .filter(F.col("__prev_seq").isNull() | (F.col("seq") > F.col("__prev_seq")))
            .drop("__prev_seq"))


def run_profile_edits_stream(spark: SparkSession, edits_location: str, profiles_path: str,
                             photo_objects_path: str, locations: StreamLocations,
                             base_url: str = DEFAULT_PUBLIC_BASE,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    stream = stream_location(spark, edits_location, "profile_edits", max_files_per_trigger)
    state = ProfileState(locations)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        checked = profiles.checked_edits(batch, base_url)

        winners = profiles.winning_edits(checked, with_seq=True)
        if not state.profiles.published(session, batch_id):
            current = state.profiles.rows(session, lambda: _stored_profiles(session, profiles_path),
                                          upto=batch_id - 1, only=winners.select("user_id"))
            better = _improved(winners, current, ["user_id"]).select(*PROFILE_COLUMNS, "seq")
            state.profiles.publish(session, better, batch_id)

        uploads = profiles.avatar_uploads(profiles.checked_rows(batch, base_url), with_seq=True)
        if not state.photos.published(session, batch_id):
            current = state.photos.rows(session, lambda: _stored_photos(session, photo_objects_path),
                                        upto=batch_id - 1, only=uploads.select("bucket", "path"))
            newer = _improved(uploads, current, ["bucket", "path"]).select(*PHOTO_OBJECT_COLUMNS, "seq")
            state.photos.publish(session, newer, batch_id)

        refused = profiles.quarantined_edits(checked)
        state.quarantine.publish(session, refused.select(
            "*", F.lit(batch_id).cast("bigint").alias("key")), batch_id)

    return start_foreach_batch(stream, handle, locations, "profile-edits",
                               available_now=available_now)


def profiles_view(spark: SparkSession, locations: StreamLocations, profiles_path: str) -> DataFrame:
    rows = ProfileState(locations).profiles.rows(spark, lambda: _stored_profiles(spark, profiles_path))
    return rows.select(*PROFILE_COLUMNS)


def photo_store_view(spark: SparkSession, locations: StreamLocations,
                     photo_objects_path: str) -> DataFrame:
    rows = ProfileState(locations).photos.rows(
        spark, lambda: _stored_photos(spark, photo_objects_path))
    return rows.select(*PHOTO_OBJECT_COLUMNS)


def quarantine_view(spark: SparkSession, locations: StreamLocations) -> DataFrame | None:
    rows = ProfileState(locations).quarantine.rows(spark, None)
    return None if rows is None else rows.drop("key")


def apply_profile_edits_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    loc = StreamLocations.fresh(spark, "profile-edits-stream")
    profiles_path = table_path(tables_dir, "profiles")
    finish(run_profile_edits_stream(spark, table_path(tables_dir, "profile_edits"), profiles_path,
                                    table_path(tables_dir, "photo_objects"), loc))
    return profiles_view(spark, loc, profiles_path)
