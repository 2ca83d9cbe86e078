"""The home feed and map list: reports with their authors, lookups, ordering,
display defaults and the list edits the live views make."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from curbwatch.functions import labels
from curbwatch.functions.text import filled, nz
from curbwatch.operators.ordering import number_rows
from curbwatch.sources.schemas import REPORT_COLUMNS

FEED_COLUMNS = REPORT_COLUMNS + ["username", "profile_photo_url"]
MARKER_COLUMNS = [c for c in FEED_COLUMNS if c != "description"]


def newest_first_order() -> tuple:
    """Newest first, NULL times first, ties by id."""
    return (F.col("created_at").desc_nulls_first(), F.col("id").asc())


def authors(profiles: DataFrame) -> DataFrame:
    """The two profile columns a feed row embeds, keyed by ``user_id``."""
    return profiles.select("user_id", "username", "profile_photo_url")


def normalize_author(df: DataFrame, column: str = "profiles") -> DataFrame:
    """Flatten an embedded author into ``username`` and ``profile_photo_url``.

    An embedded relation can arrive as one object or as an array of objects;
    an array is reduced to its first element (NULL when empty).
    """
    author = F.col(column)
    if isinstance(df.schema[column].dataType, ArrayType):
        author = F.get(author, 0)
    return (df.withColumn("username", author["username"])
              .withColumn("profile_photo_url", author["profile_photo_url"])
              .drop(column))


def report_feed(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every report with its author's name and avatar; reports without a profile stay.

    A left outer equi-join on ``user_id``.  Only three profile columns enter the
    join, so Spark can broadcast them whenever their measured size allows; a
    sort-merge join otherwise, with adaptive execution splitting a reporter who
    owns a large share of all reports.
    """
    return reports.join(authors(profiles), "user_id", "left").select(*FEED_COLUMNS)


def map_markers(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """One marker per report: the feed row without its description."""
    return (reports.drop("description").join(authors(profiles), "user_id", "left")
                   .select(*MARKER_COLUMNS))


def lookup_single(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` matches exactly one row, for the wanted keys.

    The semi join cuts the table down to the wanted keys first; only those
    candidates are counted.
    """
    wanted = keys.select(key).distinct()
    candidates = table.join(wanted, key, "left_semi")
    matches = candidates.groupBy(key).agg(F.count(F.lit(1)).alias("__matches"))
    single = matches.filter(F.col("__matches") == 1).select(key)
    return candidates.join(single, key, "left_semi")


def reports_with_ids(reports: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The reports of a few ids known beforehand.

    Up to ten ids reach the Parquet scan, where the Bloom filters of the published
    search copy rule out most files.  Use ``lookup_reports`` for a table of ids.
    """
    return reports.filter(F.col("id").isin(*ids))


def lookup_reports(reports: DataFrame, profiles: DataFrame, ids: DataFrame) -> DataFrame:
    """Feed rows of the wanted report ids that match exactly one stored report."""
    found = lookup_single(reports, ids.select("id"), "id")
    return report_feed(found, profiles)


def newest_first(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``position``: newest first, NULL times first, ties by id."""
    chosen = feed.select(*columns) if columns else feed
    return number_rows(chosen, newest_first_order(), "position")


def display_defaults(feed: DataFrame) -> DataFrame:
    """Fallback author name and visibility flags of avatar, description and plate."""
    return feed.select(
        "id",
        labels.display_name("username", labels.UNKNOWN_AUTHOR).alias("display_name"),
        filled("profile_photo_url").alias("show_avatar"),
        filled("description").alias("show_description"),
        filled("license_plate").alias("show_plate"))


def report_count(reports: DataFrame) -> DataFrame:
    """One row holding the number of reports (0 for none)."""
    return reports.agg(F.count(F.lit(1)).alias("reports"))


def published_feed(reports: DataFrame, profiles: DataFrame) -> DataFrame:
    """The home feed as shown: author defaults, labels and newest-first position.

    Reports are numbered before they meet their authors, so sorting neither
    carries nor computes what the author and the labels add.
    """
    feed = newest_first(reports).join(authors(profiles), "user_id", "left")
    return feed.select(
        "id", "user_id",
        labels.display_name("username", labels.UNKNOWN_AUTHOR).alias("display_name"),
        nz("profile_photo_url").alias("profile_photo_url"),
        nz("description").alias("description"),
        nz("license_plate").alias("license_plate"),
        "photo_url", "status",
        labels.coordinate_label("latitude", "longitude").alias("coordinate_label"),
        labels.time_label("created_at").alias("created_label"),
        "position")


def time_labels(reports: DataFrame) -> DataFrame:
    return reports.select("id", labels.time_label("created_at").alias("created_label"))


def coordinate_labels(reports: DataFrame) -> DataFrame:
    return reports.select(
        "id", labels.coordinate_label("latitude", "longitude").alias("coordinate_label"))
