"""Defects of stored reports that spoil the map, the feed or the leaderboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.geo import in_country
from curbwatch.functions.keys import photo_path
from curbwatch.operators.moderation import REPORT_PHOTOS_BUCKET


def position_defect(latitude: Column, longitude: Column) -> Column:
    """The first fault of a position, or NULL: none taken, swapped values, or outside the country."""
    return (F.when((latitude == 0) & (longitude == 0), "no_position")
            .when(in_country(latitude, longitude), F.lit(None))
            .when(in_country(longitude, latitude), "swapped_position")
            .otherwise("outside_area"))


def report_defects(reports: DataFrame, accounts: DataFrame, photo_objects: DataFrame) -> DataFrame:
    """``id, defects`` of every report that has at least one.

    Besides the position, reports are checked for a missing time, a reporter
    without an account and a photo that is not stored.  Only the columns that are
    checked travel.  Reporters are reduced to distinct ids before they are looked
    up, so one reporter's many reports meet a short list of unknown reporters only.
    """
    unknown = reports.select("user_id").distinct().join(accounts.select("user_id"), "user_id", "left_anti")
    stored = photo_objects.filter(F.col("bucket") == REPORT_PHOTOS_BUCKET).select(
        F.col("path").alias("photo_path")).distinct()
    narrow = reports.select(
        "id", "user_id", photo_path("photo_url").alias("photo_path"),
        position_defect(F.col("latitude"), F.col("longitude")).alias("position"),
        F.when(F.col("created_at").isNull(), "no_time").alias("time"))
    checked = narrow.join(unknown.withColumn("reporter", F.lit("unknown_reporter")), "user_id", "left").join(
        stored.withColumn("has_photo", F.lit(True)), "photo_path", "left")
    found = F.array_compact(F.array("position", "time", "reporter",
                                    F.when(F.col("has_photo").isNull(), "no_photo")))
    return checked.select("id", found.alias("defects")).filter(F.size("defects") > 0)


def sound_reports(reports: DataFrame, defects: DataFrame) -> DataFrame:
    """The reports without any defect, unchanged."""
    return reports.join(defects.select("id"), "id", "left_anti").select(*reports.columns)


def quarantined_reports(reports: DataFrame, defects: DataFrame) -> DataFrame:
    """The other reports, each with its ``defects``."""
    return reports.join(defects, "id").select(*reports.columns, "defects")
