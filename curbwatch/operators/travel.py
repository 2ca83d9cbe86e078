"""Reports made too far from the same reporter's previous one to be genuine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.geo import haversine_m, in_country
from curbwatch.operators.ordering import with_previous

LEAST_KM = 1.0  # shorter ways are measuring errors
TOP_SPEED = 200.0  # kilometres an hour


def impossible_travel_reports(reports: DataFrame, least_km: float = LEAST_KM,
                              top_speed: float = TOP_SPEED) -> DataFrame:
    """Reports more than ``least_km`` from the one before, and too far for the time between.

    Each reporter's reports are taken by time, then id.  Reports without a time or
    outside the country are left out first, so a missing or swapped position
    accuses nobody.  A reporter's reports may fill many tasks.
    """
    usable = reports.filter(F.col("created_at").isNotNull() & in_country(
        F.col("latitude"), F.col("longitude"))).select("id", "user_id", "created_at", "latitude", "longitude")
    pairs = with_previous(usable, ["user_id"], ["created_at", "id"], ["latitude", "longitude"])
    before = "previous."
    found = pairs.filter(F.col("previous").isNotNull()).select(
        "id", "user_id", F.col(before + "id").alias("previous_id"),
        (haversine_m(before + "latitude", before + "longitude", "latitude", "longitude") / 1000).alias("distance_km"),
        ((F.unix_micros("created_at") - F.unix_micros(before + "created_at")) / 3.6e9).alias("hours"))
    return found.filter((F.col("distance_km") > least_km) & (F.col("distance_km") > top_speed * F.col("hours")))
