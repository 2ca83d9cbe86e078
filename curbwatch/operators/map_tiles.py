"""Marker clusters of the map: the reports of every Web Mercator tile at every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEEPEST_ZOOM = 16
LAST_LATITUDE = 85.0  # the map ends near the poles


def map_clusters(reports: DataFrame, deepest_zoom: int = DEEPEST_ZOOM) -> DataFrame:
    """One row per zoom level and tile that holds a report: their number, mean position and photo.

    A cluster shows its newest report's photo; a report without a time counts as
    newest, ties go to the smaller id.  Reports off the map are left out.  Reports
    are counted per tile of the deepest level only; the other levels add up those
    counts, so a street corner with many reports is one row by then.
    """
    tiles = 1 << deepest_zoom
    p = F.radians("latitude")
    across = (F.col("longitude") + 180) / 360
    down = (1 - F.log(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2

    def tile(part: F.Column) -> F.Column:
        return F.least(F.floor(part * tiles), F.lit(tiles - 1)).cast("bigint")

    # Smallest first: NULL, then the latest time, then the smallest id.
    shown = F.struct((-F.unix_micros("created_at")).alias("age"), "id", "photo_url")
    on_map = F.col("latitude").between(-LAST_LATITUDE, LAST_LATITUDE) & (
        F.col("longitude") >= -180) & (F.col("longitude") < 180)
    deepest = reports.filter(on_map).groupBy(tile(across).alias("x"), tile(down).alias("y")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("latitude").alias("latitudes"),
        F.sum("longitude").alias("longitudes"), F.min(shown).alias("shown"))
    levels = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest_zoom))))
    wider = f"cast(power(2, {deepest_zoom} - zoom) as bigint)"
    return levels.groupBy("zoom", F.expr(f"x div {wider}").alias("tile_x"),
                          F.expr(f"y div {wider}").alias("tile_y")).agg(
        F.sum("n").alias("reports"), (F.sum("latitudes") / F.sum("n")).alias("latitude"),
        (F.sum("longitudes") / F.sum("n")).alias("longitude"), F.min("shown").alias("shown")).select(
        "zoom", "tile_x", "tile_y", "reports", "latitude", "longitude",
        F.col("shown.id").alias("top_id"), "shown.photo_url")
