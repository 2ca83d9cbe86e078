"""Licence-plate analytics: counts per plate, estimates, and groups of reports
that likely show the same parked car."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.geo import EARTH_RADIUS_M, haversine_m
from curbwatch.functions.text import nz
from curbwatch.operators.components import connected_components
from curbwatch.operators.geo import Grid
from curbwatch.session import shared_dir

TOP_PLATES = 10
# Relative standard deviation of the HyperLogLog++ distinct estimate.
DISTINCT_RSD = 0.007
# Reports of the same plate at most this far apart in space and time are linked.
DUPLICATE_DISTANCE_M = 100.0
DUPLICATE_MINUTES = 30


def plated(reports: DataFrame) -> DataFrame:
    """Reports with a plate that is neither NULL nor ''."""
    return reports.filter(nz("license_plate").isNotNull())


def plate_report_counts(reports: DataFrame) -> DataFrame:
    """Reports, distinct reporters and first and last report time per exact plate."""
    return (plated(reports).groupBy("license_plate")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.countDistinct("user_id").alias("reporters"),
                 F.min("created_at").alias("first_seen"),
                 F.max("created_at").alias("last_seen")))


def approx_distinct_plates(reports: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct plates.

    One pass with a fixed-size sketch per task (32,768 registers at the default
    0.7% relative standard deviation) and no shuffle of the plates themselves;
    a 2% error bound is about three standard deviations.
    """
    return (reports.filter(F.col("license_plate").isNotNull())
            .agg(F.approx_count_distinct("license_plate", rsd).cast("double")
                 .alias("distinct_plates")))


def top_plates(reports: DataFrame, k: int = TOP_PLATES) -> DataFrame:
    """The ``k`` most reported plates, ties by plate.

    Counting is exact: partial counts per task, one shuffle of one row per
    plate and task, then a top-k that keeps only ``k`` rows per task.
    """
    counts = (reports.filter(F.col("license_plate").isNotNull())
              .groupBy("license_plate").agg(F.count(F.lit(1)).cast("double").alias("reports")))
    return counts.orderBy(F.col("reports").desc(), F.col("license_plate").asc()).limit(k)


def duplicate_report_groups(reports: DataFrame,
                            distance_m: float = DUPLICATE_DISTANCE_M,
                            minutes: int = DUPLICATE_MINUTES) -> DataFrame:
    """Groups of reports linked transitively by same plate, distance and time.

    Two reports are linked when they share a non-empty plate, lie at most
    ``distance_m`` apart on the sphere and were created at most ``minutes``
    apart.  Returns ``id, group_id, group_size`` for reports in groups of two or
    more; ``group_id`` is the smallest id of the group.

    Most reports are the only one of their plate at the time; they are dropped
    first.  Links are found without emitting every pair of a crowded spot:

    * A small cell (about ``distance_m / 2`` square, so its diagonal is in
      range) crossed with a time slot of ``minutes`` holds reports that are all
      linked to each other.  Each is linked to the smallest id of its cell by
      an aggregation: one edge per report, however crowded the cell.
    * Reports of different small cells meet through an equi-join on plate,
      time slot and a grid of cells at least ``distance_m`` wide, the later
      report copied to the previous slot and the neighbouring cells, and the
      exact distance and time tests filter the candidates.  A report linked to
      any member of another cell is linked to that cell's smallest id, so each
      report adds at most one edge per neighbouring cell, however crowded.

    Components of the links come from ``connected_components``.
    """
    window_us = minutes * 60 * 1_000_000
    grid = Grid(distance_m)
    half_deg = math.degrees(distance_m / 2 / EARTH_RADIUS_M) * 0.99
    row = F.floor(F.col("latitude") / half_deg)
    widest = F.least(F.abs(row * half_deg), F.abs((row + 1) * half_deg))
    base = (plated(reports).filter(F.col("created_at").isNotNull())
            .select("id", "license_plate", "latitude", "longitude",
                    F.unix_micros("created_at").alias("t_us"))
            .withColumn("slot", F.floor(F.col("t_us") / F.lit(window_us)).cast("bigint"))
            .withColumn("fy", row.cast("bigint"))
            .withColumn("fx", F.floor(F.col("longitude") * F.cos(F.radians(widest))
                                      / half_deg).cast("bigint"))
            .withColumn("band", grid.band(F.col("latitude")))
            .withColumn("cells", grid.cells_in_band(F.col("band")))
            .withColumn("cell", Grid.cell(F.col("longitude"), F.col("cells"))))
    # Linked reports lie in the same or in adjacent time slots of their plate.
    per_slot = base.groupBy("license_plate", "slot").agg(F.count(F.lit(1)).alias("n"))
    around = F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1))
    accompanied = (per_slot.select("license_plate", around.alias("slot"), "n")
                   .groupBy("license_plate", "slot").agg(F.sum("n").alias("n")).filter("n > 1"))
    # The few reports left are read several times below.
    shared_dir(reports.sparkSession)
    base = base.join(accompanied, ["license_plate", "slot"], "left_semi").checkpoint()
    tile = ["license_plate", "slot", "fy", "fx"]
    heads = base.groupBy(*tile).agg(F.min("id").alias("head"))
    base = base.join(heads, tile)
    clique_edges = (base.filter(F.col("id") != F.col("head"))
                    .select(F.col("head").alias("src"), F.col("id").alias("dst")))

    left = base.select("id", "license_plate", "latitude", "longitude", "t_us",
                       "slot", "fy", "fx", "band", "cell")
    later = (base.select(F.col("id").alias("o_id"), F.col("head").alias("o_head"), "license_plate",
                         F.col("latitude").alias("o_lat"), F.col("longitude").alias("o_lon"),
                         F.col("t_us").alias("o_t"), F.col("fy").alias("o_fy"),
                         F.col("fx").alias("o_fx"), F.col("slot").alias("o_slot"),
                         F.col("band").alias("o_band"), "longitude")
             .withColumn("slot", F.explode(F.array(F.col("o_slot"), F.col("o_slot") - 1)))
             .withColumn("band", F.explode(F.array(F.col("o_band") - 1, F.col("o_band"),
                                                   F.col("o_band") + 1)))
             .withColumn("__cells", grid.cells_in_band(F.col("band")))
             .withColumn("__home", Grid.cell(F.col("longitude"), F.col("__cells")))
             .withColumn("cell", F.explode(F.array_distinct(F.array(
                 F.pmod(F.col("__home") - 1, F.col("__cells")), F.col("__home"),
                 F.pmod(F.col("__home") + 1, F.col("__cells"))))))
             .drop("__cells", "__home", "longitude", "o_band"))
    later_first = (F.col("o_t") > F.col("t_us")) | (
        (F.col("o_t") == F.col("t_us")) & (F.col("o_id") > F.col("id")))
    other_tile = ((F.col("o_slot") != F.col("slot")) | (F.col("o_fy") != F.col("fy"))
                  | (F.col("o_fx") != F.col("fx")))
    cross_edges = (left.join(later, ["license_plate", "slot", "band", "cell"])
                   .filter(later_first & other_tile
                           & (F.col("o_t") - F.col("t_us") <= window_us)
                           & (haversine_m("latitude", "longitude", "o_lat", "o_lon") <= distance_m))
                   .select(F.col("id").alias("src"), F.col("o_head").alias("dst"))
                   .distinct())
    components = connected_components(clique_edges.unionByName(cross_edges))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("id"), F.col("component").alias("group_id"),
                    "group_size"))
