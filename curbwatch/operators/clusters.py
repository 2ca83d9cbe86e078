"""Hotspots of bad parking: density-based clustering of report locations.

Reports are counted per grid cell (about 100 m by default); cells holding at
least ``density`` times the reports of the average occupied cell are dense, and
dense cells that touch (the eight neighbours) form one hotspot.  The threshold
follows the volume of reports, so more reports with the same pattern give the
same hotspots.  This is the grid form of density clustering:
the heavy work is one aggregation, after which only the dense cells (not the
reports) take part in the connected-components rounds, so a street corner
holding a large share of all reports costs one counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.components import connected_components

CELL_DEG = 0.001
DENSITY = 3.0  # reports of a dense cell, in those of the average occupied cell
_SHIFT = 10**11  # makes cell numbers positive, so that their text sorts like them


def hotspot_clusters(reports: DataFrame, cell_deg: float = CELL_DEG,
                     density: float = DENSITY) -> DataFrame:
    """``cluster_id, cells, reports, reporters, centre and bounding box`` per hotspot.

    ``cluster_id`` names the cluster's smallest cell as ``"<row>:<col>"``.  Reports
    at exactly ``0, 0`` have no real position and are left out.
    """
    located = reports.filter((F.col("latitude") != 0) | (F.col("longitude") != 0)).select(
        "user_id", "latitude", "longitude",
        F.floor(F.col("latitude") / cell_deg).cast("bigint").alias("cy"),
        F.floor(F.col("longitude") / cell_deg).cast("bigint").alias("cx"))
    cells = (located.groupBy("cy", "cx")
             .agg(F.count(F.lit(1)).alias("n")))
    average = cells.agg(F.avg("n")).first()[0] or 0.0
    cells = cells.filter(F.col("n") >= density * average)
    key = F.format_string("%012d:%012d", F.col("cy") + F.lit(_SHIFT), F.col("cx") + F.lit(_SHIFT))
    dense = cells.select("cy", "cx", key.alias("cell"))
    offsets = [(dy, dx) for dy in (0, 1) for dx in (-1, 0, 1) if (dy, dx) > (0, 0)]
    neighbours = (dense.withColumn("o", F.explode(F.array(*[
        F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in offsets])))
        .select(F.col("cell").alias("src"), (F.col("cy") + F.col("o.dy")).alias("cy"),
                (F.col("cx") + F.col("o.dx")).alias("cx"))
        .join(dense, ["cy", "cx"])
        .select("src", F.col("cell").alias("dst")))
    self_edges = dense.select(F.col("cell").alias("src"), F.col("cell").alias("dst"))
    components = connected_components(neighbours.unionByName(self_edges))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cells"))
    members = (dense.join(components, dense.cell == components.node).join(sizes, "component")
               .select("cy", "cx", "component", "cells"))
    # Pre-aggregate per cell and reporter before joining, so a crowded cell
    # arrives as one row per reporter rather than one row per report.
    per_user = (located.groupBy("cy", "cx", "user_id")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("latitude").alias("sum_lat"), F.sum("longitude").alias("sum_lon"),
                     F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
                     F.min("longitude").alias("min_lon"), F.max("longitude").alias("max_lon")))
    row, col = ((F.split_part("component", F.lit(":"), F.lit(i)).cast("bigint") - _SHIFT)
                .cast("string") for i in (1, 2))
    return (per_user.join(members, ["cy", "cx"])
            .groupBy(F.concat_ws(":", row, col).alias("cluster_id"))
            .agg(F.max("cells").alias("cells"),
                 F.sum("n").alias("reports"),
                 F.countDistinct("user_id").alias("reporters"),
                 (F.sum("sum_lat") / F.sum("n")).alias("centre_latitude"),
                 (F.sum("sum_lon") / F.sum("n")).alias("centre_longitude"),
                 F.min("min_lat").alias("min_latitude"), F.max("max_lat").alias("max_latitude"),
                 F.min("min_lon").alias("min_longitude"), F.max("max_lon").alias("max_longitude")))
