"""Global row numbers without a single-task window.

``row_number()`` over a window with no ``partitionBy`` moves every row into one
task.  Here the rows are range-partitioned by the sort key instead (Spark
samples the key to pick balanced bounds), sorted inside each partition, and
tagged with their partition and in-partition index.  The per-partition counts,
one row per partition, give each partition its starting offset.

The tagged rows are checkpointed to the shared folder before they are counted,
so the counting pass and the numbering pass see the very same partitions even
if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.session import shared_dir

_ROW_ID = "__row_id"
_PART = "__part"
_OFFSET = "__offset"


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering the rows of ``df`` by ``order``.

    ``order`` must be a total order over the rows (end it with a unique key) for
    the numbering to be deterministic.
    """
    shared_dir(df.sparkSession)
    tagged = (df.repartitionByRange(*order)
                .sortWithinPartitions(*order)
                .withColumn(_ROW_ID, F.monotonically_increasing_id())
                .withColumn(_PART, F.shiftright(F.col(_ROW_ID), 33))
                .checkpoint(eager=True))
    # One row per partition: the offset table's size is bounded by the
    # partition count, never by the data, so broadcasting it is safe.
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART)) - F.col("__n")).alias(_OFFSET))
    local = F.col(_ROW_ID) - F.shiftleft(F.col(_PART), 33)
    return (tagged.join(F.broadcast(offsets), _PART)
                  .withColumn(name, (F.col(_OFFSET) + local + 1).cast("bigint"))
                  .drop(_ROW_ID, _PART, _OFFSET))


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str],
                  columns: Sequence[str]) -> DataFrame:
    """Add ``previous``: the ``order`` and ``columns`` values of the row before in the same group.

    It is NULL for a group's first row.  ``order`` must tell the rows of a group
    apart.  A large group is spread over many partitions: rows are range-partitioned
    by group and order, compared within their partition, and a partition's first
    row continues from the last row of the same group in the partitions before.
    """
    shared_dir(df.sparkSession)
    content = F.struct(*order, *columns)
    placed = (df.repartitionByRange(*group, *order)
                .withColumn(_PART, F.spark_partition_id())
                .checkpoint(eager=True))
    ends = placed.groupBy(*group, _PART).agg(F.max(content).alias("last"))
    # A group that reaches over partitions begins each later one, so this table holds at
    # most one row per partition and is safe to broadcast.
    carried = ends.withColumn("carried", F.lag("last").over(
        Window.partitionBy(*group).orderBy(_PART))).filter(F.col("carried").isNotNull()).drop("last")
    within = Window.partitionBy(*group, _PART).orderBy(*order)
    return (placed.withColumn("previous", F.lag(content).over(within))
                  .join(F.broadcast(carried), [*group, _PART], "left")
                  .withColumn("previous", F.coalesce("previous", "carried"))
                  .drop("carried", _PART))
