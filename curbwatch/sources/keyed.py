"""Keyed tables kept as the table they start from plus the changes made since.

Every change (a streaming micro-batch or a run of a batch job) publishes only
the rows it changes, as a delta named by its number.  ``MERGE_EVERY`` deltas are
merged into one version, so that readers open few files.  Now and then a separate
job writes the whole current table as a plain version (``write_table``); readers
then start from it, and everything with its number or a smaller one is no longer
needed.  Rows carry an order value; a reader keeps, per key, the row with the
largest one, so merging is order-free and a replayed change changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.sources import versioned
from curbwatch.sources.schemas import TABLES
from curbwatch.sources.tables import read_path

MERGE_EVERY = 16  # at least 2


class KeyedState:
    """A view kept as the versions under ``root``, over the rows it starts from.

    ``key`` names the column (or columns) identifying a row; ``order_column``
    orders competing rows of one key.  Rows a batch publishes must carry the
    largest order value their key has reached so far.
    """

    def __init__(self, root: str, key: str | list[str] = "id", order_column: str = "key"):
        self.root = root.rstrip("/")
        self.keys = [key] if isinstance(key, str) else list(key)
        self.order_column = order_column

    @property
    def deltas_root(self) -> str:
        return f"{self.root}/deltas"

    @property
    def merged_root(self) -> str:
        """Merged deltas, named by the last one in each."""
        return f"{self.root}/merged"

    @property
    def tables_root(self) -> str:
        """Whole tables, named by the last change in each."""
        return f"{self.root}/tables"

    def table(self, spark: SparkSession, upto: int | None = None) -> tuple[int, str | None]:
        """Number and folder of the latest whole table (-1 and None without one)."""
        path = versioned.latest_path(spark, self.tables_root, None if upto is None else upto + 1)
        return (-1, None) if path is None else (versioned.version_number(path), path)

    def versions(self, spark: SparkSession, upto: int | None = None, after: int = -1) -> list[str]:
        """The published versions that hold the changes behind ``after`` up to ``upto``."""
        def wanted(first: int, last: int) -> bool:
            return first > after and (upto is None or last <= upto)

        merged = versioned.published(spark, self.merged_root, lambda n: wanted(n - MERGE_EVERY + 1, n))
        covered = {last // MERGE_EVERY for last in merged}
        deltas = versioned.published(spark, self.deltas_root,
                                     lambda n: wanted(n, n) and n // MERGE_EVERY not in covered)
        return [*merged.values(), *deltas.values()]

    def _newest(self, changes: DataFrame) -> DataFrame:
        """The row with the largest order value of each key."""
        payload = [c for c in changes.columns if c not in self.keys]
        return (changes.groupBy(*self.keys)
                .agg(F.max_by(F.struct(*payload), F.col(self.order_column)).alias("__w"))
                .select(*self.keys, *[F.col(f"__w.{c}").alias(c) for c in payload]))

    def log(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """Every published row as of batch ``upto``, for tables where each key is
        published once (append-only logs); no merging needed."""
        number, table = self.table(spark, upto)
        paths = self.versions(spark, upto, after=number) + ([table] if table else [])
        return spark.read.parquet(*paths) if paths else None

    def rows(self, spark: SparkSession, initial: Callable[[], DataFrame] | None,
             upto: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        """Winning row per key as of batch ``upto`` (all batches by default).

        A changed row always wins over those of the latest whole table, or of
        ``initial`` before there is one.  Those rows are therefore never shuffled:
        they lose the keys that were changed (an anti join against those few keys)
        and gain the newest changed rows.  ``only`` restricts the result to the
        keys it lists.
        """
        number, table = self.table(spark, upto)
        base = spark.read.parquet(table) if table else None if initial is None else initial()
        paths = self.versions(spark, upto, after=number)
        wanted = None if only is None else only.select(*self.keys).distinct()
        if base is not None and wanted is not None:
            base = base.join(wanted, self.keys, "left_semi")
        if not paths:
            return base
        changes = spark.read.parquet(*paths)
        if wanted is not None:
            changes = changes.join(wanted, self.keys, "left_semi")
        newest = self._newest(changes)
        if base is None:
            return newest
        kept = base.join(newest.select(*self.keys), self.keys, "left_anti")
        return kept.select(*newest.columns).unionByName(newest)

    def next_number(self, spark: SparkSession) -> int:
        """The number after every change, also where old deltas were removed."""
        return max(versioned.next_number(spark, self.deltas_root), self.table(spark)[0] + 1)

    def write_table(self, spark: SparkSession, initial: Callable[[], DataFrame] | None) -> str | None:
        """Write the rows as of the latest change as a whole table; returns its folder.

        Once it is published and no reader uses older versions, all deltas, merged
        deltas and tables up to its number can be removed.
        """
        last = versioned.published_version(spark, self.deltas_root)
        number, table = self.table(spark)
        if last is None or last <= number:
            return table
        return versioned.write_version(self.rows(spark, initial, upto=last), self.tables_root, last)

    def published(self, spark: SparkSession, batch_id: int) -> bool:
        return (batch_id <= self.table(spark)[0]
                or versioned.version_path(spark, self.deltas_root, batch_id) is not None)

    def publish(self, spark: SparkSession, changed: DataFrame, batch_id: int) -> DataFrame:
        """Publish this batch's changed rows, and merge the last full range of deltas if due.

        Returns the published rows as stored, so that further steps do not compute
        them again.
        """
        stored = versioned.write_version(changed, self.deltas_root, batch_id)
        # The latest complete range; also one that an interrupted run left unmerged.
        last = (batch_id + 1) // MERGE_EVERY * MERGE_EVERY - 1
        if last >= 0 and versioned.version_path(spark, self.merged_root, last) is None:
            due = versioned.published(spark, self.deltas_root, lambda n: last - MERGE_EVERY < n <= last)
            if due:
                versioned.write_version(self._newest(spark.read.parquet(*due.values())), self.merged_root, last)
        return spark.read.parquet(stored)


RUN = "__run"
OP = "__op"


class ChangingTable:
    """A stored table that successive job runs change by puts and deletes.

    It starts as the table at ``input_path``; each run publishes its puts and
    deletes as the next delta, numbered after every earlier one.  ``current``
    is the table after the latest run.
    """

    def __init__(self, root: str, name: str, keys: list[str], input_path: str):
        self.name = name
        self.keys = keys
        self.input_path = input_path
        self.columns = TABLES[name].fieldNames()
        self.state = KeyedState(root, keys, order_column=RUN)

    def _initial(self, spark: SparkSession) -> DataFrame:
        return read_path(spark, self.input_path, self.name).select(
            *self.columns, F.lit(-1).cast("bigint").alias(RUN), F.lit("PUT").alias(OP))

    def current(self, spark: SparkSession) -> DataFrame:
        rows = self.state.rows(spark, lambda: self._initial(spark))
        return rows.filter(F.col(OP) != "DELETE").select(*self.columns)

    def apply(self, spark: SparkSession, puts: DataFrame | None = None,
              deletes: DataFrame | None = None) -> int:
        """Publish ``puts`` (whole rows) and ``deletes`` (keys) as the next delta."""
        run = self.state.next_number(spark)
        schema = TABLES[self.name]
        parts = []
        if puts is not None:
            parts.append(puts.select(*self.columns, F.lit(run).cast("bigint").alias(RUN),
                                     F.lit("PUT").alias(OP)))
        if deletes is not None:
            parts.append(deletes.select(
                *[F.col(c) if c in self.keys else F.lit(None).cast(schema[c].dataType).alias(c)
                  for c in self.columns],
                F.lit(run).cast("bigint").alias(RUN), F.lit("DELETE").alias(OP)))
        changes = parts[0] if parts else self._initial(spark).filter(F.lit(False))
        for part in parts[1:]:
            changes = changes.unionByName(part)
        self.state.publish(spark, changes, run)
        return run

    def write_table(self, spark: SparkSession) -> str | None:
        """Write the current table as a plain version that later runs and readers start from."""
        return self.state.write_table(spark, lambda: self._initial(spark))
