"""Versioned tables: write the next version, publish it only when complete.

A versioned table is a folder of version folders ``v<number>`` (a retried write
of the same version goes to ``v<number>.<attempt>``).  Spark's file committer
writes ``_SUCCESS`` into a version folder only after every task has committed,
so a version counts as published exactly when that marker exists.  Readers take
the highest published version; a writer never touches a version that may be
read, so a failed or running job can never expose a half-written table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbwatch.sources import files

_VERSION_DIR = re.compile(r"^v(\d+)(?:\.(\d+))?$")


def _versions(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    found = []
    for name in files.list_dir_names(spark, root):
        match = _VERSION_DIR.match(name)
        if match:
            found.append((int(match.group(1)), int(match.group(2) or 0), name))
    return sorted(found)


def next_number(spark: SparkSession, root: str) -> int:
    """The number after every version folder under ``root`` (0 for none)."""
    existing = _versions(spark, root.rstrip("/"))
    return existing[-1][0] + 1 if existing else 0


def published_version(spark: SparkSession, root: str) -> int | None:
    """Number of the latest published version of the table at ``root``, or None."""
    path = latest_path(spark, root)
    return None if path is None else version_number(path)


def version_number(path: str) -> int:
    """The number of a version folder."""
    return int(_VERSION_DIR.match(path.rsplit("/", 1)[1]).group(1))


def latest_path(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """Folder of the latest published version (optionally below ``below``), or None."""
    root = root.rstrip("/")
    for number, attempt, name in reversed(_versions(spark, root)):
        if below is not None and number >= below:
            continue
        if files.exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def published(spark: SparkSession, root: str,
              wanted: Callable[[int], bool] = lambda number: True) -> dict[int, str]:
    """One published folder for each wanted version number, oldest first."""
    root = root.rstrip("/")
    chosen: dict[int, str] = {}
    for number, attempt, name in _versions(spark, root):
        if number not in chosen and wanted(number) and files.exists(spark, f"{root}/{name}/_SUCCESS"):
            chosen[number] = f"{root}/{name}"
    return chosen


def published_paths(spark: SparkSession, root: str) -> list[str]:
    """One published folder per version number, oldest first."""
    return list(published(spark, root).values())


def version_path(spark: SparkSession, root: str, version: int) -> str | None:
    """Folder of a published copy of ``version``, or None."""
    root = root.rstrip("/")
    for number, attempt, name in _versions(spark, root):
        if number == version and files.exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_latest(spark: SparkSession, root: str, schema: StructType | None,
                below: int | None = None) -> DataFrame | None:
    """The latest published version (optionally below ``below``), or None.

    Without ``schema`` the version's own Parquet schema is used (for tables a
    job wrote itself).
    """
    path = latest_path(spark, root, below)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_version(df: DataFrame, root: str, version: int | None = None,
                  options: dict[str, str] | None = None, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a version of the table at ``root`` and return its folder.

    Without ``version`` the next number after every existing version folder is
    used.  With an explicit ``version`` (a streaming batch id) an already
    published copy makes the write a no-op, which makes replays harmless; an
    unpublished leftover of a failed attempt is left alone and a new attempt
    folder is used.  ``options`` are passed to the Parquet writer;
    each value of the ``partition_by`` columns gets a folder of its own.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    existing = _versions(spark, root)
    if version is None:
        version = existing[-1][0] + 1 if existing else 0
    else:
        done = version_path(spark, root, version)
        if done is not None:
            return done
    attempts = [attempt for number, attempt, _ in existing if number == version]
    suffix = "" if not attempts else f".{max(attempts) + 1}"
    path = f"{root}/v{version:012d}{suffix}"
    df.write.mode("errorifexists").options(**(options or {})).partitionBy(*partition_by).parquet(path)
    return path
