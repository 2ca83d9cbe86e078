"""Readers for the stored tables.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Readers always apply the declared schema;
Catalyst then prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.sources import files
from curbwatch.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at an explicit path with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(path)


def read_stream(spark: SparkSession, source_dir: str, name: str,
                file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of Parquet files as a stream with the declared schema of ``name``.

    New files dropped into ``source_dir`` become new micro-batches.  ``file_glob``
    narrows the files followed (for a folder that holds several tables).
    """
    reader = spark.readStream.schema(TABLES[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def stream_location(spark: SparkSession, location: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow ``location`` as a stream of ``name`` rows.

    A folder is followed as a whole (each new file is new data); a single
    Parquet file is followed inside its parent folder by its file name.
    """
    location = location.rstrip("/")
    if files.is_dir(spark, location):
        return read_stream(spark, location, name, max_files_per_trigger=max_files_per_trigger)
    parent, file_name = location.rsplit("/", 1)
    return read_stream(spark, parent, name, file_glob=file_name,
                       max_files_per_trigger=max_files_per_trigger)
