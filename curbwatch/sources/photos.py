"""Photo files read as rows of bytes.

Device captures and avatar images that exist as files (on a shared file system
or an object store) are loaded with Spark's ``binaryFile`` source: one row per
file with its path, size, modification time and bytes, split across tasks like
any other scan.  The URIs a submission names (``file://...``) then join to
these rows by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_photos(spark: SparkSession, location: str, file_glob: str | None = None,
                recursive: bool = True) -> DataFrame:
    """``uri, length, modified_at, content`` for every photo file under ``location``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    files = reader.load(location)
    return files.select(F.col("path").alias("uri"), "length",
                        F.col("modificationTime").alias("modified_at"), "content")


def attach_photo_bytes(submissions: DataFrame, photos: DataFrame) -> DataFrame:
    """Fill each submission's ``content`` from the photo file its URI names.

    A URI with no readable file keeps NULL bytes, which ingestion treats as a
    failed upload.
    """
    files = photos.select(F.col("uri").alias("__uri"), F.col("content").alias("__bytes"))
    joined = submissions.join(files, submissions.photo_uri == files.__uri, "left")
    return joined.select(*[F.col("__bytes").alias("content") if c == "content" else F.col(c)
                           for c in submissions.columns])
