"""Token files: every document's ids, in document order, compressed and checked.

Documents are sorted over the whole table, encoded, and written in segments of a
few million ids.  A segment is one row of a Parquet data set, so any store that
Spark reaches can hold it.  It carries its documents' ids and lengths, the table
of shares that order 0 predicts from, and the coded blocks with a checksum each.
Segments are numbered, so where a document starts in the whole stream of ids
follows from the sizes of the segments before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.llm import range_coder
from curbwatch.llm.word_cache import ship_file, shipped_path, text_slices, word_cache

SEGMENT_IDS = 8_000_000
NO_ID = -(1 << 63)  # stands for a NULL document id in the files
SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()),
                     *((name, pa.binary()) for name in (
                         "doc_ids", "lengths", "names", "shares", "words", "checksums", "payload"))])
SEGMENT_DDL = ("part int, segment int, n_ids bigint, doc_ids binary, lengths binary, names binary, "
               "shares binary, words binary, checksums binary, payload binary")


def _segment(part: int, number: int, docs: list, counts: list, ids: list) -> pa.RecordBatch:
    stream = np.concatenate(ids)
    names, shares = range_coder.id_shares(stream)
    payload, words, checksums = range_coder.encode(stream, names, shares)
    row = [part, number, len(stream), *(np.concatenate(x).tobytes() for x in (docs, counts)),
           names.tobytes(), shares.tobytes(), words.tobytes(), checksums.tobytes(), payload]
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, SEGMENT)], schema=SEGMENT)


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write every row's ids to new token files at ``path``, in ascending order of ``doc_id``.

    A document is its text's ids followed by ``end_id``; a NULL text counts as
    empty.  Rows with equal ids follow each other, ordered by text; rows with a
    NULL id come first.  No rows give files without segments.
    """
    shipped = ship_file(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part = word_cache(shipped_path(shipped)), TaskContext.get().partitionId()
        number, size, docs, counts, ids = 0, 0, [], [], []
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                found, n = cache.encode(batch.column(1)[a:b])
                ids.append(np.insert(found, np.cumsum(n), end_id).astype(np.uint32))
                docs.append(batch.column(0)[a:b].fill_null(NO_ID).to_numpy())
                counts.append(n + 1)
                size += len(ids[-1])
                if size >= SEGMENT_IDS:
                    yield _segment(part, number, docs, counts, ids)
                    number, size, docs, counts, ids = number + 1, 0, [], [], []
        if ids:
            yield _segment(part, number, docs, counts, ids)

    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"),
                       docs[text].cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENT_DDL).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in token files, and its ``ids``.

    ``start`` counts the ids of all documents before it.  ``ids`` are
    little-endian 32-bit numbers; leave them out if only their sum is needed.
    Damaged files raise an error.
    """
    files = spark.read.schema(SEGMENT_DDL).parquet(path)
    sizes = files.select("part", "segment", "n_ids")
    # One row per written partition, whose number does not depend on the rows.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    inside = Window.partitionBy("part").orderBy("segment")
    starts = sizes.withColumn("inside", F.sum("n_ids").over(inside) - F.col("n_ids")).join(
        parts, "part").select("part", "segment", (F.col("before") + F.col("inside")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                docs, lengths = (np.frombuffer(row[c], np.int64) for c in ("doc_ids", "lengths"))
                names, shares, words, checksums = (np.frombuffer(row[c], np.uint32) for c in (
                    "names", "shares", "words", "checksums"))
                ids = range_coder.decode(row["payload"], names, shares, words, checksums, row["n_ids"])
                ends = np.cumsum(lengths)
                cuts = list(zip((ends - lengths).tolist(), ends.tolist()))
                columns = [row["start"] + ends - lengths, lengths,
                           np.array([zlib.crc32(ids[a:b]) for a, b in cuts], np.int64)]
                found = pa.record_batch([pa.array(docs, mask=docs == NO_ID), *map(pa.array, columns)],
                                        names=["doc_id", "start", "n_tokens", "ids_crc32"])
                if with_ids:
                    found = found.append_column("ids", pa.array([ids[a:b].tobytes() for a, b in cuts],
                                                                pa.binary()))
                yield found

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return files.join(starts, ["part", "segment"]).mapInArrow(
        decode, schema + (", ids binary" if with_ids else ""))
