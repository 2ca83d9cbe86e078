"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``radius`` bits have a common variant
within half the radius of both.  So every fingerprint is hashed together with
all its variants within that half radius, and fingerprints meeting at a variant
are linked.  No pair is missed and nothing is compared outside such a meeting.

There are some two thousand variants per fingerprint, too many to send.  The
variants are therefore dealt to buckets by a linear hash over single bits: a
bucket can work out by itself which variants of a fingerprint belong to it, and
only the fingerprint travels, once per bucket.  The number of buckets follows
the number of fingerprints, so a bucket always holds about as many variants.
Each bit of a bucket's number is the parity of one group of fingerprint bits.
Two flips change at most two parities, so a fingerprint's variants lie in few
buckets however many there are: 37 of 256, 92 of 8,192.

All fingerprints at one variant are linked to one of them, never to each other,
so large groups of copies cost no more than their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from curbwatch.llm.word_cache import free_word_caches
from curbwatch.operators.components import connected_components
from curbwatch.session import shared_dir

SEED = 42
BUCKET_VARIANTS = 4_000_000  # variants in one bucket
PART_VARIANTS = 500_000  # variants of a bucket worked through at once, about 25 MB
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    first, last = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(first), _HASHES_AT_ONCE):
        part = slice(at, at + _HASHES_AT_ONCE)
        digests = b"".join([xxh64_digest(line[a:b], SEED) for a, b in zip(first[part], last[part])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(first)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) of every row's whole text."""
    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_word_caches()
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle)
                     for t in batch.column(1)]
            yield pa.record_batch([batch.column(0),
                                   pa.array(np.array(found, np.uint64).view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    return docs.select(docs[doc_id].cast("bigint"), docs[text].cast("string")).mapInArrow(
        hash_texts, "doc_id bigint, fingerprint bigint")


class _Ball:
    """The bit flips within half the radius, and the bucket every variant belongs to."""

    def __init__(self, radius: int, bucket_bits: int, part_bits: int = 0):
        """Each of the 2 ** ``bucket_bits`` buckets is split evenly into 2 ** ``part_bits`` parts.

        Parts are numbered throughout: those of a bucket follow each other.
        """
        self.radius = radius
        reach = radius - radius // 2
        flips = [(), *(c for n in range(1, reach + 1) for c in combinations(range(64), n))]
        masks = np.array([sum(1 << b for b in c) for c in flips], np.uint64)
        # With an odd radius only one of two fingerprints may be a full reach away.
        near = np.array([len(c) <= radius // 2 for c in flips])
        parities = (1 << bucket_bits) >> (1 + np.arange(64) % max(1, bucket_bits))
        columns = parities << part_bits | np.random.default_rng(SEED).integers(0, 1 << part_bits, 64)
        byte = np.arange(256)
        self.tables = [np.bitwise_xor.reduce(
            np.where(byte[:, None] >> np.arange(8) & 1, columns[8 * i:8 * i + 8], 0), axis=1)
            for i in range(8)]
        bucket = self.bucket(masks)
        order = np.argsort(bucket, kind="stable")
        self.masks, self.near = masks[order], near[order]
        self.shifts, self.first = np.unique(bucket[order], return_index=True)
        self.last = np.append(self.first[1:], len(masks))

    def bucket(self, values: np.ndarray) -> np.ndarray:
        parts = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        return np.bitwise_xor.reduce([t[parts[:, i]] for i, t in enumerate(self.tables)])

    def count(self, bucket: int, values: np.ndarray) -> int:
        """How many variants of the fingerprints lie in ``bucket``."""
        shift = np.sort(self.bucket(values) ^ bucket)
        begin, end = np.searchsorted(shift, [self.shifts, self.shifts + 1])
        return int((end - begin) @ (self.last - self.first))

    def links(self, bucket: int, values: np.ndarray) -> np.ndarray:
        """Pairs of fingerprints that meet at a variant in ``bucket``, as rows of two."""
        shift = self.bucket(values) ^ bucket
        order = np.argsort(shift, kind="stable")
        found, edges = [], np.searchsorted(shift[order], [self.shifts, self.shifts + 1])
        for a, b, i, j in zip(*edges, self.first, self.last):
            if b > a:
                own = values[order[a:b]]
                found.append(((own[:, None] ^ self.masks[i:j]).ravel(), np.repeat(own, j - i),
                              np.tile(self.near[i:j], b - a)))
        if not found:
            return np.empty((0, 2), np.uint64)
        variants, owners, near = (np.concatenate(x) for x in zip(*found))
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            return np.empty((0, 2), np.uint64)
        place = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
        hit = np.flatnonzero(shared[place] == variants)
        variants, owners, near = variants[hit], owners[hit], near[hit]
        order = np.lexsort((owners, ~near, variants))
        variants, owners, near = variants[order], owners[order], near[order]
        start = np.flatnonzero(np.append(True, variants[1:] != variants[:-1]))
        size = np.diff(np.append(start, len(variants)))
        pairs = np.stack([np.repeat(owners[start], size), owners], axis=1)[
            np.repeat(near[start], size)]
        apart = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1])
        return np.unique(pairs[(apart > 0) & (apart <= self.radius)], axis=0)


def linked_fingerprints(values: DataFrame, radius: int) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints at most ``radius`` bits apart.

    Every link is real.  Two fingerprints within the radius are linked directly
    or through a third one that both are linked to.
    """
    reach = radius - radius // 2
    variants = sum(len(list(combinations(range(64), n))) for n in range(reach + 1))
    needed = values.count() * variants / BUCKET_VARIANTS
    bits = int(np.ceil(np.log2(max(needed, 1))))
    ball = _Ball(radius, bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, (1 << 20) // len(ball.shifts))
        for batch in batches:
            all_values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(all_values), step):
                own = all_values[at:at + step]
                buckets = (ball.bucket(own)[:, None] ^ ball.shifts).ravel()
                order = np.argsort(buckets, kind="stable")
                names, first = np.unique(buckets[order], return_index=True)
                sent = np.repeat(own, len(ball.shifts))[order]
                parts = np.split(sent, first[1:])
                yield pa.record_batch([pa.array(names, pa.int64()),
                                       pa.array([p.tobytes() for p in parts], pa.binary())],
                                      names=["bucket", "own"])

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        free_word_caches()
        own = np.frombuffer(b"".join(group["own"]), np.uint64)
        bucket = int(group["bucket"].iloc[0])
        part_bits = int(np.ceil(np.log2(max(ball.count(bucket, own) / PART_VARIANTS, 1))))
        parts, first = _Ball(radius, bits, part_bits), bucket << part_bits
        pairs = np.concatenate([parts.links(first + part, own)
                                for part in range(1 << part_bits)]).view(np.int64)
        return pd.DataFrame({"src": pairs[:, 0], "dst": pairs[:, 1]})

    dealt = values.mapInArrow(deal, "bucket bigint, own binary")
    return dealt.groupBy("bucket").applyInPandas(meet, "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    ``component_id`` is the smallest id among all documents reachable over links
    between fingerprints at most ``radius`` bits apart.  A text without words
    (NULL, empty or blank) has fingerprint 0 and is linked like any other.  Rows
    with a NULL id take part but never name a component.
    """
    shared_dir(docs.sparkSession)
    found = fingerprints(docs, shingle, doc_id, text).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = linked_fingerprints(distinct.select("fingerprint"), radius)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    # Checkpointed so that a fingerprint shared by many documents can be split in the last join.
    named = named.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return found.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
