"""Remove passages that other documents already hold.

Texts are cut into small chunks where a gear hash over 8 bytes is lower than at
the places around.  The cuts depend on nearby text only, so a passage has the same
chunks wherever it stands, whatever was inserted before it.  Runs of chunks that
together cover at least ``MIN_RUN`` bytes are compared by their digest: bytes are
removed only where such a run stands in a document with a smaller id.  Phrases and
boilerplate lines shorter than that stay, however many of them follow each other.

Runs begin at the lowest hash among ``SPACING`` neighbouring places and end with
the chunk that completes them.  Every shared passage of ``MIN_RUN + SPACING +
CHUNK + HASHED`` bytes or more therefore has at least one; a part of ``SPACING``
bytes can stay at each end of a passage.

Within a batch, only the first document with a run is sent to be compared; later
ones are known copies.  A run that a third of all documents share therefore costs
one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from curbwatch.llm.word_cache import free_word_caches

GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256).astype(np.uint32)
HASHED = 8  # bytes under the rolling hash
CHUNK = 8  # chunks are at most this many bytes long
SPACING = 32  # runs begin at most this many bytes apart
MIN_RUN = 150  # bytes in a row that another document must hold
_PLACES_AT_ONCE = 1 << 20


def _lowest_places(hashes: np.ndarray, widths: tuple[int, ...]) -> np.ndarray:
    """The smallest value of every stretch; each width doubles the stretches' length."""
    for width in widths:
        hashes = (np.minimum(hashes[:-width], hashes[width:]) if len(hashes) > width
                  else hashes.min(keepdims=True))
    return hashes


def chunk_runs(text: bytes, size: int = MIN_RUN) -> tuple[np.ndarray, np.ndarray]:
    """Where the compared runs of chunks begin and end in a UTF-8 text; none if it is shorter."""
    if len(text) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    data = np.frombuffer(text + bytes(HASHED), np.uint8)
    cuts, begins = np.zeros(len(text) + 1, bool), np.zeros(len(text) + 1, bool)
    cuts[[0, -1]], begins[0] = True, True
    for at in range(0, len(text), _PLACES_AT_ONCE):
        end = min(len(text), at + _PLACES_AT_ONCE + SPACING - 1)
        rolled = GEAR[data[at:end + HASHED - 1]]
        for width in (1, 2, 4):
            rolled = (rolled[:-width] << width) + rolled[width:]
        # The place in the lower half tells equal hashes apart and names the lowest one.
        placed = rolled.astype(np.uint64) << 32 | np.arange(at, end, dtype=np.uint64)
        chunks = _lowest_places(placed, (1, 2, 4))
        cuts[chunks.astype(np.uint32)] = True
        begins[_lowest_places(chunks, (8, 16)).astype(np.uint32)] = True
    cuts = np.flatnonzero(cuts)
    starts = np.flatnonzero(begins[:len(text) - size + 1])
    ends = cuts[np.searchsorted(cuts, starts + size)]
    # One more run reaches the end of the text.
    last = cuts[np.searchsorted(cuts, len(text) - size, side="right") - 1]
    return np.append(starts, last), np.append(ends, len(text))


def _digests(text: bytes, runs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join([xxh3_64_digest(text[a:b]) for a, b in zip(*(r.tolist() for r in runs))]), np.int64)


def copied_spans(text: bytes, copied: np.ndarray, size: int = MIN_RUN) -> list[tuple[int, int]]:
    """Byte spans covered by copied runs, shrunk to whole words.

    ``copied`` holds the digests of runs that are copies.
    """
    runs = chunk_runs(text, size)
    known = np.isin(_digests(text, runs), copied)
    if not known.any():
        return []
    order = np.argsort(runs[0][known], kind="stable")
    starts, ends = (r[known][order] for r in runs)
    reached = np.maximum.accumulate(ends)
    apart = np.flatnonzero(starts[1:] > reached[:-1]) + 1
    spans = []
    for a, b in zip(starts[np.append(0, apart)].tolist(), reached[np.append(apart - 1, -1)].tolist()):
        if a and not text[a - 1:a].isspace():
            inner = min((p for p in (text.find(c, a, b) for c in (b" ", b"\n")) if p >= 0), default=-1)
            a = inner + 1 if 0 <= inner - a < size // 3 else a
        if b < len(text) and not text[b:b + 1].isspace():
            inner = max(text.rfind(b" ", a, b), text.rfind(b"\n", a, b))
            b = inner if 0 <= b - inner < size // 3 and inner > a else b
        while a < b and text[a] & 0xC0 == 0x80:
            a += 1
        while a < b < len(text) and text[b] & 0xC0 == 0x80:
            b -= 1
        if a < b:
            spans.append((a, b))
    return spans


def _bytes(texts: pa.Array) -> list[bytes]:
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def copied_runs(docs: DataFrame, size: int = MIN_RUN) -> DataFrame:
    """``doc_id, digests``: the runs of each document that one with a smaller id holds."""
    def run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_word_caches()
        for batch in batches:
            texts = _bytes(batch.column(1))
            runs = [chunk_runs(text, size) for text in texts]
            owner = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(r[0]) for r in runs])
            if not len(owner):
                continue
            digest = np.concatenate([_digests(t, r) for t, r in zip(texts, runs)])
            order = np.lexsort((owner, digest))
            owner, digest = owner[order], digest[order]
            new = np.append(True, digest[1:] != digest[:-1])
            holder = owner[np.flatnonzero(new)][np.cumsum(new) - 1]
            # One row for each document with the run is enough.
            once = new | np.append(True, owner[1:] != owner[:-1])
            owner, digest, again = owner[once], digest[once], (owner != holder)[once]
            # Known copies need no comparison; their own document as a second key spreads them out.
            yield pa.record_batch([pa.array(digest), pa.array(owner), pa.array(owner, mask=~again)],
                                  names=["digest", "doc_id", "again_in"])

    runs = docs.mapInArrow(run_rows, "digest bigint, doc_id bigint, again_in bigint")
    order = Window.partitionBy("digest", "again_in").orderBy("doc_id")
    later = runs.withColumn("place", F.rank().over(order)).filter(
        F.col("again_in").isNotNull() | (F.col("place") > 1))
    return later.groupBy("doc_id").agg(F.collect_list("digest").alias("digests"))


def remove_copied_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           min_run: int = MIN_RUN) -> DataFrame:
    """``docs`` with copied passages cut out of ``text``, and what was cut.

    Adds ``removed_spans`` (byte offsets ``start, end`` in the old text) and
    ``removed_bytes``; columns of these names are replaced.  The document with the
    smallest id keeps a passage, and what repeats within one document only is
    left alone.  Only passages of at least ``min_run`` bytes count.  All rows stay,
    even when nothing is left of their text; NULL and empty texts and rows with a
    NULL id are returned unchanged.  Rows that share an id count as one document.
    """
    known = docs.filter(docs[doc_id].isNotNull()).select(
        docs[doc_id].cast("bigint").alias("doc_id"), docs[text].cast("string").alias("text"))
    copies = copied_runs(known, min_run).select(F.col("doc_id").alias("__copy_of"),
                                                  F.col("digests").alias("__digests"))
    others = [c for c in docs.columns if c not in ("removed_spans", "removed_bytes")]
    marked = docs.select(*[docs[c] for c in others]).join(
        copies, F.col(doc_id).cast("bigint") == F.col("__copy_of"), "left").drop("__copy_of")

    @F.pandas_udf("struct<text: string, spans: array<struct<start: int, end: int>>>")
    def cut(texts, digests):
        import pandas as pd
        kept, spans = [], []
        for old, copied in zip(texts, digests):
            data = (old or "").encode()
            found = copied_spans(data, np.asarray(copied), min_run) if copied is not None else []
            edges = [0, *[p for span in found for p in span], len(data)]
            parts = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
            kept.append(old if not found else b"".join(parts).decode())
            spans.append([{"start": a, "end": b} for a, b in found])
        return pd.DataFrame({"text": kept, "spans": spans})

    done = marked.withColumn("__cut", F.when(F.col("__digests").isNotNull(),
                                             cut(F.col(text).cast("string"), "__digests")))
    spans = F.coalesce(F.col("__cut.spans"), F.array().cast("array<struct<start: int, end: int>>"))
    columns = [F.coalesce(F.col("__cut.text"), F.col(c)).alias(c) if c == text else F.col(c)
               for c in others]
    return done.select(*columns, spans.alias("removed_spans")).withColumn(
        "removed_bytes", F.aggregate("removed_spans", F.lit(0).cast("bigint"),
                                     lambda n, s: n + s["end"] - s["start"]))
