"""Pack tokenized documents into training windows of equal capacity.

A document is first cut into full windows, which need no padding.  What is left
of it (less than one window) is cut into at most ``CUTS`` fragments, and the
fragments of some hundred windows at a time are dealt out by Karmarkar-Karp
multiway differencing: every fragment starts as a partition of its own, and the
two partitions with the largest imbalance are merged again and again, the fuller
windows of one with the emptier windows of the other.  The windows come out
almost equally full.  If one exceeds the capacity, the fragments are dealt out
again over one window more.

Every task packs the documents it reads, so nothing is shuffled and memory is
bounded by one batch of fragments.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from curbwatch.llm.word_cache import ship_file, shipped_path, text_slices, word_cache

CUTS = 4  # fragments are at most a quarter of a window
BATCH_WINDOWS = 256  # windows dealt out together
BATCH_PIECES = 1 << 17  # or fewer windows, if so many pieces fill them
BUNDLES = 64  # short pieces are dealt out in bundles of at least this part of a window

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, sequence_length bigint")


def balance(sizes: np.ndarray, windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal ``sizes`` out over ``windows`` by multiway differencing.

    Returns the window of each size and the total of each window.  A partition
    is kept as its window totals, largest first.  Merges remember only how they
    reordered the windows; a second pass from the last merge back to the single
    sizes tells where each one went.
    """
    parts, heap = [], []
    for number, size in enumerate(sizes.tolist()):
        totals = np.zeros(windows, np.int64)
        totals[0] = size
        parts.append(None)
        heap.append((-size, number, totals))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left, a = heapq.heappop(heap)
        _, right, b = heapq.heappop(heap)
        totals = a + b[::-1]
        order = np.argsort(-totals, kind="stable")
        totals = totals[order]
        parts.append((left, right, order))
        heapq.heappush(heap, (int(totals[-1] - totals[0]), len(parts) - 1, totals))
    if not heap:
        return np.empty(0, np.int64), np.zeros(windows, np.int64)
    _, root, totals = heap[0]
    window = np.empty(len(sizes), np.int64)
    open_parts = [(root, np.arange(windows))]
    while open_parts:
        part, places = open_parts.pop()
        if parts[part] is None:
            window[part] = places[0]
            continue
        left, right, order = parts[part]
        before = np.empty(windows, np.int64)
        before[order] = places
        open_parts += [(left, before), (right, before[::-1])]
    return window, totals


def deal_out(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, in as few balanced windows as hold them all."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window, totals = balance(sizes, windows)
        if totals.max(initial=0) <= capacity:
            return window
        windows += 1


class _Packer:
    """Collects fragments of one task and emits packed pieces.

    Pieces much shorter than a window are joined into bundles that stay together,
    so that the number of sizes to balance follows the tokens, not the documents.
    """

    def __init__(self, capacity: int, task: int):
        self.capacity, self.next_id = capacity, task << 33
        self._empty()

    def _empty(self) -> None:
        self.rest: list[tuple] = []
        self.bundle: list[int] = []  # the bundle of each piece
        self.sizes: list[int] = []  # of each bundle
        self.open_bundle = -1
        self.rest_tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> Iterator[tuple]:
        total, window = len(ids), self.capacity
        whole = total - total % window
        for start in range(0, whole, window):
            yield (doc_id, start, window, ids[start:start + window].tobytes(), total, self.next_id,
                   0, window)
            self.next_id += 1
        step = -(-window // CUTS)
        for start in range(whole, total, step):
            part = ids[start:start + step]
            self._keep((doc_id, start, len(part), part.tobytes(), total), len(part))
        if self.rest_tokens >= BATCH_WINDOWS * window or len(self.rest) >= BATCH_PIECES:
            yield from self.flush()

    def _keep(self, piece: tuple, size: int) -> None:
        short = size * BUNDLES < self.capacity
        if short and self.open_bundle >= 0:
            number = self.open_bundle
            self.sizes[number] += size
        else:
            number = len(self.sizes)
            self.sizes.append(size)
        if short:
            self.open_bundle = number if self.sizes[number] * BUNDLES < self.capacity else -1
        self.rest.append(piece)
        self.bundle.append(number)
        self.rest_tokens += size

    def flush(self) -> Iterator[tuple]:
        if not self.rest:
            return
        windows = deal_out(np.array(self.sizes), self.capacity)[self.bundle]
        order = np.argsort(windows, kind="stable")
        filled = np.bincount(windows, weights=[r[2] for r in self.rest]).astype(np.int64)
        last, offset = -1, 0
        for i in order.tolist():
            window = int(windows[i])
            offset = offset if window == last else 0
            yield (*self.rest[i], self.next_id + window, offset, int(filled[window]))
            last, offset = window, offset + self.rest[i][2]
        self.next_id += len(filled)
        self._empty()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all documents into windows of at most ``capacity`` ids.

    Each document is its text's ids followed by ``end_id``; a NULL text counts
    as empty, so it still brings its end id.  Returns one row per piece: the
    document and the piece's ``start``, ``length`` and ``ids`` (little-endian
    32-bit) in it, ``doc_tokens``, and its window's ``sequence_id``, its
    ``offset`` there and the window's ``sequence_length`` before padding.  Rows
    with equal or NULL ids are packed like any others.  No rows give no rows.
    """
    path = ship_file(docs.sparkSession, tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(shipped_path(path))
        packer = _Packer(capacity, TaskContext.get().partitionId())
        for batch in batches:
            names, texts = batch.column(0).to_pylist(), batch.column(1)
            for a, b in text_slices(texts):
                ids, counts = cache.encode(texts[a:b])
                rows, at = [], 0
                for name, count in zip(names[a:b], counts.tolist()):
                    own = np.empty(count + 1, np.uint32)
                    own[:count], own[count] = ids[at:at + count], end_id
                    at += count
                    rows += packer.add(name, own)
                if rows:
                    yield _batch(rows)
        if rows := list(packer.flush()):
            yield _batch(rows)

    columns = docs.select(docs[doc_id].cast("bigint"), docs[text].cast("string"))
    return columns.mapInArrow(pack, PIECES)
