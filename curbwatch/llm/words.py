"""Cut batches of texts into words with array operations on their UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += ord("a") - ord("A")


@dataclass
class Words:
    """The words of a batch of texts, in order, with A-Z lower-cased."""

    values: pa.StringArray
    text: np.ndarray  # the text each word stands in
    piece: np.ndarray  # words of equal pieces have no piece end between them
    start: np.ndarray  # byte offset in the text
    end: np.ndarray


class WordCutter:
    """Cuts at single-byte characters: ``blanks`` end a word, ``ends`` a word and its piece."""

    def __init__(self, blanks: str, ends: str = ""):
        self.parts = np.zeros(256, np.uint8)
        self.parts[list(blanks.encode())] = 1
        self.parts[list(ends.encode())] = 2

    def cut(self, texts: pa.Array) -> Words:
        """The words of string ``texts``; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
        edges = edges.astype(np.int64)
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer or b"", np.uint8)[edges[0]:edges[-1]]
        edges = edges - edges[0]
        kind = self.parts[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == 0
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        border = edges[1:-1]
        border = border[(border > 0) & (border < len(data))]
        begins[border] = inside[1:-1][border]
        stops[border - 1] = inside[1:-1][border - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        owner = np.searchsorted(edges, start, side="right") - 1
        offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
        letters = _LOWER[data[inside[1:-1]]]
        values = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(letters))
        piece = np.searchsorted(np.flatnonzero(kind == 2), start) + owner
        return Words(values, owner, piece, start - edges[owner], end - edges[owner])
