"""Encode whole texts with a SentencePiece model, keeping each piece's place in the source.

Texts are normalised first: at every position the longest prefix found in the
model's compiled character map is replaced, and each normalised byte remembers
the source byte it came from.  Pieces tile the normalised text, so their ends
project straight back to source byte offsets.

A byte-pair model whose pieces never continue over a blank encodes every word by
itself.  Each worker encodes a word once with the library and then reuses it.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from curbwatch.llm.word_cache import gather_runs, ship_file, shipped_path, text_slices

BLANK = "▁"  # how pieces write a blank
CACHE_WORDS = 600_000
_RUN_START = re.compile(f"(?<=[^ {BLANK}]) (?=[^ {BLANK}])")


class CharacterMap:
    """The compiled replacement table of a model: a double-array trie over UTF-8 prefixes.

    The format: the trie's size in bytes, its 32-bit units, then the replacement
    strings, each ended by a zero byte.  Of a unit, the low byte is its label,
    bit 8 says that a value follows, and the upper bits give the next offset.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.strings = compiled[4 + size:]

    @staticmethod
    def _next(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest_prefix(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest known prefix of ``text[at:]``."""
        if not self.units:
            return None
        node, found = self._next(self.units[0]), None
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != text[end]:
                break
            node ^= self._next(unit)
            if unit & 0x100:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.strings[found[1]:self.strings.index(b"\0", found[1])]

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source offset."""
        if not self.units:
            return text, np.arange(len(text) + 1)
        out, source, at = [], [], 0
        while at < len(text):
            found = self.longest_prefix(text, at)
            if found is None:
                lead = text[at]
                size = 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = size, text[at:at + size]
                source += range(at, at + size)
            else:
                source += [at] * len(found[1])
            out.append(found[1])
            at += found[0]
        return b"".join(out), np.array([*source, len(text)])


class PieceEncoder:
    """Encodes batches of texts with one model through a cache of words."""

    def __init__(self, path: str):
        self.library = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            model = model_pb2.ModelProto.FromString(file.read())
        spec, pieces = model.normalizer_spec, [p.piece for p in model.pieces]
        if (model.trainer_spec.model_type != model_pb2.TrainerSpec.BPE
                or not model.trainer_spec.byte_fallback or spec.remove_extra_whitespaces
                or not spec.add_dummy_prefix or any(BLANK in p.lstrip(BLANK) for p in pieces)):
            raise ValueError(f"{path}: only byte-pair models with byte fallback that keep white "
                             "space and encode words separately are supported")
        self.characters = CharacterMap(spec.precompiled_charsmap)
        # Normalised bytes behind each id: one for a byte piece, else the piece itself.
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode())
                               for p in model.pieces])
        self.words: dict[str, bytes] = {}

    def word_ids(self, words: list[str]) -> list[bytes]:
        missing = [w for w in words if w not in self.words]
        if missing:
            if len(self.words) + len(missing) > CACHE_WORDS:
                self.words.clear()
                missing = words
            found = self.library.encode(missing, num_threads=1)
            self.words.update(zip(missing, (struct.pack(f"<{len(i)}i", *i) for i in found)))
        return [self.words[w] for w in words]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pieces between single blanks, and how many each text has; empty texts have none."""
        lists = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        pieces = lists.flatten()
        odd = pc.or_(pc.equal(pieces, ""), pc.match_substring(pieces, BLANK)).to_numpy(
            zero_copy_only=False)
        if odd.any():
            plain = lists.to_pylist()
            for row in np.unique(np.repeat(np.arange(len(texts)), counts)[odd]).tolist():
                text = texts[row].as_py()
                plain[row] = _RUN_START.split(text) if text else []
            counts = np.fromiter(map(len, plain), np.int64, len(plain))
            pieces = pa.array([p for words in plain for p in words], pa.string())
        return pieces, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, where each piece begins and ends in its source, ids per text."""
        raw = texts.cast(pa.binary()).to_pylist()
        normal = [self.characters.normalize(t) for t in raw] if self.characters.units else None
        if normal:
            texts = pa.array([n[0].decode() for n in normal], pa.string())
        pieces, counts = self._cut(texts)
        coded = pc.dictionary_encode(pieces)
        ids = self.word_ids(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        out, n_ids = gather_runs(np.frombuffer(b"".join(ids), np.int32), np.cumsum(sizes) - sizes,
                                 sizes, coded.indices.to_numpy(zero_copy_only=False), counts)
        begins, ends, at = np.empty(len(out), np.int32), np.empty(len(out), np.int32), 0
        for row, count in enumerate(n_ids.tolist()):
            source = np.frombuffer(normal[row][0] if normal else raw[row], np.uint8)
            edge = self._source_edges(source, self.sizes[out[at:at + count]])
            edge = normal[row][1][edge] if normal else edge
            begins[at:at + count], ends[at:at + count] = edge[:-1], edge[1:]
            at += count
        return out, begins, ends, n_ids

    @staticmethod
    def _source_edges(text: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Byte offsets in ``text`` between pieces of the given sizes.

        Pieces count three bytes for a blank and three more for the blank the
        model puts before every text.
        """
        edges = np.concatenate([[0], np.cumsum(sizes)]) - 3
        blanks = np.flatnonzero(text == 0x20)
        written = blanks + 2 * np.arange(1, len(blanks) + 1)  # last byte of each written blank
        return np.maximum(edges - 2 * np.searchsorted(written, edges), 0)


_LOADED: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _LOADED:
        _LOADED[path] = PieceEncoder(path)
    return _LOADED[path]


def encode_pieces(docs: DataFrame, model: str, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id, ids, begins, ends, decoded`` of every row's whole text.

    ``ids`` are exactly the library's, without begin or end ids.  ``begins`` and
    ``ends`` are the byte offsets of each piece in the source text; the blank put
    before a text has no width.  ``decoded`` is the library's decoding of the
    ids.  NULL and empty texts have no ids and decode to an empty text.
    """
    path = ship_file(docs.sparkSession, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped_path(path))
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            for a, b in text_slices(texts):
                ids, begins, ends, counts = encoder.encode(texts[a:b])
                edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                whole, cuts = ids.tolist(), edges.tolist()
                decoded = [encoder.library.decode(whole[i:j]) if j > i else ""
                           for i, j in zip(cuts, cuts[1:])]
                lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(x))
                         for x in (ids, begins, ends)]
                yield pa.record_batch([batch.column(0)[a:b], *lists, pa.array(decoded, pa.string())],
                                      names=["doc_id", "ids", "begins", "ends", "decoded"])

    return docs.select(docs[doc_id].cast("bigint"), docs[text].cast("string")).mapInArrow(
        encode, "doc_id bigint, ids array<int>, begins array<int>, ends array<int>, decoded string")
