"""Exact token ids of whole texts through a per-worker cache of word ids.

A subword tokenizer cuts a text into words first and then encodes every word on
its own, so a word's ids never depend on its neighbours.  Texts repeat words far
more often than they introduce new ones; here each distinct word is encoded once
per worker, and whole batches of texts are put together from the cached ids with
array operations.  The ids are those of the tokenizers library.

Texts are only cut where every supported tokenizer cuts too: at a single blank
or a single newline between two characters that are not white space.  Text with
other white space (runs, tabs, ends) stays in one piece there and reaches the
library as it is.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles
from tokenizers import Tokenizer

# Words kept per worker (roughly 200 bytes each) before the cache starts anew.
CACHE_WORDS = 600_000
# Characters of text handled at a time, which bounds the arrays of a batch.
BATCH_CHARS = 6_000_000

_SAFE_BLANK = re.compile(r"(?<=\S) (?=\S)")
_PUNCTUATION = ".,"
# Words of these letters only are one word to every tokenizer and need no normalising.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_WORD_END = "\0"  # stands for a vocabulary's end-of-word mark; plain words never hold it


def text_slices(texts: pa.Array, limit: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` holding about ``limit`` bytes each, at least one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - 1) // limit
    cuts = np.flatnonzero(np.diff(part)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts where tokenizers cut: the pieces, pieces per text, and which follow a blank.

    NULL counts as an empty text.  A piece that follows a blank stands for the
    blank and itself.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.split_pattern(pc.replace_substring(texts, "\n", " \n "), " ")
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    pieces = lists.flatten()
    odd = _odd_pieces(pieces)
    if odd.any():
        owner = np.unique(np.repeat(np.arange(len(texts)), counts)[odd])
        plain = lists.to_pylist()
        for row in owner.tolist():
            plain[row] = _SAFE_BLANK.split(texts[row].as_py())
        lists = pa.array(plain, pa.list_(pa.string()))
        counts = np.fromiter(map(len, plain), np.int64, len(plain))
        pieces = lists.flatten()
    first = np.zeros(len(pieces), bool)
    starts = np.cumsum(counts) - counts
    first[starts[counts > 0]] = True
    newline = pc.equal(pieces, "\n").to_numpy(zero_copy_only=False)
    spaced = ~(first | newline)
    spaced[1:] &= ~newline[:-1]
    return pieces, counts, spaced


def _odd_pieces(pieces: pa.Array) -> np.ndarray:
    """Pieces cut next to other white space: their texts must be cut more carefully."""
    bare = pc.not_equal(pc.utf8_trim_whitespace(pieces), pieces)
    odd = pc.or_(pc.equal(pieces, ""), pc.and_(bare, pc.not_equal(pieces, "\n")))
    return odd.to_numpy(zero_copy_only=False)


def merge_table(vocabulary: dict[str, int], end: str) -> tiktoken.Encoding:
    """A byte-pair vocabulary in the form that tiktoken merges several times faster.

    Vocabularies write bytes as printable characters: those of Latin-1 that print
    stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable}
    byte |= {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(printable)))}
    ranks: dict[bytes, int] = {}
    for token, number in vocabulary.items():
        ends = bool(end) and token.endswith(end)
        word = token[:-len(end)] if ends else token
        if word and all(c in byte for c in word):
            ranks.setdefault(bytes(byte[c] for c in word) + _WORD_END.encode() * ends, number)
    return tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})


class WordCache:
    """Encodes batches of texts with a tokenizers file, word by word."""

    def __init__(self, path: str, cache_words: int = CACHE_WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"].get("type") != "BPE" or spec.get("post_processor"):
            raise ValueError(f"{path} is not a plain byte-pair tokenizer")
        # Tokenizers that drop white space give a word the same ids wherever it stands.
        self.keeps_blanks = not self.tokenizer.encode("a a", add_special_tokens=False).ids == (
            2 * self.tokenizer.encode("a", add_special_tokens=False).ids)
        end = spec["model"].get("end_of_word_suffix") or ""
        self.merges = merge_table(spec["model"]["vocab"], end)
        self.prepare = self._prepare_words(end)
        self.cache_words = cache_words
        self.stops = {c: array("I", self.tokenizer.encode(c, add_special_tokens=False).ids).tobytes()
                      for c in _PUNCTUATION}
        self._forget()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that are not cached: plain ones by the merge table, others by the library.

        A full stop or comma behind a plain word is a word of its own.
        """
        merge, prepare, plain = self.merges.encode_ordinary, self.prepare, _PLAIN_WORD.fullmatch
        found: list[bytes] = [b""] * len(words)
        others = []
        for i, word in enumerate(words):
            if plain(word):
                found[i] = array("I", merge(prepare(word))).tobytes()
            elif word[-1:] in self.stops and plain(word[:-1]):
                found[i] = array("I", merge(prepare(word[:-1]))).tobytes() + self.stops[word[-1]]
            else:
                others.append(i)
        ids = self.tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)
        for i, encoding in zip(others, ids):
            found[i] = array("I", encoding.ids).tobytes()
        return found

    def _prepare_words(self, end: str) -> Callable[[str], str]:
        """How a plain word is written in the merge table: its case, and the mark at its end."""
        encode = self.tokenizer.encode
        lower = encode("A", add_special_tokens=False).ids == encode("a", add_special_tokens=False).ids
        if not end:
            return str.lower if lower else str
        # Such vocabularies drop blanks.
        if lower:
            return lambda word: word.strip().lower() + _WORD_END
        return lambda word: word.strip() + _WORD_END

    def _forget(self) -> None:
        self.words = pa.array([], pa.string())
        self.starts, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of some distinct words stands in the cache; unknown ones are added."""
        found = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy().astype(np.int64)
        missing = np.flatnonzero(found < 0)
        if not len(missing):
            return found
        if len(self.words) and len(self.words) + len(missing) > self.cache_words:
            self._forget()
            return self.places(words)
        new = words.take(pa.array(missing))
        ids = self._encode_words(new.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        found[missing] = len(self.words) + np.arange(len(missing))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])
        self.words = pa.concat_arrays([self.words, new])
        return found

    def lookup(self, pieces: pa.Array, spaced: np.ndarray) -> np.ndarray:
        """Where the word of each piece stands in the cache."""
        coded = pc.dictionary_encode(pieces)
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        distinct = coded.dictionary
        if self.keeps_blanks:
            codes += len(distinct) * spaced
        used = np.zeros(2 * len(distinct), bool)
        used[codes] = True
        bare, led = (np.flatnonzero(u) for u in (used[:len(distinct)], used[len(distinct):]))
        words = pa.concat_arrays([distinct.take(pa.array(bare)), pc.binary_join_element_wise(
            " ", distinct.take(pa.array(led)), "")])
        place = np.zeros(2 * len(distinct), np.int64)
        place[np.concatenate([bare, len(distinct) + led])] = self.places(words)
        return place[codes]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        pieces, counts, spaced = cut_words(texts)
        word = self.lookup(pieces, spaced)
        return gather_runs(self.ids, self.starts, self.sizes, word, counts)


def sum_runs(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of ``values`` holding ``counts`` values each."""
    totals = np.concatenate([[0], np.cumsum(values)])
    return np.diff(totals[np.concatenate([[0], np.cumsum(counts)])])


def gather_runs(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, chosen: np.ndarray,
                counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the chosen runs of ``flat``; also sum their sizes over groups of ``counts``."""
    size = sizes[chosen]
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    out = flat[np.repeat(starts[chosen] - (ends - size), size) + np.arange(total)]
    return out, sum_runs(size, counts)


_LOADED: dict[str, WordCache] = {}


def shipped_path(path: str) -> str:
    """Where a task finds a file the job shipped with ``addFile``, else the path itself."""
    name = path.rsplit("/", 1)[-1]
    try:
        return SparkFiles.get(name)
    except Exception:
        return path


def word_cache(path: str) -> WordCache:
    """This worker's cache for a tokenizer file; it outlives single tasks."""
    if path not in _LOADED:
        _LOADED[path] = WordCache(path)
    return _LOADED[path]


def free_word_caches() -> None:
    """Drop the words and tokenizers that earlier jobs left in this worker.

    Workers outlive jobs; operators that need the memory for something else call
    this at the start of a task.
    """
    if _LOADED:
        _LOADED.clear()
        pa.default_memory_pool().release_unused()


def ship_file(spark, path: str) -> str:
    """Send a local model file to every executor once; tasks find it by ``shipped_path``."""
    if path.rsplit("/", 1)[-1] not in {f.rsplit("/", 1)[-1] for f in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(path)
    return path
