"""A double-array trie over word numbers that follows many texts' positions at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_TRIES = 16  # places tried together for the children of a state
_ROOT, DEAD = 0, 1


class PhraseTrie:
    """Phrases of ``size`` words each, every one behind its language.

    A state's children stand at ``base[state] + symbol``, and ``parent`` names the
    state that a place belongs to.  A word is written as two symbols, the digits
    of its number, so that children never lie far apart.  Texts that leave the
    trie go to a dead state without children.
    """

    def __init__(self, languages: pa.Array, phrases: pa.Array, size: int):
        coded = pc.dictionary_encode(pc.split_pattern(phrases, " ").flatten())
        self.size, self.words, self.languages = size, coded.dictionary, pc.unique(languages)
        self.digit = max(int(np.ceil(np.sqrt(len(self.words)))), len(self.languages), 1)
        # The last symbol stands for unknown words and languages.
        self.symbols = self.digit + 1
        self.parent = np.full(2 * self.symbols, -1, np.int32)
        self.base = np.zeros(len(self.parent), np.int32)
        self.parent[[_ROOT, DEAD]] = DEAD
        self.base[DEAD] = 2
        self.random = np.random.default_rng(0)
        word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)
        state = self._grow(np.zeros(len(phrases), np.int64), pc.index_in(
            languages, value_set=self.languages).to_numpy(zero_copy_only=False))
        for place in range(size if len(phrases) else 0):
            state = self._grow(state, word[:, place] // self.digit)
            state = self._grow(state, word[:, place] % self.digit)
        self.row_language, self.phrases, self.ends = languages, phrases, state
        self.order = np.argsort(state)
        # The dead state must own no place, and every state's symbols must lie inside.
        self.parent[[_ROOT, DEAD]] = -1
        self._extend(len(self.parent) + self.symbols)

    def _extend(self, places: int) -> None:
        more = places - len(self.parent)
        self.parent = np.append(self.parent, np.full(more, -1, np.int32))
        self.base = np.append(self.base, np.zeros(more, np.int32))

    def _grow(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Add a child for every different pair of state and symbol; returns each row's child."""
        edges, row = np.unique(state * self.symbols + symbol, return_inverse=True)
        owner, code = edges // self.symbols, edges % self.symbols
        start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))[:len(edges)]
        count = np.diff(np.append(start, len(owner)))
        place = np.empty(len(edges), np.int64)
        # Room for all children, half of it left open so that small families soon find a place.
        self._extend(len(self.parent) + 2 * len(edges) + self.symbols)
        for i in np.argsort(-count, kind="stable")[:(count > 1).sum()].tolist():
            own = slice(start[i], start[i] + count[i])
            place[own] = self._settle(int(owner[start[i]]), code[own])
        # A lone child can stand anywhere.
        lone = start[count == 1]
        found = np.flatnonzero(self.parent[self.symbols:] < 0)[:len(lone)] + self.symbols
        place[lone], self.parent[found], self.base[owner[lone]] = found, owner[lone], found - code[lone]
        return place[row]

    def _settle(self, state: int, codes: np.ndarray) -> np.ndarray:
        """Find a base at which all children of a state fall on open places."""
        bases = self.random.integers(2, len(self.parent) - self.symbols, _TRIES)
        fits = (self.parent[bases[:, None] + codes] < 0).all(axis=1)
        if fits.any():
            base = int(bases[fits.argmax()])
        else:
            base = len(self.parent)
            self._extend(base + 64 * self.symbols)
        self.base[state] = base
        self.parent[base + codes] = state
        return base + codes

    def states(self, languages: pa.Array, language: np.ndarray, words: pa.Array,
               word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state that the words from each position on lead to, and each word's number.

        Positions hold numbers into ``languages`` and ``words``.  The state is
        ``DEAD`` where no phrase of the trie begins.
        """
        number = pc.index_in(words, value_set=self.words)
        known = number.is_valid().to_numpy(zero_copy_only=False)
        number = pc.fill_null(number, 0).to_numpy(zero_copy_only=False)
        high, low = (np.append(np.where(known, part, self.digit), self.digit).astype(np.int32)
                     for part in (number // self.digit, number % self.digit))
        first = pc.fill_null(pc.index_in(languages, value_set=self.languages), self.digit).to_numpy(
            zero_copy_only=False).astype(np.int32)
        state = self._step(np.full(len(first), _ROOT, np.int32), first)[language]
        # Behind the last word stand words that no phrase holds.
        ahead = np.append(word, np.full(self.size, len(words)))
        for place in range(self.size):
            own = ahead[place:place + len(word)]
            state = self._step(self._step(state, high[own]), low[own])
        return state, number

    def extended(self, state: np.ndarray, number: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Languages and texts of phrases, each given as a state and the number of one more word."""
        row = pa.array(self.order[np.searchsorted(self.ends, state, sorter=self.order)])
        return self.row_language.take(row), pc.binary_join_element_wise(
            self.phrases.take(row), self.words.take(pa.array(number)), " ")

    def _step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        place = self.base[state] + symbol
        return np.where(self.parent[place] == state, place, np.int32(DEAD))
