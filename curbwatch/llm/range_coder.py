"""Adaptive context-mixing range coder for token ids.

Every id is predicted three times: order 2 expects the id last seen after the
previous two, order 1 the id last seen after the previous one, and order 0 gives
every id its share of the whole batch.  The three are mixed into one probability,
in which a prediction weighs more each time it was right and less when it was
wrong, and that probability narrows the interval of a range coder.

Ids are coded in blocks.  Orders 1 and 2 start empty in each block and each block
has a checksum, so a block can be read, or found damaged, without the others.
All blocks of a batch advance together, one id at a time, as numpy arrays.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024  # shorter blocks advance more ids at once, but each starts without contexts
SLOTS = 128  # contexts that orders 1 and 2 each remember in a block
SHARE_BITS = 18  # precision of order 0; also the most different ids of a batch
MIX_BITS = 10  # precision of the weights
SURE = 7  # highest confidence of a prediction
# Weight of a prediction in 1/1024: when it is new, and what each step of confidence adds.
NEW_2, STEP_2 = 20, 106
NEW_1, STEP_1 = 6, 24
WORD, LOW_WORD = np.uint64(32), np.uint64(0xFFFFFFFF)
TOTAL_BITS = np.uint64(SHARE_BITS + MIX_BITS)


def id_shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids and their shares, whole numbers from 1 that add up to 2**SHARE_BITS."""
    names, counts = np.unique(ids, return_counts=True)
    if len(names) > 1 << SHARE_BITS:
        raise ValueError(f"more than {1 << SHARE_BITS} different ids in one batch")
    if not len(names):
        return names.astype(np.uint32), counts.astype(np.uint32)
    shares = 1 + counts * ((1 << SHARE_BITS) - len(names)) // len(ids)
    shares[counts.argmax()] += (1 << SHARE_BITS) - shares.sum()
    return names.astype(np.uint32), shares.astype(np.uint32)


class _Blocks:
    """Predictions and range coder intervals of many blocks.

    Ids are numbered by their place in the table of shares.  A context slot holds
    the number it predicts and, in the lowest bits, its confidence.  The first
    row of slots belongs to order 1, the second to order 2.
    """

    def __init__(self, lanes: int, shares: np.ndarray):
        self.share = shares.astype(np.int32)
        self.start = np.cumsum(self.share, dtype=np.int32) - self.share
        self.base = np.arange(2 * lanes).reshape(2, lanes) * SLOTS
        self.slots = np.zeros(2 * lanes * SLOTS, np.int32)
        self.context = np.zeros((2, lanes), np.uint32)
        self.low = np.zeros(lanes, np.uint64)
        self.range = np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)

    def predict(self, n: int) -> None:
        """Look up the contexts of the first ``n`` blocks and weigh their predictions."""
        self.at = self.base[:, :n] + (self.context[:, :n] >> 16 & SLOTS - 1)
        self.held = self.slots.take(self.at)
        self.guess = self.held >> 3
        self.trust = self.held & SURE
        weight_2 = self.trust[1] * STEP_2 + NEW_2
        weights = self.trust[0] * STEP_1 + NEW_1 + weight_2
        # Where the part of each prediction ends, and what order 0 keeps.
        self.end_2, self.end_1 = weight_2 << SHARE_BITS, weights << SHARE_BITS
        self.rest = (1 << MIX_BITS) - weights

    def code(self, n: int, ids: np.ndarray) -> np.ndarray:
        """Narrow the intervals to ``ids`` and learn them; returns the blocks with a word to move."""
        place = ids.astype(np.intp)
        start = self.start.take(place) * self.rest + self.end_1
        size = self.share.take(place) * self.rest
        right = self.guess == ids
        by_1, by_2 = np.flatnonzero(right[0]), np.flatnonzero(right[1])
        start[by_1] = self.end_2[by_1]
        size[by_1] = self.end_1[by_1] - start[by_1]
        start[by_2], size[by_2] = 0, self.end_2[by_2]
        low, width = self.low[:n], self.range[:n]
        unit = width >> TOTAL_BITS
        low += start.astype(np.uint64) * unit
        np.multiply(size.astype(np.uint64), unit, out=width)
        # Right: one step surer.  Wrong: half as sure, and replaced once it is not sure at all.
        surer = self.held + (self.trust < SURE)
        wrong = np.where(self.trust == 0, ids << 3, self.held - (self.trust + 1 >> 1))
        self.slots[self.at] = np.where(right, surer, wrong)
        number = ids.view(np.uint32)
        self.context[1, :n] = (self.context[0, :n] + number) * np.uint32(0x9E3779B1)
        self.context[0, :n] = number * np.uint32(0x85EBCA6B)
        full = np.flatnonzero(width <= LOW_WORD)
        at, wide = low[full], width[full]
        # An interval across two leading words is cut off at the border.
        split = (at >> WORD) != ((at + wide - np.uint64(1)) >> WORD)
        width[full] = np.where(split, LOW_WORD - (at & LOW_WORD) + np.uint64(1), wide)
        return full

    def shift(self, full: np.ndarray) -> None:
        self.low[full] <<= WORD
        self.range[full] <<= WORD


def _sizes(count: int) -> np.ndarray:
    """Ids in each of the blocks that ``count`` ids fill; only the last may be shorter."""
    sizes = np.full(-(-count // BLOCK_IDS), BLOCK_IDS)
    if count % BLOCK_IDS:
        sizes[-1] = count % BLOCK_IDS
    return sizes


def _checksums(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    edges = np.cumsum(sizes).tolist()
    return np.array([zlib.crc32(ids[a:b]) for a, b in zip([0, *edges], edges)], np.uint32)


def encode(ids: np.ndarray, names: np.ndarray, shares: np.ndarray) -> tuple[
        bytes, np.ndarray, np.ndarray]:
    """Code ids with their table of shares: the payload, and each block's words and checksum."""
    ids = np.ascontiguousarray(ids, np.uint32)
    sizes = _sizes(len(ids))
    lanes = len(sizes)
    table = np.zeros(lanes * BLOCK_IDS, np.int32)
    number = np.zeros(int(names[-1]) + 1 if len(names) else 1, np.int32)
    number[names] = np.arange(len(names))
    table[:len(ids)] = number[ids]
    table = np.ascontiguousarray(table.reshape(lanes, BLOCK_IDS).T)
    blocks = _Blocks(lanes, shares)
    words, owners = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]

    def put(full: np.ndarray) -> None:
        words.append((blocks.low[full] >> WORD).astype(np.uint32))
        owners.append(full)
        blocks.shift(full)

    for step in range(sizes.max(initial=0)):
        n = lanes if step < sizes[-1] else lanes - 1
        blocks.predict(n)
        put(blocks.code(n, table[step, :n]))
    for _ in range(2):
        put(np.arange(lanes))
    owner = np.concatenate(owners)
    if lanes <= 1 << 16:
        owner = owner.astype(np.uint16)  # sorts several times faster
    payload = np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes()
    used = np.bincount(owner, minlength=lanes).astype(np.uint32)
    return payload, used, _checksums(ids, sizes)


def decode(payload: bytes, names: np.ndarray, shares: np.ndarray, used: np.ndarray,
           sums: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids of a payload; raises ``ValueError`` for a damaged block."""
    sizes = _sizes(count)
    lanes = len(sizes)
    if lanes != len(used) or 4 * int(used.sum()) != len(payload):
        raise ValueError("damaged token file: the blocks do not fill the payload")
    words = np.concatenate([np.frombuffer(payload, np.uint32), np.zeros(2, np.uint32)]).astype(
        np.uint64)
    at = np.cumsum(used, dtype=np.int64) - used
    blocks = _Blocks(lanes, shares)
    owner = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
    code = (words[at] << WORD) | words[at + 1]
    at += 2
    table = np.zeros((BLOCK_IDS, lanes), np.int32)
    for step in range(sizes.max(initial=0)):
        n = lanes if step < sizes[-1] else lanes - 1
        blocks.predict(n)
        place = ((code[:n] - blocks.low[:n]) // (blocks.range[:n] >> TOTAL_BITS)).astype(np.int32)
        share = np.clip((place - blocks.end_1) // blocks.rest, 0, (1 << SHARE_BITS) - 1)
        ids = np.where(place < blocks.end_1, blocks.guess[0], owner[share])
        ids = np.where(place < blocks.end_2, blocks.guess[1], ids)
        table[step, :n] = ids
        full = blocks.code(n, ids)
        code[full] = (code[full] << WORD) | words[np.minimum(at[full], len(words) - 1)]
        at[full] += 1
        blocks.shift(full)
    ids = names[np.ascontiguousarray(table.T).reshape(-1)[:count]].astype(np.uint32)
    if not np.array_equal(_checksums(ids, sizes), sums):
        raise ValueError("damaged token file: a block does not match its checksum")
    return ids
