"""Find toxic words with a linear-chain conditional random field, and score documents by them.

Only whole documents are labelled, so the words to learn from are labelled first:
a word of a toxic document counts as toxic if it begins like words that toxic
documents hold far more often than others.  The field then learns how strongly
each beginning speaks for a toxic word, and how toxic and ordinary words follow
each other.

Forward and backward messages give every word's probability of being toxic.  A
document's score follows from the sum of these probabilities and its share of
all words; the words that are likely toxic are returned as spans.

Chains are runs of at most ``CHAIN`` words, so that all chains of a batch advance
one word at a time together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.word_cache import free_word_caches, text_slices
from curbwatch.llm.words import WordCutter, Words

SAMPLE = 1500  # most documents learned from for each label
SAMPLE_WORDS = 512  # most words of one document learned from, in runs spread over it
CHAIN = 64
BEGINNINGS = (3, 4, 5, 6, 7, 8)  # bytes of a word that it is known by
HASH_BITS = 20
BATCH_BYTES = 4_000_000
# A telling beginning stands in so many toxic texts and so large a share of them, so many
# times as often as in others, and gains so much likelihood (natural logarithm).
LEAST_TEXTS, LEAST_SHARE, LEAST_RATIO, LEAST_GAIN = 3, 0.01, 9, 10
PENALTY = 0.5  # on squared weights, so that rare words say little
SPAN = 0.5  # least probability of a word reported as toxic

# Words are runs of letters: everything else in ASCII stands between them.
_CUTTER = WordCutter("".join(map(chr, [*range(48), *range(58, 65), *range(91, 97), *range(123, 128)])))


def word_marks(words: pa.StringArray) -> np.ndarray:
    """A row of hashed beginnings for each word; a short word is its own longer beginning."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.append(np.frombuffer(words.buffers()[2] or b"", np.uint8), np.zeros(max(BEGINNINGS), np.uint8))
    size = np.diff(offsets)
    code = np.zeros(len(size), np.uint64)
    marks = np.empty((len(size), len(BEGINNINGS)), np.int32)
    for i in range(max(BEGINNINGS)):
        letter = np.where(i < size, data[offsets[:-1] + i], 0).astype(np.uint64)
        code |= letter << np.uint64(8 * i)
        if i + 1 in BEGINNINGS:
            mixed = (code + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15)
            marks[:, BEGINNINGS.index(i + 1)] = mixed >> np.uint64(64 - HASH_BITS)
    return marks


class Chains:
    """Where each word of a batch stands: its chain, and its place there."""

    def __init__(self, text: np.ndarray):
        first = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.empty(0, int)
        counts = np.diff(np.append(first, len(text)))
        within = np.arange(len(text)) - np.repeat(first, counts)
        self.place = within % CHAIN
        self.chain = np.cumsum(self.place == 0) - 1
        self.size = np.bincount(self.chain) if len(text) else np.empty(0, int)

    def spread(self, values: np.ndarray) -> np.ndarray:
        grid = np.zeros((CHAIN, len(self.size)))
        grid[self.place, self.chain] = values
        return grid


def chain_messages(evidence: np.ndarray, size: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds that reach each word from the words before it (itself included) and from those behind.

    ``evidence`` has a column for each chain: the odds of every word by itself.
    ``steps`` are the weights of steps into, within and out of toxic runs.
    """
    enter, stay, leave = steps
    before, behind = np.empty_like(evidence), np.ones_like(evidence)
    before[:1] = evidence[:1] * enter
    for i in range(1, len(evidence)):
        before[i] = evidence[i] * (enter + stay * before[i - 1]) / (1 + leave * before[i - 1])
    for i in range(len(evidence) - 2, -1, -1):
        ahead = evidence[i + 1] * behind[i + 1]
        behind[i] = np.where(i + 1 < size, (leave + stay * ahead) / (1 + enter * ahead), 1)
    return before, behind


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _odds(weights: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(weights, -30, 30))


def _descend(value: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Minimize by steps scaled with running moments of the gradient (Adam)."""
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        slope = gradient(value)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope * slope - square)
        value = value - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return value


class ToxicityModel:
    """Weights of word beginnings and of steps between words, and of a document's sums."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray, document: np.ndarray):
        self.weights, self.steps, self.document = weights, steps, document

    def word_chances(self, marks: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Every word's probability of being toxic, given its whole chain."""
        if not len(text):
            return np.empty(0)
        chains = Chains(text)
        evidence = self.weights[marks[:, 0]].astype(np.float64)
        for i in range(1, marks.shape[1]):
            evidence += self.weights[marks[:, i]]
        before, behind = chain_messages(chains.spread(_odds(evidence)), chains.size, _odds(self.steps))
        odds = (before * behind)[chains.place, chains.chain]
        return odds / (1 + odds)

    def scores(self, chances: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        return _sigmoid(document_measures(chances, text, texts) @ self.document)


def document_measures(chances: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text: one, and how many toxic words it holds in all and for its length."""
    # Squared, so that many words with a small chance each do not add up.
    toxic = np.bincount(text, weights=chances ** 2, minlength=texts)
    words = np.bincount(text, minlength=texts)
    return np.column_stack([np.ones(texts), np.log1p(toxic), np.log1p(100 * toxic / (words + 20))])


def telling_marks(marks: np.ndarray, word: np.ndarray, text: np.ndarray, toxic: np.ndarray,
                  counted: np.ndarray) -> np.ndarray:
    """Which hashed beginnings toxic texts hold far more often than others.

    ``marks`` has a row for each distinct word; ``word`` and ``text`` say which
    word stands where, and ``counted`` which texts take part.
    """
    once = np.unique(word.astype(np.int64) * len(toxic) + text)
    held = np.unique(marks[once // max(len(toxic), 1)].astype(np.int64) * len(toxic)
                     + (once % max(len(toxic), 1))[:, None])
    mark, owner = held // max(len(toxic), 1), held % max(len(toxic), 1)
    inside = np.bincount(mark[toxic[owner]], minlength=1 << HASH_BITS)
    outside = np.bincount(mark[~toxic[owner]], minlength=1 << HASH_BITS)
    n_toxic, n_other = max((toxic & counted).sum(), 1), max((~toxic & counted).sum(), 1)
    ratio = (inside / n_toxic) / ((outside + 1) / (n_other + 1))
    return (inside >= max(LEAST_TEXTS, LEAST_SHARE * n_toxic)) & (ratio >= LEAST_RATIO) & (
        inside * np.log(np.maximum(ratio, 1)) >= LEAST_GAIN)


def near_copies(words: Words, texts: int) -> np.ndarray:
    """Which texts probably share most of their word triples with an earlier one.

    Words that only copies share would otherwise look telling.  Texts count as
    copies if they agree in the smallest of their triples' hashes for any seed.
    """
    copy = np.zeros(texts, bool)
    coded = pc.dictionary_encode(words.values).indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    if len(coded) < 3:
        return copy
    triple = (coded[:-2] << np.uint64(42)) ^ (coded[1:-1] << np.uint64(21)) ^ coded[2:]
    whole = words.text[:-2] == words.text[2:]
    triple, owner = triple[whole], words.text[:-2][whole]
    first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))[:len(owner)]
    for seed in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93):
        mixed = triple * np.uint64(seed)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(seed)
        if len(first):
            lowest = np.minimum.reduceat(mixed, first)
            _, kept = np.unique(lowest, return_index=True)
            copy[np.delete(owner[first], kept)] = True
    return copy


def train(words: Words, toxic: np.ndarray, stands_for: np.ndarray) -> ToxicityModel:
    """Learn from the words of some texts; each text stands for so many others like it."""
    text, texts = words.text, len(toxic)
    copies = near_copies(words, texts)
    coded = pc.dictionary_encode(words.values)
    word = coded.indices.to_numpy(zero_copy_only=False)
    distinct = word_marks(coded.dictionary)
    own = ~copies[text]
    telling = telling_marks(distinct, word[own], text[own], toxic, ~copies)
    label = telling[distinct].any(axis=1)[word] & toxic[text]
    used, column = np.unique(distinct, return_inverse=True)
    column = column.reshape(distinct.shape)
    chains = Chains(text)
    truth = chains.spread(label) > 0
    linked = np.arange(1, CHAIN)[:, None] < chains.size
    seen = np.array([(~truth[:-1] & truth[1:]).sum() + truth[0].sum(), (truth[:-1] & truth[1:]).sum(),
                     (truth[:-1] & ~truth[1:] & linked).sum()])

    def slope(value: np.ndarray) -> np.ndarray:
        """How the labels' negative log likelihood changes with the weights."""
        steps, weights = _odds(value[:3]), value[3:]
        evidence = chains.spread(_odds(weights[column].sum(axis=1))[word])
        before, behind = chain_messages(evidence, chains.size, steps)
        # The ways to step from a word to the next, against from ordinary to ordinary.
        ahead, past = (evidence * behind)[1:], before[:-1]
        enter, stay, leave = steps[0] * ahead, steps[1] * past * ahead, steps[2] * past
        share = linked / (1 + enter + stay + leave)
        odds = before * behind
        chances = odds / (1 + odds)
        expected = np.array([(w * share).sum() for w in (enter, stay, leave)])
        expected[0] += chances[0].sum()
        wrong = np.bincount(word, weights=chances[chains.place, chains.chain] - label, minlength=len(column))
        by_mark = np.bincount(column.ravel(), weights=np.repeat(wrong, column.shape[1]), minlength=len(used))
        return np.concatenate([expected - seen, by_mark]) + PENALTY * value

    start = np.zeros(3 + len(used))
    start[:2] = -4, -2
    value = _descend(start, slope, 40, 0.2) if len(text) else start
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[used] = value[3:]
    model = ToxicityModel(weights, value[:3], np.zeros(3))
    measures = document_measures(model.word_chances(distinct[word], text), text, texts)
    share = stands_for / max(stands_for.sum(), 1)
    model.document = _descend(np.zeros(3), lambda w: measures.T @ (share * (
        _sigmoid(measures @ w) - toxic)) + 1e-4 * w, 2000, 0.05)
    return model


def _sampled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text reduced to its words, or to runs spread over it if there are many."""
    for batch in batches:
        for a, b in text_slices(batch.column(0), BATCH_BYTES):
            words = _CUTTER.cut(batch.column(0)[a:b])
            edges = np.searchsorted(words.text, np.arange(b - a + 1)).tolist()
            found = []
            for first, last in zip(edges, edges[1:]):
                runs = -(-(last - first) // CHAIN)
                chosen = np.unique(np.linspace(0, runs - 1, min(runs, SAMPLE_WORDS // CHAIN)).astype(int))
                parts = [words.values[first + CHAIN * r:min(last, first + CHAIN * (r + 1))].to_pylist()
                         for r in chosen.tolist()]
                found.append(" ".join(w for part in parts for w in part))
            yield pa.record_batch([pa.array(found, pa.string()), batch.column(1)[a:b], batch.column(2)[a:b]],
                                  names=["words", "label", "labelled"])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, doc_id: str = "doc_id",
                       text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Learn from at most ``sample`` documents of each label (0 and 1), chosen by a hash of their ids.

    Labels that are NULL and documents without a label are not used.  Copies among
    the chosen documents count once.  Without any labelled document every score is 0.5.
    """
    known = labels.filter(labels[label].isin(0, 1) & labels[doc_id].isNotNull()).select(
        labels[doc_id].cast("bigint").alias("labelled"), labels[label].cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = [F.xxhash64("labelled"), "labelled"]
    chosen = known.filter("label = 0").orderBy(*order).limit(sample).unionByName(
        known.filter("label = 1").orderBy(*order).limit(sample))
    texts = docs.select(docs[doc_id].cast("bigint").alias("id"), docs[text].cast("string").alias("text"))
    # At most twice ``sample`` rows are broadcast.
    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select(
        "text", "label", "labelled").mapInArrow(
        _sampled_words, "words string, label int, labelled bigint").toPandas()
    rows = rows.sort_values(["labelled", "label", "words"]).drop_duplicates(["words", "label"])
    toxic = rows["label"].to_numpy() == 1
    stands_for = np.where(toxic, counts.get(1, 0) / max(toxic.sum(), 1), counts.get(0, 0) / max((~toxic).sum(), 1))
    return train(_CUTTER.cut(pa.array(rows["words"], pa.string())), toxic, stands_for)


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``doc_id, score, spans`` of every row's whole text.

    ``score`` is the probability that the document is toxic.  ``spans`` lists its
    likely toxic words: byte offsets ``start, end`` in the UTF-8 text and the
    word's ``chance``.  NULL and empty texts hold no words and get the score of
    such texts.  Rows with equal or NULL ids each get their own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_word_caches()
        model = shared.value
        for batch in batches:
            for a, b in text_slices(batch.column(1), BATCH_BYTES):
                words = _CUTTER.cut(batch.column(1)[a:b])
                chances = model.word_chances(word_marks(words.values), words.text)
                hit = np.flatnonzero(chances >= SPAN)
                edges = np.searchsorted(words.text[hit], np.arange(b - a + 1)).astype(np.int32)
                spans = pa.StructArray.from_arrays(
                    [pa.array(words.start[hit].astype(np.int32)), pa.array(words.end[hit].astype(np.int32)),
                     pa.array(chances[hit])], ["start", "end", "chance"])
                yield pa.record_batch(
                    [batch.column(0)[a:b], pa.array(model.scores(chances, words.text, b - a)),
                     pa.ListArray.from_arrays(pa.array(edges), spans)], names=["doc_id", "score", "spans"])

    return docs.select(docs[doc_id].cast("bigint"), docs[text].cast("string")).mapInArrow(
        score, "doc_id bigint, score double, spans array<struct<start: int, end: int, chance: double>>")
