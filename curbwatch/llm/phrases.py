"""Find word sequences that stand together far more often than apart (collocations).

Phrases grow by one word at a time.  A phrase can only be frequent if the phrase
without its last word and the one without its first word are frequent too.  The
frequent phrases of the level before are broadcast as a double-array trie; all
positions of a batch of texts advance through it together, and only positions
where both shorter phrases are accepted count as candidates.  Every task counts
the states it reaches, and Spark sums the counts.

The trie is only broadcast while its phrases stay within ``TRIE_PHRASES``.
Beyond that a level counts every phrase of its length: more rows travel, and the
result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.llm.phrase_trie import DEAD, PhraseTrie
from curbwatch.llm.word_cache import free_word_caches, text_slices
from curbwatch.llm.words import WordCutter
from curbwatch.session import shared_dir

TRIE_PHRASES = 2_000_000  # most phrases broadcast at once, about 100 MB
BATCH_BYTES = 3_000_000
UNKNOWN = "und"  # stands for a missing language
ALL_WORDS = ""  # the key under which all words of a language are counted
_CUTTER = WordCutter(" \t", ".,;:!?\n\v\f\r")


def _count_texts(languages: pa.Array, texts: pa.Array, size: int) -> pa.RecordBatch:
    """All phrases of a batch with their counts."""
    words = _CUTTER.cut(texts)
    coded, spoken = pc.dictionary_encode(words.values), pc.dictionary_encode(languages)
    word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    language = spoken.indices.to_numpy(zero_copy_only=False).astype(np.int64)[words.text]
    last = max(len(word) - size + 1, 0)
    at = np.flatnonzero(words.piece[:last] == words.piece[size - 1:size - 1 + last])
    key, found = language[at], at
    for place in range(size):
        _, first, key = np.unique(key * max(len(coded.dictionary), 1) + word[at + place],
                                  return_index=True, return_inverse=True)
        found = at[first]
    parts = [coded.dictionary.take(pa.array(word[found + place])) for place in range(size)]
    phrase, counts = pc.binary_join_element_wise(*parts, " "), np.bincount(key)
    spoken_in = spoken.dictionary.take(pa.array(language[found]))
    if size == 1:
        total = np.bincount(language, minlength=len(spoken.dictionary))
        phrase = pa.concat_arrays([phrase, pa.array([ALL_WORDS] * len(total), pa.string())])
        spoken_in = pa.concat_arrays([spoken_in, spoken.dictionary])
        counts = np.append(counts, total)
    return pa.record_batch([spoken_in, phrase, pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])


def _count_states(languages: pa.Array, texts: pa.Array, trie: PhraseTrie) -> pa.RecordBatch:
    """How often each phrase of the trie goes on with a word that makes another one behind it."""
    words = _CUTTER.cut(texts)
    coded, spoken = pc.dictionary_encode(words.values), pc.dictionary_encode(languages)
    word = coded.indices.to_numpy(zero_copy_only=False)
    language = spoken.indices.to_numpy(zero_copy_only=False)[words.text]
    state, number = trie.states(spoken.dictionary, language, coded.dictionary, word)
    last = max(len(word) - trie.size, 0)
    alive = state != DEAD
    at = np.flatnonzero(alive[:last] & alive[1:last + 1]
                        & (words.piece[:last] == words.piece[trie.size:trie.size + last]))
    key = state[at].astype(np.int64) << 32 | number[word[at + trie.size]]
    keys, counts = np.unique(key, return_counts=True)
    return pa.record_batch([pa.array(keys), pa.array(counts, pa.int64())], names=["key", "n"])


def count_phrases(texts: DataFrame, size: int, least: int, trie: PhraseTrie | None) -> DataFrame:
    """``lang, phrase, n`` of all phrases of ``size`` words found at least ``least`` times.

    With a trie of the frequent phrases one word shorter, other phrases are not
    even counted, and states and word numbers travel instead of texts.  Single
    words also bring the number of all words of a language.
    """
    shared = None if trie is None else texts.sparkSession.sparkContext.broadcast(trie)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_word_caches()
        for batch in batches:
            for a, b in text_slices(batch.column(1), BATCH_BYTES):
                part = batch.column(0)[a:b], batch.column(1)[a:b]
                yield _count_texts(*part, size) if shared is None else _count_states(*part, shared.value)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy(zero_copy_only=False)
            found = shared.value.extended(key >> 32, key & 0xFFFFFFFF)
            yield pa.record_batch([*found, batch.column(1)], names=["lang", "phrase", "n"])

    columns = "lang string, phrase string, n bigint"
    rows = texts.select("lang", "text")
    if trie is None:
        counted = rows.mapInArrow(count, columns).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        return counted.filter((F.col("n") >= least) | (F.col("phrase") == ALL_WORDS))
    counted = rows.mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.filter(F.col("n") >= least).mapInArrow(name, columns)


def frequent_phrases(docs: DataFrame, longest: int, least: int, lang: str = "lang",
                     text: str = "text", trie_phrases: int = TRIE_PHRASES) -> list[DataFrame]:
    """For each length from 1 to ``longest``, the phrases found at least ``least`` times."""
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(docs[lang].cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        docs[text].cast("string").alias("text"))
    levels: list[DataFrame] = []
    trie = None
    for size in range(1, longest + 1):
        levels.append(count_phrases(texts, size, least, trie).checkpoint())
        known = levels[-1].filter(F.col("phrase") != ALL_WORDS)
        trie = None
        if size < longest and known.count() <= trie_phrases:
            table = known.select("lang", "phrase").toArrow().combine_chunks()
            trie = PhraseTrie(*(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c
                                for c in table.columns), size)
    return levels


def _wide(column: str):
    """Counts as decimals: their products may pass 64 bits."""
    return F.col(column).cast("decimal(19,0)")


def rank_collocations(levels: list[DataFrame], inside_percent: int, top: int) -> DataFrame:
    """Score the phrases of two or more words and return each language's best ones.

    ``levels`` is what ``frequent_phrases`` returns.
    """
    everything = reduce(DataFrame.unionByName, levels)
    phrases = reduce(DataFrame.unionByName, levels[1:]).withColumnRenamed("n", "a").withColumn(
        "words", F.split("phrase", " "))

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    # A phrase inside a longer one that is nearly as frequent says nothing of its own.
    size = F.size("words")
    longer = phrases.filter(size > 2).select(
        "lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("length")).select(
        "*", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    covered = longer.select("lang", joined(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy(
        "lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(covered, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * _wide("longer") < inside_percent * _wide("a")))

    cuts = own.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left_part"),
                       joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right_part"))
    for part, count in (("left_part", "l"), ("right_part", "r")):
        cuts = cuts.join(everything.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)),
                         ["lang", part])
    scored = cuts.withColumn("score", F.expr(
        "cast(2000000 * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r) as bigint)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = levels[0].filter(F.col("phrase") == ALL_WORDS).select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase",
                                              "a", "l", "r", "n", "score")


def mine_collocations(docs: DataFrame, longest: int = 4, least: int = 30, inside_percent: int = 80,
                      top: int = 2000, lang: str = "lang", text: str = "text",
                      trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """Each language's ``top`` phrases by how firmly their words belong together.

    Words are what stands between blanks and tabs, A-Z lower-cased; phrases never
    reach over ``.,;:!?`` or a line end.  A phrase is held against its weakest cut:
    its score is two million times its count over the sum of its two parts' counts.
    Phrases inside a longer one at least ``inside_percent`` per cent as frequent go.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of the phrase, of
    its two parts and of all words of the language.  A NULL language counts as
    ``und``; NULL and empty texts hold no words; repeated rows count each time.
    """
    return rank_collocations(frequent_phrases(docs, longest, least, lang, text, trie_phrases),
                             inside_percent, top)
