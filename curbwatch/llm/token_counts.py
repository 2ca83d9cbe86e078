"""Count the tokens of whole documents without storing any ids.

Words are looked up in two tiers.  The most frequent words of the corpus, found
with a mergeable sketch of bounded size, are broadcast with their token counts
as one Arrow hash table.  A word outside it is encoded once per worker and then
served from the worker's cache.  Words never travel between tasks; only the
sketches do, and they are merged in two steps so that no task gathers one sketch
per input partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.word_cache import (WordCache, cut_words, ship_file, shipped_path, sum_runs,
                                      text_slices, word_cache)

FREQUENT_WORDS = 10_000  # words broadcast with their counts
TRACKED_WORDS = 30_000  # counters in a sketch
TRACKED_BYTES = 64  # longer words are never tracked, which bounds sketches and broadcast
SKETCH_GROUPS = 64  # sketches left after the first merge


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """About the ``FREQUENT_WORDS`` most frequent words between blanks, over all rows.

    The choice only decides which words skip the workers' caches, never a count.
    """
    words = docs.select(F.spark_partition_id().alias("part"), F.col(text).alias("text")).select(
        F.pmod("part", F.lit(SKETCH_GROUPS)).alias("part"),
        F.explode(F.split("text", "[ \n]")).alias("word")).filter(F.octet_length("word") <= TRACKED_BYTES)
    sketches = words.groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("sketch"))
    # Grouped, since a partition without any sketch would fail to merge in a plain aggregate.
    merged = F.expr(f"approx_top_k_combine(sketch, {TRACKED_WORDS})")
    top = sketches.groupBy(F.lit("all").alias("part")).agg(merged.alias("sketch")).select(
        F.expr(f"approx_top_k_estimate(sketch, {FREQUENT_WORDS})").alias("top"))
    found = top.select("top.item").first()
    return sorted(w for w in (found[0] if found else [])
                  if w and not w[0].isspace() and not w[-1].isspace())


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row's whole text.

    Counts are those of the tokenizers library without added special tokens;
    special strings inside a text count as the library takes them.  A NULL or
    empty text has 0 bytes and 0 tokens.  Rows with equal or NULL ids each get
    their own row.
    """
    spark = docs.sparkSession
    docs = docs.select(docs[doc_id].cast("bigint").alias("doc_id"),
                       docs[text].cast("string").alias("text"))
    frequent = frequent_words(docs)
    words, cache = pa.array(frequent, pa.string()), WordCache(tokenizer)
    places = cache.lookup(words, np.ones(len(words), bool))
    lengths = cache.sizes[places]
    table = spark.sparkContext.broadcast((words, lengths))
    path = ship_file(spark, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(shipped_path(path))
        words, lengths = table.value
        for batch in batches:
            texts = batch.column(1)
            for a, b in text_slices(texts):
                pieces, counts, spaced = cut_words(texts[a:b])
                place = pc.fill_null(pc.index_in(pieces, value_set=words), -1).to_numpy()
                known = (place >= 0) & spaced
                tokens = np.zeros(len(pieces), np.int64)
                tokens[known] = lengths[place[known]]
                rest = np.flatnonzero(~known)
                word = cache.lookup(pieces.take(pa.array(rest)), spaced[rest])
                tokens[rest] = cache.sizes[word]
                size = pc.fill_null(pc.binary_length(texts[a:b]), 0).cast(pa.int64())
                yield pa.record_batch([batch.column(0)[a:b], size, pa.array(sum_runs(tokens, counts))],
                                      names=["doc_id", "n_bytes", "n_tokens"])

    return docs.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
