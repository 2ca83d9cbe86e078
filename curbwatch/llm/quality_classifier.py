"""Score document quality by voting among the nearest labelled documents.

A text becomes counts of hashed byte trigrams and of words that repeat the word
before.  A bounded sample of labelled texts gives the terms' weights and, by a
truncated singular value decomposition, a small latent-semantic space.  The
sample's vectors and labels are broadcast.  Every document is projected into the
space, compared with all of them in blocks, and scored by the labels of its
nearest neighbours, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.word_cache import free_word_caches

TERMS = 2048  # hashed terms; the last one counts repeated words
SAMPLE = 4096  # most labelled documents used
DIMENSIONS = 64
NEIGHBOURS = 25
SHARPNESS = 8.0  # power of the similarity that weights a vote
PRIOR = 0.4  # weight of the sample's share of good documents, which decides if nothing is similar
BLOCK = 1024  # documents compared with the sample at once


def term_counts(text: bytes) -> np.ndarray:
    """Counts of hashed byte trigrams, and of words equal to the word before."""
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(TERMS, np.float32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    counts = np.bincount(code >> 21, minlength=TERMS).astype(np.float32)
    words = text.split()
    counts[TERMS - 1] = sum(map(eq, words, words[1:]))
    return counts


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


class QualityModel:
    """Latent-semantic vectors of labelled texts, and how to project others among them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        """``counts`` has a row of term counts for each label; labels are 0 or 1."""
        self.base_rate = float(labels.mean()) if len(labels) else 0.5
        self.labels = labels.astype(np.float32)
        seen = (counts > 0).sum(axis=0)
        self.weights = np.log((1 + len(counts)) / (1 + seen)).astype(np.float32) + 1
        terms = self._weigh(counts)
        self.center = terms.mean(axis=0) if len(terms) else np.zeros(TERMS, np.float32)
        self.axes = self._axes(terms - self.center)
        self.vectors = self._project(terms)

    def _weigh(self, counts: np.ndarray) -> np.ndarray:
        terms = np.log1p(counts) * self.weights
        size = np.linalg.norm(terms, axis=1, keepdims=True)
        return np.divide(terms, size, out=np.zeros_like(terms), where=size > 0)

    @staticmethod
    def _axes(terms: np.ndarray) -> np.ndarray:
        """Leading right singular vectors, by randomized subspace iteration."""
        if not len(terms):
            return np.zeros((TERMS, DIMENSIONS), np.float32)
        width = min(DIMENSIONS + 16, TERMS)
        basis = np.random.default_rng(0).standard_normal((TERMS, width)).astype(np.float32)
        for _ in range(4):
            basis, _ = np.linalg.qr(terms.T @ (terms @ basis))
        _, _, right = np.linalg.svd(terms @ basis, full_matrices=False)
        return (basis @ right.T)[:, :DIMENSIONS].astype(np.float32)

    def _project(self, terms: np.ndarray) -> np.ndarray:
        vectors = (terms - self.center) @ self.axes
        size = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.divide(vectors, size, out=np.zeros_like(vectors), where=size > 0)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among the nearest labelled documents."""
        if not len(self.labels):
            return np.full(len(counts), self.base_rate)
        near = self._project(self._weigh(counts)) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(near, top, axis=1), 0).astype(np.float64) ** SHARPNESS
        good = (votes * self.labels[top]).sum(axis=1)
        return np.clip((good + PRIOR * self.base_rate) / (votes.sum(axis=1) + PRIOR), 0, 1)


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                      doc_id: str = "doc_id", text: str = "text",
                      label: str = "quality") -> QualityModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Labels that are NULL and documents without a label are not used.  Without any
    labelled document every score is 0.5.
    """
    chosen = labels.filter(labels[label].isin(0, 1) & labels[doc_id].isNotNull()).select(
        labels[doc_id].cast("bigint").alias("labelled"), labels[label].cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_counts(t).astype(np.uint32).tobytes() for t in _texts(batch.column(0))]
            yield pa.record_batch([pa.array(found, pa.binary()), batch.column(1), batch.column(2)],
                                  names=["counts", "label", "labelled"])

    # At most ``sample`` rows are broadcast.
    texts = docs.select(docs[doc_id].cast("bigint").alias("id"), docs[text].cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select(
        "text", "label", "labelled").mapInArrow(
        count, "counts binary, label int, labelled bigint").toPandas().sort_values(
        ["labelled", "label", "counts"])
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint32).reshape(-1, TERMS)
    return QualityModel(counts.astype(np.float32), rows["label"].to_numpy())


def _scorer(model: QualityModel, spark):
    """A column function that scores texts with a broadcast model."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        free_word_caches()
        scores = [np.empty(0)]
        for at in range(0, len(texts), BLOCK):
            counts = [term_counts((t or "").encode()) for t in texts.iloc[at:at + BLOCK]]
            scores.append(shared.value.scores(np.stack(counts)))
        return pd.Series(np.concatenate(scores))

    return score


def score_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``doc_id, score`` of every row: near 1 where good documents are alike, near 0 where bad ones.

    Texts that are NULL or shorter than three bytes score the sample's share of
    good documents.
    """
    score = _scorer(model, docs.sparkSession)
    return docs.select(docs[doc_id].cast("bigint").alias("doc_id"),
                       score(docs[text].cast("string")).alias("score"))


def keep_good_documents(docs: DataFrame, model: QualityModel, least: float,
                        text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, unchanged."""
    return docs.filter(_scorer(model, docs.sparkSession)(docs[text].cast("string")) >= least)
