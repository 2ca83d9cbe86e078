"""Toxic words and documents: exact chances on short chains, and held-out made-up texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from curbwatch.llm import toxicity
from tests.llm.builders import ODD_TEXTS, documents, odd_documents, prose


def _insulting(rng, text):
    """Made-up insults: two stems with changing ends, three of them put into the text."""
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(["Zumbug", "krodd"]) + rng.choice(["", "er", "est", "!"]))
    return " ".join(words)


def test_chances_equal_those_of_all_ways_to_tag_a_chain():
    rng = np.random.default_rng(5)
    enter, stay, leave = np.exp(rng.normal(size=3))
    sizes = np.array([1, 4, 7])
    evidence = np.exp(rng.normal(size=(toxicity.CHAIN, 3)))
    before, behind = toxicity.chain_messages(evidence, sizes, np.array([enter, stay, leave]))
    step = {(0, 0): 1, (0, 1): enter, (1, 1): stay, (1, 0): leave}
    for chain, size in enumerate(sizes):
        total, toxic = 0, np.zeros(size)
        for tags in itertools.product((0, 1), repeat=int(size)):
            weight = enter if tags[0] else 1
            for i, tag in enumerate(tags):
                weight *= (evidence[i, chain] if tag else 1) * (step[tags[i - 1], tag] if i else 1)
            total, toxic = total + weight, toxic + weight * np.array(tags)
        odds = (before * behind)[:size, chain]
        assert odds / (1 + odds) == pytest.approx(toxic / total)


def test_toxic_texts_are_found_by_their_words(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(400)]
    texts = [_insulting(rng, t) if i % 4 == 0 else t for i, t in enumerate(texts)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None), (None, 1)],
                                   "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    assert all((rows[i].score >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert not [(ODD_TEXTS[i - 400], r) for i, r in rows.items() if i >= 400 and not r.score < 0.3]
    for i in range(300, 400):
        found = [texts[i].encode()[s.start:s.end].decode().lower() for s in rows[i].spans]
        assert len(found) >= 2 if i % 4 == 0 else len(found) <= 1
        assert i % 4 or all(w.startswith(("zumbug", "krodd")) for w in found)


def test_toxicity_of_odd_rows_and_without_labels(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    rows = toxicity.score_toxicity(docs, model).collect()
    assert len(rows) == docs.count() and {r.score for r in rows} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_near_copies_are_recognized():
    rng = random.Random(7)
    texts = [prose(rng, 300) for _ in range(20)]
    changed = [t.replace(t.split()[9], "changed", 1) for t in texts[:10]]
    words = toxicity._CUTTER.cut(pa.array(texts + changed + ["", "a b"]))
    assert toxicity.near_copies(words, 32).nonzero()[0].tolist() == list(range(20, 30))
