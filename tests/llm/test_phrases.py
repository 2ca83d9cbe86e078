"""Collocations and the phrase trie against plain Python versions on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from curbwatch.llm import phrases
from curbwatch.llm.phrase_trie import DEAD, PhraseTrie
from tests.llm.builders import ODD_TEXTS, documents


def _expected(rows, least, inside, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    found = []
    for lang, count in counts.items():
        ranked = []
        for phrase, a in count.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(p) > len(phrase) and f >= least and 100 * f >= inside * a
                   and phrase in [p[i:i + len(phrase)] for i in range(len(p) - len(phrase) + 1)]
                   for p, f in count.items()):
                continue
            score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k)
                           for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("trie_phrases", [phrases.TRIE_PHRASES, 8, 0])
def test_collocations_equal_brute_force(spark, trie_phrases):
    rng = random.Random(3)
    words = ["New", "york", "city", "hall", "of", "the", "é", "x!y", " ", "a b"]
    texts = [" ".join(rng.choices(words, [9, 9, 5, 5, 9, 9, 2, 1, 1, 1], k=rng.randint(0, 60))).replace(
        "city hall", "city\thall  ,") for _ in range(120)]
    texts += ["new york city hall of the new york " * 9] * 3
    table = spark.createDataFrame(
        [(rng.choice(["en", "de", None, "und"]), t, 1) for t in texts + ODD_TEXTS],
        "lang string, text string, n int")
    want = _expected([(r.lang, r.text) for r in table.collect()], 6, 80, 25)
    got = phrases.mine_collocations(table, least=6, top=25, trie_phrases=trie_phrases)
    assert sorted(map(tuple, got.collect())) == want
    assert len({r[0] for r in want}) == 3 and max(len(r[2].split(" ")) for r in want) == 4


def test_collocations_of_no_rows_and_of_repeated_rows(spark):
    docs = documents(spark, ["red car", "Red car.", None])
    assert phrases.mine_collocations(docs.limit(0)).count() == 0
    doubled = phrases.mine_collocations(docs.unionByName(docs), least=4).collect()
    assert [tuple(r) for r in doubled] == [("en", 1, "red car", 4, 4, 4, 8, 1_000_000)]


def test_trie_accepts_exactly_its_phrases():
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    held = {(rng.choice(["en", "de"]), rng.choice(vocabulary[:9]), rng.choice(vocabulary)) for _ in range(2500)}
    rows = sorted(held)
    trie = PhraseTrie(pa.array([r[0] for r in rows]), pa.array([f"{a} {b}" for _, a, b in rows]), 2)
    words = np.array([rng.randrange(300) if i % 2 else rng.randrange(9) for i in range(9000)])
    language = np.array([i % 3 for i in range(9000)])
    names = ["en", "de", "xx"]
    state, number = trie.states(pa.array(names), language, pa.array(vocabulary), words)
    text = [vocabulary[w] for w in words]
    found = np.flatnonzero(state != DEAD)
    assert found.tolist() == [i for i in range(9000) if (names[i % 3], *text[i:i + 2]) in held]
    assert 500 < len(found) < 8500
    found = found[found < 8998]
    known = [i for i in found.tolist() if text[i + 2] in trie.words.to_pylist()]
    spoken, phrase = trie.extended(state[known], number[words[[i + 2 for i in known]]])
    assert spoken.to_pylist() == [names[i % 3] for i in known]
    assert phrase.to_pylist() == [" ".join(text[i:i + 3]) for i in known]
