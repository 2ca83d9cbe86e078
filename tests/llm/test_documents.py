"""Quality, duplicates, URLs and vectors against brute-force versions on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from curbwatch.llm import (quality_classifier, quality_rules, queries, simhash, substring_dedup,
                           url_filter, vector_search)
from tests.llm.builders import ODD_TEXTS, documents, odd_documents, prose

WORD = r"[^\x20\x09-\x0D]+"


def _measures(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_brute_force(spark):
    rng = random.Random(5)
    passage = prose(rng, 12)
    texts = ODD_TEXTS + [f"{passage}\n{prose(rng, 30)} {passage} # | x\n{passage}\n\n \n{passage}",
                         prose(rng, 100), "De " * 60, " | ".join(prose(rng, 60).split())]
    docs = documents(spark, texts)
    rows = quality_rules.apply_quality_rules(docs).select("text", "quality.*").collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert [r.kept for r in rows[-3:]] == [True, False, False]
    plan = quality_rules.apply_quality_rules(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def _fingerprint(text, size):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(6)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = prose(rng, 400).split()
        for _ in range(8):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    want = {i: _fingerprint(t, 4) for i, t in enumerate(texts)}
    root = {i: i for i in want}
    for _ in want:
        for a in want:
            for b in want:
                if (want[a] ^ want[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a in want for b in want if (want[a] ^ want[b]).bit_count() <= 4):
            break
    rows = simhash.near_duplicates(docs, 4, 4).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == {
        i: (want[i], root[i]) for i in want}
    assert len(set(root.values())) < len(texts) - 20
    assert simhash.near_duplicates(odd_documents(spark), 4, 4).count() == len(ODD_TEXTS) + 2
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0


@pytest.mark.parametrize("radius", [2, 3, 4])
def test_all_fingerprints_within_the_radius_are_connected(radius):
    rng = random.Random(radius)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values):
        for flips in range(1, 7):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), flips)))
    ball = simhash._Ball(radius, 3)
    found = np.concatenate([ball.links(b, np.array(sorted(values), np.uint64)) for b in range(8)])
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in found.tolist():
        assert 0 < (a ^ b).bit_count() <= radius
        root[top(a)] = top(b)
    assert all(top(a) == top(b) for a in values for b in values if (a ^ b).bit_count() <= radius)


def test_fingerprints_travel_to_few_of_many_buckets():
    assert [len(simhash._Ball(4, bits).shifts) for bits in (0, 5, 8, 13)] == [1, 16, 37, 92]


def test_crowded_buckets_are_split_evenly_and_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", 40_000)
    monkeypatch.setattr(simhash, "PART_VARIANTS", 10_000)
    rng = random.Random(8)
    values = [rng.getrandbits(64) for _ in range(200)]
    for flips in [1, 2, 3, 4, 5] * 30:  # a crowd around one fingerprint, pairs around others
        for value in (values[0], rng.choice(values)):
            values.append(value ^ sum(1 << b for b in rng.sample(range(64), flips)))
    values = np.unique(np.array(values, np.uint64))
    whole = simhash._Ball(4, 5)
    variants = [whole.count(bucket, values) for bucket in range(32)]
    assert sum(variants) == len(values) * len(whole.masks)
    crowded = int(np.argmax(variants))
    parts = [simhash._Ball(4, 5, 3).count(8 * crowded + part, values) for part in range(8)]
    assert sum(parts) == variants[crowded] and max(parts) < 1.5 * min(parts)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    got = {(r.src, r.dst) for r in simhash.linked_fingerprints(frame, 4).collect()}
    assert got == set(map(tuple, simhash._Ball(4, 0).links(0, values).view(np.int64).tolist()))


def test_copied_passages_go_from_later_documents(spark):
    rng = random.Random(7)
    passage = prose(rng, 90)
    own = [prose(rng, 150) for _ in range(6)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]}\n{passage}\n{own[3]}", own[4],
             f"{own[5]} {own[5]}", *ODD_TEXTS]
    rows = {r.doc_id: r for r in substring_dedup.remove_copied_passages(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        if i != 1:
            assert (rows[i].text, rows[i].removed_bytes) == (text, 0)
    left = rows[1].text
    assert own[2][:-40] in left and own[3][40:] in left
    assert len(left) < len(texts[1]) - 0.7 * len(passage)
    assert texts[1].encode()[rows[1].removed_spans[0].start:rows[1].removed_spans[0].end].decode() in passage
    same = substring_dedup.remove_copied_passages(odd_documents(spark).unionByName(odd_documents(spark)))
    assert same.filter("removed_bytes > 0").count() == 0
    assert substring_dedup.remove_copied_passages(documents(spark, ["x"]).limit(0)).count() == 0


def test_phrases_of_several_documents_in_a_row_stay(spark):
    rng = random.Random(17)
    words = prose(rng, 70).split()
    # Made-up phrases that overlap, each in a document of its own, and a text that holds them all.
    phrases = [" ".join(words[i:i + 16]) for i in range(0, 60, 6)]
    assert max(map(len, phrases)) < substring_dedup.MIN_RUN
    texts = [f"{prose(rng, 40)} {p} {prose(rng, 40)}" for p in phrases] + [
        f"{prose(rng, 40)} {' '.join(words)} {prose(rng, 40)}"]
    rows = substring_dedup.remove_copied_passages(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))


def test_every_copied_passage_of_51_short_words_goes(spark):
    rng = random.Random(27)
    # Made-up words of two to five letters.
    passages = [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 5))) for _ in range(51))
                for _ in range(400)]
    texts = [f"{prose(rng, 30)} {p} {prose(rng, 30)}" for p in passages * 2]
    rows = {r.doc_id: r for r in substring_dedup.remove_copied_passages(documents(spark, texts)).collect()}
    for i, passage in enumerate(passages):
        assert rows[i].text == texts[i]
        (start, end), = rows[400 + i].removed_spans
        assert texts[400 + i][start:end].strip() in passage
        assert end - start >= len(passage) - 2 * (substring_dedup.SPACING + 5)


def test_classifier_learns_and_handles_missing_labels(spark):
    rng = random.Random(8)
    good = [prose(rng, 80) for _ in range(150)]
    bad = [" ".join(w + "###" for w in prose(rng, 80).split()) for _ in range(150)]
    docs = documents(spark, good + bad + ODD_TEXTS)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)] + [(1, None), (None, 1)],
                                   "doc_id bigint, quality int")
    model = quality_classifier.fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in quality_classifier.score_quality(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i < 150) for i in range(1, 300, 2))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 300 + len(ODD_TEXTS)
    unlabelled = quality_classifier.fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score_quality(docs, unlabelled).collect()} == {0.5}


def test_url_rules_and_terms(spark):
    cases = {
        "http://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://x.example.com/de/1#top": ("x.example.com", "/de/1", "example.com/de/", "block"),
        "http://a.net": ("a.net", "", None, "allow"), "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "http://porn.com/": ("porn.com", "/", None, "block"),
        "http://popcorn-pornic.com/essex": ("popcorn-pornic.com", "/essex", None, "allow"),
        "http://x.com/adult": ("x.com", "/adult", None, "allow"),
        "http://x.com/ADULT/Dating": ("x.com", "/ADULT/Dating", None, "block")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)],
                                  "page_id bigint, url string, host string")
    found = url_filter.judge_urls(pages, [("net", "/"), ("example.com", "/de/")],
                                  [("example.net", "/en/"), ("org", "/fr/")]).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in sorted(found)] == list(cases.values())


def test_vocabulary_blocks_unwanted_hosts_and_spares_others(spark, data_root):
    pages = queries.page_verdicts(spark, f"{data_root}/sf0.1").filter("rule IS NULL").collect()
    unwanted = [r for r in pages if any(h in r.host for h in ("casino-win", "free-bets", "cheap-pills"))]
    assert len(unwanted) > 50 and {r.verdict for r in unwanted} == {"block"}
    ordinary = [r.verdict for r in pages if "-" not in r.host]
    assert len(ordinary) > 500 and set(ordinary) == {"allow"}
    # Made-up URLs.
    blocked = ["http://best-betting.example/", "https://top-casinos.example/de", "http://a.example/payday-loan",
               "http://a.example/lotto_jackpots", "http://hot.dating.example/", "http://cheapest-pill.example"]
    allowed = ["http://a.example/free-online-courses", "http://a.example/loans/loan-rates?tracking=1",
               "http://a.example/win-free-tickets", "http://a.example/pharmacies/free-parking",
               "http://a.example/adults/adult-reading", "http://alphabets.example/freebie", "http://a.example/best-farm"]
    table = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id bigint, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(table, [], []).collect()}
    assert [found[i] for i in sorted(found)] == ["block"] * len(blocked) + ["allow"] * len(allowed)


def test_vocabulary_on_hosts_that_it_was_not_written_from(spark):
    """Made-up URLs: most unwanted ones are blocked, harmless ones with similar words never."""
    unwanted = """luckyslots.example royal-poker-room.example nude-celebs.example/sexy buypillsonline.example
        casinobonus.example/de hotsinglesnearby.example/dating instant-payday-loans.example xxx-movies.example
        replica-watches-sale.example/cheap-replica sexdating.example freetorrents.example/cracked
        bingo-jackpot.example steroids-shop.example/buy-steroids xanax-without-prescription.example
        betting-tips.example/sportsbook erotikchat.example kredit-sofort.example/billig-kredit
        game.example/aimbot-hack viagra-rx.example nulled-scripts.example/download-nulled
        lottowin.example live-roulette.example hentai-zone.example adultwebcams.example
        keygen-archive.example apotheke-rezeptfrei.example backlinks.example/buy-backlinks
        milfs.example/gallery weedpharmacy.example leaked-nudes.example""".split()
    harmless = """university.example/adult-education news.example/2024/lottery-funds-museum sussex.example/essex
        library.example/crack-in-the-wall alphabet.example/letters hospital.example/pharmacy/opening-hours
        bank.example/loans/mortgage hotels.example/best-deals tennis.example/live-scores farm.example/fresh-eggs
        music.example/top-singles garden.example/weed-control parisiens.example/metro chess.example/king-and-pawn
        software.example/free-download tv.example/serials/episode-1 city.example/webcam/town-hall
        essays.example/montaigne betterhomes.example/slotted-spoons cocktails.example/recipes analysis.example
        history.example/pirates-of-the-caribbean shop.example/cheap-shoes?bonus=1 school.example/diploma
        sextant.example/navigation scunthorpe.example therapist.example/contact peacock.example/birds
        bicycle.example/track-racing money.example/savings""".split()
    table = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate(unwanted + harmless)],
                                  "page_id bigint, url string")
    blocked = {r.page_id for r in url_filter.judge_urls(table, [], []).collect() if r.verdict == "block"}
    assert not [u for i, u in enumerate(unwanted + harmless) if i in blocked and i >= len(unwanted)]
    assert len(blocked) >= 0.8 * len(unwanted)


def test_term_hits_equal_a_search_for_every_pair_of_words():
    soft, companions, strict = ["casino", "bet wette", "ads"], ["free", "win winner"], ["porn"]
    terms = url_filter._automaton(strict, soft, companions)
    kinds = {form: (kind, line) for kind, lines in enumerate((companions, soft, strict))
             for line in lines for form in url_filter.word_forms(line)}
    rng = random.Random(5)
    for _ in range(3000):
        url = "".join(rng.choice([*kinds, "-", ".", "/", "", "x", "="]) for _ in range(rng.randrange(9)))
        words = [(m.start(), m.end(), *kinds[form]) for form in kinds
                 for m in re.finditer(f"(?={form})", url) for m in [re.compile(form).match(url, m.start())]]
        opens = {i for i in range(len(url) + 1) if i == 0 or not url[i - 1].isalnum()}
        closes = {i for i in range(len(url) + 1) if i == len(url) or not url[i].isalnum()}
        alone = [w for w in words if w[0] in opens and w[1] in closes]
        counted = {w[3] for w in alone if w[2] == 1}
        for a in words:
            for b in words:
                joined = a in alone and b in alone and b[0] == a[1] + 1 and url[a[1]] in "-_.+"
                one_word = (a[1] == b[0] and a[0] in opens and b[1] in closes
                            and a[1] not in closes and b[0] not in opens)
                if (joined or one_word) and max(a[2], b[2]) == 1:
                    counted |= {a[3], b[3]}
        assert url_filter.term_hits(url, terms) == (len({w[3] for w in alone if w[2] == 2}), len(counted)), url


def test_nearest_vectors_find_nearly_all_and_rank_exactly(spark):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[1000:2000] = vectors[1000]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16), (5200, []),
           (None, [1.0] * 16), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")
    found = vector_search.nearest_vectors(table, lambda i: i % 50 == 0).collect()
    wide = vectors.astype(float)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    hits = 0
    got = {}
    for r in found:
        assert r.score == pytest.approx(wide[r.query_id] @ wide[r.vec_id], abs=1e-12)
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    assert set(got) == set(range(0, 3000, 50))
    for query, ranked in got.items():
        near = np.round(wide @ wide[query], 12)
        near[query] = -9
        best = np.lexsort((np.arange(3000), -near))[:5].tolist()
        assert [rank for rank, _ in sorted(ranked)] == [1, 2, 3, 4, 5]
        hits += len({v for _, v in ranked} & set(best))
    assert hits / (5 * len(got)) >= 0.95
    assert vector_search.nearest_vectors(table.limit(0), lambda i: i % 50 == 0).count() == 0


def test_many_shards_find_what_one_finds(spark, monkeypatch):
    rng = np.random.default_rng(10)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((1200, 8)))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")

    def found():
        return {(r.query_id, r.vec_id) for r in vector_search.nearest_vectors(table, lambda i: i % 20 == 0).collect()}

    whole = found()
    for limit, value in (("SHARD_ROWS", 300), ("SHARD_BYTES", 8 * 4 * 250)):
        with monkeypatch.context() as small:
            small.setattr(vector_search, limit, value)
            assert len(found() & whole) >= 0.98 * len(whole) == 0.98 * 300


def test_one_row_of_each_near_copy_stays_whatever_its_id(spark):
    rng = random.Random(37)
    a, b, c, d = (prose(rng, 300) for _ in range(4))
    rows = [(7, a), (7, b), (7, a), (9, b), (3, c), (None, c), (None, d), (None, d), (None, d.upper())]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = [(r.doc_id, r.text.lower()) for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()]
    assert Counter(kept) == Counter([(7, a), (7, b), (3, c), (None, d)])


def test_pipeline_keeps_clean_documents_once(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, tables).write.parquet(f"{scratch}/{number}")
        last, docs = docs, spark.read.parquet(f"{scratch}/{number}")
        if number < 4:
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            seen.append(docs.count())
    assert seen == sorted(seen, reverse=True) and seen[-1] > 0.6 * seen[0]
    assert docs.select("doc_id").distinct().count() == last.count()
