"""Token counts, token files, packing and piece encoding give exactly the libraries' ids."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Tokenizer

from curbwatch.llm import packing, piece_encoding, range_coder, token_counts, token_files
from tests.llm.builders import documents, model_file, odd_documents, prose


def _ids(name, texts):
    library = Tokenizer.from_file(model_file(name))
    return [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_counts_equal_the_library(spark):
    docs = odd_documents(spark)
    texts = [r.text for r in docs.collect()]
    want = Counter((r.doc_id, len((r.text or "").encode()), len(ids)) for r, ids in zip(
        docs.collect(), _ids("byte_bpe_50k.json", texts)))
    found = token_counts.count_tokens(docs, model_file("byte_bpe_50k.json"))
    assert Counter(tuple(r) for r in found.collect()) == want
    assert token_counts.count_tokens(docs.limit(0), model_file("byte_bpe_50k.json")).count() == 0


def test_token_files_return_every_document_in_order(spark, scratch):
    docs = odd_documents(spark)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    token_files.write_token_files(docs, model_file("byte_bpe_50k.json"), 0, scratch + "/files")
    found = token_files.read_token_files(spark, scratch + "/files").orderBy("start").collect()
    start = 0
    for row, got, ids in zip(rows, found, _ids("byte_bpe_50k.json", [r.text for r in rows]), strict=True):
        stream = np.array([*ids, 0], "<u4").tobytes()
        assert (got.doc_id, got.start, got.n_tokens) == (row.doc_id, start, len(ids) + 1)
        assert bytes(got.ids) == stream and got.ids_crc32 == zlib.crc32(stream)
        start += got.n_tokens
    token_files.write_token_files(docs.limit(0), model_file("byte_bpe_50k.json"), 0, scratch + "/none")
    assert token_files.read_token_files(spark, scratch + "/none").count() == 0


@pytest.mark.parametrize("ids", [
    [], [7], [0] * 9000, list(range(9000)), [3, 1, 4, 1, 5] * 3000,
    np.random.default_rng(1).integers(0, 200_000, 20_000), np.random.default_rng(2).zipf(1.4, 9000) % 50_000])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, np.uint32)
    names, shares = range_coder.id_shares(ids)
    payload, words, sums = range_coder.encode(ids, names, shares)
    assert np.array_equal(range_coder.decode(payload, names, shares, words, sums, len(ids)), ids)
    if len(names) > 1:
        damaged = bytearray(payload)
        damaged[len(damaged) // 2] ^= 64
        with pytest.raises(ValueError, match="damaged"):
            range_coder.decode(bytes(damaged), names, shares, words, sums, len(ids))


def test_packing_keeps_every_id_and_fills_windows(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 900)) for _ in range(1500)]
    docs = documents(spark, texts, 100).unionByName(odd_documents(spark)).coalesce(1)
    pieces = packing.pack_documents(docs, model_file("word_bpe_49k.json"), 1).collect()
    want = Counter()
    rows = docs.collect()
    for row, ids in zip(rows, _ids("word_bpe_49k.json", [r.text for r in rows])):
        want.update((row.doc_id, i, token) for i, token in enumerate([*ids, 1]))
    got, windows = Counter(), {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4")
        assert len(ids) == p.length
        got.update((p.doc_id, p.start + i, token) for i, token in enumerate(ids.tolist()))
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length, p.sequence_length))
    assert got == want
    for places in windows.values():
        end = 0
        for offset, length, size in sorted(places):
            assert offset == end and size <= 2048
            end += length
        assert end == size
    assert got.total() / (2048 * len(windows)) > 0.98
    assert packing.pack_documents(docs.limit(0), model_file("word_bpe_49k.json"), 1).count() == 0


def test_balanced_windows_hold_their_sizes():
    rng = np.random.default_rng(0)
    for count in (1, 2, 50, 400):
        sizes = rng.integers(1, 512, count)
        window = packing.deal_out(sizes, 2048)
        assert np.bincount(window, weights=sizes).max() <= 2048


def test_pieces_equal_the_library_and_tile_the_source(spark):
    docs = odd_documents(spark)
    library = SentencePieceProcessor(model_file=model_file("piece_bpe_32k.model"))
    found = piece_encoding.encode_pieces(docs, model_file("piece_bpe_32k.model")).collect()
    for row, source in zip(found, docs.collect(), strict=True):
        text = source.text or ""
        assert row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids)
        if "▁" not in text:
            data = text.encode()
            assert b"".join(data[a:b] for a, b in zip(row.begins, row.ends)) == data


def test_character_map_normalises_like_the_library():
    library = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=False,
                                      escape_whitespaces=False, remove_extra_whitespaces=False)
    spec = model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    characters = piece_encoding.CharacterMap(spec.precompiled_charsmap)
    for text in ["ＡＢＣ ｶﾞ ﬁ x²", "é Å", "①②", "plain text", "한"]:
        normal, source = characters.normalize(text.encode())
        assert normal.decode() == library.normalize(text)
        assert len(source) == len(normal) + 1 and source[-1] == len(text.encode())


def test_many_empty_texts_are_packed_in_bundles():
    packer = packing._Packer(2048, 0)
    pieces, most = [], 0
    for i in range(300_000):
        pieces += packer.add(i, np.ones(1, np.uint32))
        most = max(most, len(packer.sizes))
    pieces += packer.flush()
    assert sorted(p[0] for p in pieces) == list(range(300_000)) and most <= packing.BATCH_PIECES / 32
    assert len({p[5] for p in pieces}) <= 300_000 / 2048 + 4


def test_long_texts_without_blanks_are_not_tracked_as_words(spark):
    docs = documents(spark, [f"word {i:0>3000} word" for i in range(50)])
    assert token_counts.frequent_words(docs) == ["word"]
