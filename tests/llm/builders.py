"""Small made-up tables for the tests of the text preparation operators."""

from __future__ import annotations

import os
import random

SYLLABLES = "the an er ing ed on re ti st ha ou le ly sh ble nd or es".split()


def model_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(rng: random.Random, words: int) -> str:
    """Invented words; two calls practically never share a longer passage."""
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


# Texts that are easy to get wrong.
ODD_TEXTS = [None, "", " ", "\n", "a", "a  b ", " a\n\nb\n", "\tx\r\ny", "don't you'll, 12.5%",
             "x<|endoftext|> y  <|endoftext|>", "a\x1cb \x00 c", "日本語 テキスト。", "▁a ▁ b",
             "\U0001f600 é İSTANBUL straße", "word " * 3000, "z" * 20000]


def documents(spark, texts, first_id: int = 0):
    """A table of documents with columns whose names the operators use themselves."""
    rows = [(first_id + i, text, "en", "s", -1, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, start int, ids string")


def odd_documents(spark):
    """Odd texts, one of them twice under one id and one without an id."""
    return documents(spark, ODD_TEXTS).unionByName(documents(spark, ["a  b "], 5)).unionByName(
        documents(spark, ["no id"]).selectExpr("cast(null as bigint) doc_id", "text", "lang", "source",
                                               "start", "ids"))
