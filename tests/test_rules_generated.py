"""Column rules against plain Python versions on generated strings."""

from __future__ import annotations

import datetime
import random
import re

from pyspark.sql import functions as F
from curbwatch.functions.keys import report_key
from curbwatch.functions.text import js_trim, license_plate

# JavaScript's whitespace set, as a Python character class.
JS_WS = "\t\n\x0b\x0c\r \xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
PIECES = ["1AB", "2345", "CZ", "Škoda", "parking", "ß", "-", " - ", " ", "\n", "\r\n", "\xa0",
          "\u2003", "\t", "x", "99", "ABCDE", "12345", "é", "🚗", ".", "_", "a1b2", "\u3000"]


def _plate(text):
    if text is None:
        return None
    cleaned = re.sub(f"[^A-Za-z0-9{JS_WS}]", "", text).upper()
    match = re.search(f"\\b[A-Z0-9]{{2,4}}[{JS_WS}]?[A-Z0-9]{{2,5}}\\b", cleaned, re.ASCII)
    return match.group(0) if match else None


def _texts(seed, count, pieces, max_parts=6):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randint(0, max_parts)))
            for _ in range(count)] + [None]


def test_plate_rule_matches_python(spark):
    texts = _texts(1, 3000, PIECES)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(license_plate("t")).collect()]
    assert got == [_plate(t) for t in texts]


def _key(text):
    if text is not None and re.fullmatch(r"[0-9]+", text):
        return text.lstrip("0") or "0"
    return text


def test_report_key_matches_python(spark):
    texts = _texts(2, 2000, ["0", "00", "7", "12", "a", " ", "-", "\n", "٣", "9007199254740993"], 4)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(report_key("t")).collect()]
    assert got == [_key(t) for t in texts]


def _birthdate(text):
    if text is None or not re.fullmatch(r"[0-9]{2}[^\n\r\u2028\u2029][0-9]{2}[^\n\r\u2028\u2029][0-9]{4}",
                                        text):
        return None
    try:
        return datetime.date(int(text[6:10]), int(text[3:5]), int(text[0:2]))
    except ValueError:
        return None


def test_js_trim_matches_python(spark):
    texts = _texts(4, 2000, ["a", " ", "\t", "\xa0", "\ufeff", "\u2028", "b c", "\u200b", "\x85"], 5)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.nullif(js_trim("t"), F.lit(""))).collect()]

    def trim(t):
        if t is None:
            return None
        return re.sub(f"^[{JS_WS}]+|[{JS_WS}]+$", "", t) or None
    assert got == [trim(t) for t in texts]
