"""Column rules on hand-made edge cases."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from curbwatch.functions import labels
from curbwatch.functions.keys import file_extension, photo_path, report_key
from curbwatch.functions.text import js_trim, license_plate, nz, ocr_text, utf16_length


def _one_column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


OCR_CASES = [
    ('{"ParsedResults":[{"ParsedText":"a"},{"ParsedText":"b"}]}', "a"),
    ('{"ParsedResults":[]}', ""),
    ('{"ParsedResults":[{"ParsedText":null}]}', ""),
    ("{}", ""),
    ("not json", ""),
    (None, ""),
    ("<html><body>502 Bad Gateway</body></html>", ""),
    ('{"ParsedResults": [{"ParsedText": "CZ\\r\\n3S9 2559", "ErrorMessage": ""}', ""),
    ('{"ParsedResults":[{"ParsedText":"a"},5,null,"x"]}', "a"),
    ('{"ParsedResults":[5,{"ParsedText":"a"}]}', ""),
    ('{"ParsedResults":[{"ParsedText":"a"}],"Time":NaN}', ""),
    ('{"ParsedResults":[{"ParsedText":"a"}],"Time":-Infinity}', ""),
    ('{"ParsedResults":[{"ParsedText":"5KL\\u00a03855"}]}', "5KL 3855"),
]


def test_ocr_text(spark):
    got = _one_column(spark, [c[0] for c in OCR_CASES], "string", ocr_text)
    assert got == [c[1] for c in OCR_CASES]


PLATE_CASES = [
    ("1AB 2345", "1AB 2345"), ("1ab-2345", "1AB2345"), ("1AB\n2345", "1AB\n2345"),
    ("1AB\r\n2345", "2345"), ("1AB - 2345", "2345"), ("1AB 2345", "1AB 2345"),
    ("CZ 1AB 2345", "CZ 1AB"), ("Parking 1AB 2345", "PARKING"), ("Škoda 1AB 2345", "KODA 1AB"),
    ("straße", "STRAE"), ("ABC", None), ("ABCDEFGHIJ", None), ("", None), (None, None),
]


def test_license_plate(spark):
    got = _one_column(spark, [c[0] for c in PLATE_CASES], "string", license_plate)
    assert got == [c[1] for c in PLATE_CASES]


PATH_CASES = [
    ("https://h/storage/v1/object/public/report-photos/u/1.jpg", "u/1.jpg"),
    ("https://h/storage/v1/object/public/report-photos/u/a%20b.jpg?t=1", "u/a%20b.jpg?t=1"),
    ("https://h/storage/v1/object/public/report-photos/", None),
    ("https://h/storage/v1/object/public/profile-photos/u/avatar.jpg", None),
    (None, None),
]


def test_photo_path(spark):
    got = _one_column(spark, [c[0] for c in PATH_CASES], "string", photo_path)
    assert got == [c[1] for c in PATH_CASES]


EXT_CASES = [("file:///c/a.b.PNG", "PNG"), ("file:///c/a.", "jpg"), ("", "jpg"),
             ("file:///c/a", "file:///c/a")]


def test_file_extension(spark):
    got = _one_column(spark, [c[0] for c in EXT_CASES], "string", file_extension)
    assert got == [c[1] for c in EXT_CASES]


FIXED_CASES = [(50.0755, "50.0755"), (14.0, "14.0000"), (50.03125, "50.0313"),
               (-50.03125, "-50.0313"), (-0.00001, "-0.0000"), (-0.0, "0.0000"),
               (14.40785, "14.4078"), (1234.5, "1234.5000"), (0.0, "0.0000")]


def test_fixed4(spark):
    got = _one_column(spark, [c[0] for c in FIXED_CASES], "double", labels.fixed4)
    assert got == [c[1] for c in FIXED_CASES]


def test_fixed4_matches_exact_decimal_rounding(spark):
    """Against Python's exact binary-to-decimal rounding, ties away from zero."""
    import decimal
    import random
    rng = random.Random(7)
    values = [round(rng.uniform(-90, 90), 5) for _ in range(3000)]
    values += [k / 32 for k in range(-200, 200, 3)]

    def expected(x):
        q = decimal.Decimal(x).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
        text = f"{abs(q):.4f}"
        return ("-" if x < 0 else "") + text
    got = _one_column(spark, values, "double", labels.fixed4)
    assert got == [expected(v) for v in values]


BIRTH_CASES = [
    ("15-01-1990", datetime.date(1990, 1, 15)), ("15.01.1990", datetime.date(1990, 1, 15)),
    ("15/01/1990", datetime.date(1990, 1, 15)), ("31-02-1990", None), ("1990-01-15", None),
    ("1.1.1990", None), ("15-01-1990\n", None), ("29/02/2000", datetime.date(2000, 2, 29)),
    ("29.02.1900", None), ("", None), (None, None), ("15 01 1990", None),
]


KEY_CASES = [("007", "7"), ("000", "0"), ("00a-1", "00a-1"), (" 12", " 12"),
             ("9007199254740993", "9007199254740993"), ("0", "0"), ("12\n", "12\n")]


def test_report_key(spark):
    got = _one_column(spark, [c[0] for c in KEY_CASES], "string", report_key)
    assert got == [c[1] for c in KEY_CASES]


def test_js_trim_and_empty(spark):
    values = [" a@b.c\t", " 　x﻿", "   ", "", None, "a b"]
    got = _one_column(spark, values, "string", lambda c: nz(js_trim(c)))
    assert got == ["a@b.c", "x", None, None, None, "a b"]


def test_utf16_length(spark):
    values = ["abc", "\U0001F697\U0001F17F", "   ", "ab", "ř"]
    assert _one_column(spark, values, "string", utf16_length) == [3, 4, 3, 2, 1]


def test_time_label_follows_daylight_saving(spark):
    df = spark.sql("SELECT timestamp'2024-01-15 13:05:00' AS t UNION ALL "
                   "SELECT timestamp'2024-07-15 13:05:00' UNION ALL SELECT CAST(NULL AS TIMESTAMP)")
    got = [r[0] for r in df.select(labels.time_label("t")).collect()]
    assert got == ["15. 01. 2024 14:05", "15. 07. 2024 15:05", None]


@pytest.mark.parametrize("parts, expected", [
    (("A", "", None, "B", "B", "C"), "A, B, B, C"),
    ((None, None, "", None, "", None), None),
    (("  ", "S", "City", "Sub", "R", "CZ"), "  , S, City, R, CZ"),
])
def test_address_label(spark, parts, expected):
    df = spark.createDataFrame([parts], "n string, s string, c string, sr string, r string, co string")
    assert df.select(labels.address_label("n", "s", "c", "sr", "r", "co")).first()[0] == expected


def test_plate_of_a_response_with_odd_later_results(spark):
    rows = spark.createDataFrame([('{"ParsedResults":[{"ParsedText":"1AB 2345"},5]}',),
                                  ('{"ParsedResults":[{"ParsedText":"1AB 2345"}],"Time":NaN}',)], "j string")
    assert [r[0] for r in rows.select(license_plate(ocr_text("j"))).collect()] == ["1AB 2345", None]


def test_ocr_text_needs_one_valid_json_object(spark):
    good = '{"ParsedResults": [{"ParsedText": "1AB 2345"}]}'
    cases = {good: "1AB 2345", f"  {good}\n": "1AB 2345", good + " x": "", good + "}": "",
             good + "," + good: "", good.replace('"', "'"): "", "[" + good + "]": "", "{}": "", "": ""}
    from curbwatch.functions.text import ocr_text
    rows = spark.createDataFrame([(k,) for k in cases] + [(None,)], "j string")
    got = {r.j: r.t for r in rows.select("j", ocr_text("j").alias("t")).collect()}
    assert got == {**cases, None: ""}
