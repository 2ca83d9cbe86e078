"""Text rules of the app: emptiness, JavaScript whitespace, UTF-16 length,
OCR response parsing and the licence-plate rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters JavaScript's \s and String.prototype.trim treat as whitespace,
# written as the body of a Java regex character class (Java's \s lacks most).
JS_WHITESPACE = (r"\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                 r"\x{202F}\x{205F}\x{3000}\x{FEFF}")


def nz(c: Column | str) -> Column:
    """NULL for '' (the app treats an empty string like a missing value)."""
    return F.nullif(F.col(c) if isinstance(c, str) else c, F.lit(""))


def filled(c: Column | str) -> Column:
    """True exactly when the value is neither NULL nor ''."""
    return F.coalesce(nz(c).isNotNull(), F.lit(False))


def js_trim(c: Column | str) -> Column:
    """Strip leading and trailing JavaScript whitespace."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, rf"\A[{JS_WHITESPACE}]+|[{JS_WHITESPACE}]+\z", "")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, as JavaScript's ``length`` counts."""
    col = F.col(c) if isinstance(c, str) else c
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("bigint")


def ocr_text(c: Column | str) -> Column:
    """Text of the first parsed result, '' when the response is missing or unusable.

    ``from_json`` stops reading after the first complete value, so the response is
    parsed as the only element of an array: anything behind it makes the array
    invalid or longer.  Invalid JSON gives NULL instead of failing the job.  The
    results are read as variants, so later ones may have any form.
    """
    col = F.col(c) if isinstance(c, str) else c
    parsed = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<struct<ParsedResults: array<variant>>>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    first = F.get(F.get(parsed, 0)["ParsedResults"], 0)
    text = F.try_variant_get(first, "$.ParsedText", "string")
    return F.when(F.size(parsed) == 1, F.coalesce(text, F.lit(""))).otherwise("")


def license_plate(c: Column | str) -> Column:
    """The app's plate rule on OCR text.

    Delete everything but ASCII letters, digits and whitespace, upper-case, and
    take the leftmost word-bounded run of 2-4 alphanumerics, at most one
    whitespace character and 2-5 alphanumerics.  NULL when nothing matches.
    """
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.upper(F.regexp_replace(col, rf"[^A-Za-z0-9{JS_WHITESPACE}]", ""))
    pattern = rf"\b[A-Z0-9]{{2,4}}[{JS_WHITESPACE}]?[A-Z0-9]{{2,5}}\b"
    return nz(F.regexp_extract(cleaned, pattern, 0))
