"""Quality rules on whole texts, evaluated as Spark expressions only.

``text_measures`` takes a text apart into words, lines and repeated windows;
``RULES`` lists the allowed range of each ratio of these measures.  The table is
compiled into one projection, so a document is read once and never leaves the
JVM, and no rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"\x20\x09-\x0D"  # what separates words
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a window that counts as repeated

# Frequent function words of the languages handled.
STOP_WORDS = {
    "en": "the of and to in a is that it for on with as at by be this are or an not from",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un une du que est pour dans par sur avec au qui ne pas",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
}

# Measure, smallest and largest value of a text that is kept; None: no bound.
RULES = [
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("duplicate_line_ratio", None, 0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.regexp_replace(text, rf"\A[{WHITE}]+|[{WHITE}]+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, f"[{WHITE}]+"))


def _join_hashes(hashes: Column, step: int) -> Column:
    """Hash each value together with the one ``step`` places on."""
    return _let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))


def _window_hashes(words: Column) -> Column:
    """A 64-bit hash of every window of ``WINDOW`` words, built by doubling its width."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    width = 1
    while width < WINDOW:
        hashes = _join_hashes(hashes, width)
        width *= 2
    return F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours; the positions of
    the repeated ones are sorted again and each adds the words up to the next.
    """
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(p: Column) -> Column:
        same = F.filter(p, lambda x, i: (x["h"] == F.get(p, i - 1)["h"])
                        | (x["h"] == F.get(p, i + 1)["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(
                F.get(at, i + 1) - x, F.lit(WINDOW)))),
            F.lit(0).cast("bigint"), lambda total, n: total + n)

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")
                  ).otherwise(_let(_let(placed, repeated), covered))


def _line_counts(text: Column) -> Column:
    """Lines holding a word, and those equal to an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{WHITE}]"))
    return _let(lines, lambda ls: F.struct(
        F.size(ls).cast("bigint").alias("n_lines"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint").alias("n_dup_lines")))


def text_measures(text: Column) -> Column:
    """A struct of counts over a whole text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    stops = F.array(*[F.lit(w) for w in sorted({w for ws in STOP_WORDS.values() for w in ws.split()})])
    counts = _let(_words(text), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.aggregate(words, F.lit(0).cast("bigint"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.size(F.filter(words, lambda w: F.array_contains(stops, F.lower(w)))).cast("bigint")
        .alias("n_stop_words"),
        _let(_window_hashes(words), _repeated_words).alias("n_repeat_words")))
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint")
    return F.struct(counts.alias("words"), symbols.alias("n_symbols"), _line_counts(text).alias("lines"))


def rule_verdict(measures: dict[str, Column], rules=RULES) -> Column:
    """True if every ratio lies in its range; a ratio of an empty text is no offence."""
    verdict = F.lit(True)
    for name, low, high in rules:
        value = measures[name]
        if low is not None:
            verdict = verdict & F.coalesce(value >= low, F.lit(True))
        if high is not None:
            verdict = verdict & F.coalesce(value <= high, F.lit(True))
    return verdict


def apply_quality_rules(docs: DataFrame, text: str = "text", rules=RULES,
                        min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Add a struct column ``quality`` with the counts and verdicts of each text.

    Its fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_stop_words, n_lines``, ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` per cent of them in repeated windows) and
    ``kept`` (not failed, and within every rule).  NULL and empty texts have no
    words and fail.  All rows and columns stay; an existing column ``quality``
    is replaced.
    """
    found = docs.withColumn("quality", text_measures(docs[text].cast("string")))
    m = F.col("quality")
    words, chars, stops, repeats = (m["words"][c] for c in (
        "n_words", "word_chars", "n_stop_words", "n_repeat_words"))
    lines, duplicates = m["lines"]["n_lines"], m["lines"]["n_dup_lines"]
    ratio = {
        "mean_word_chars": F.try_divide(chars, words),
        "symbols_per_word": F.try_divide(m["n_symbols"], words),
        "stop_word_ratio": F.try_divide(stops, words),
        "duplicate_line_ratio": F.try_divide(duplicates, lines),
    }
    failed = (words < min_words) | (100 * repeats > max_repeat_percent * words)
    return found.withColumn("quality", F.struct(
        words.alias("n_words"), chars.alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        duplicates.alias("n_dup_lines"), repeats.alias("n_repeat_words"),
        stops.alias("n_stop_words"), lines.alias("n_lines"), failed.alias("base_failed"),
        (~failed & rule_verdict(ratio, rules)).alias("kept")))
