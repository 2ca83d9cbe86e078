"""Judge web pages by their URLs: host and path rules first, then a weighted vocabulary.

The vocabulary is searched with one Aho-Corasick pass over each URL.  A term only
counts where it stands alone between characters that are not letters or digits,
so names that merely contain it stay clear.  One strict term, or several
different soft terms, block a URL.  Forms of one word count once.  Words that
unwanted hosts add to their subject, such as ``free`` or ``win``, are soft terms
too, but only where they are joined to a soft term, as in ``free-bets``.  Two words
written as one, as in ``luckycasino``, count like joined ones if both ends stand alone.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.url_terms import COMPANION_TERMS, SOFT_TERMS, STRICT_TERMS, word_forms

JOINTS = "-_.+"  # characters that join a companion to a soft term
SOFT_LIMIT = 2  # different soft terms that block


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the rules (host, path prefix) that fits, written ``host/path``; else NULL.

    A rule fits its host and every subdomain.
    """
    found = F.lit(None).cast("string")
    for rule_host, rule_path in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.lit(rule_host + rule_path)).otherwise(found)
    return found


COMPANION, SOFT, STRICT = range(3)


def _automaton(strict: list[str], soft: list[str], companions: list[str]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for kind, entries in ((COMPANION, companions), (SOFT, soft), (STRICT, strict)):
        for entry in entries:
            for form in word_forms(entry):
                terms.add_word(form, (len(form), kind, entry))
    terms.make_automaton()
    return terms


def term_hits(url: str, terms: ahocorasick.Automaton) -> tuple[int, int]:
    """Different strict and soft terms that stand alone in a lower-case URL."""
    companions, soft, strict = found = {}, {}, {}
    first_halves, second_halves = [], {}
    for end, (length, kind, entry) in terms.iter(url):
        start, stop = end + 1 - length, end + 1
        opens = start == 0 or not url[start - 1].isalnum()
        closes = not url[stop:stop + 1].isalnum()
        if opens and closes:
            found[kind][start, stop] = entry
        elif opens:
            first_halves.append((stop, kind, entry))
        elif closes:
            second_halves.setdefault(start, []).append((kind, entry))
    starts, ends = {a for a, _ in soft}, {b for _, b in soft}
    counted = set(soft.values()) | {
        entry for (a, b), entry in companions.items()
        if b + 1 in starts and url[b] in JOINTS or a - 1 in ends and url[a - 1] in JOINTS}
    for middle, kind, entry in first_halves:
        for other_kind, other in second_halves.get(middle, ()):
            if max(kind, other_kind) == SOFT:
                counted |= {entry, other}
    return len(set(strict.values())), len(counted)


def judge_urls(pages: DataFrame, block: list[tuple[str, str]], allow: list[tuple[str, str]],
               page_id: str = "page_id", url: str = "url", strict_terms: list[str] = STRICT_TERMS,
               soft_terms: list[str] = SOFT_TERMS, soft_limit: int = SOFT_LIMIT,
               companion_terms: list[str] = COMPANION_TERMS) -> DataFrame:
    """``page_id, host, path, rule, verdict, strict_hits, soft_hits`` for every row.

    ``verdict`` is ``block`` or ``allow``: that of the longest fitting rule, else
    the vocabulary's.  A URL that is NULL or has no ``://`` has an empty host and
    path, which no rule fits; a NULL URL is allowed.  A term may list several forms
    of a word, separated by spaces; plurals are added.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _automaton(strict_terms, soft_terms, companion_terms)
        for batch in batches:
            hits = [term_hits((u or "").lower(), terms) for u in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1),
                                   pa.array([h[0] for h in hits], pa.int32()),
                                   pa.array([h[1] for h in hits], pa.int32())],
                                  names=["page_id", "url", "strict_hits", "soft_hits"])

    found = pages.select(pages[page_id].cast("bigint").alias("page_id"),
                         pages[url].cast("string").alias("url")).mapInArrow(
        search, "page_id bigint, url string, strict_hits int, soft_hits int")
    judged = found.select("page_id", url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path"), "strict_hits", "soft_hits")
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), block + allow))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin([h + p for h, p in block])
                     ).otherwise((F.col("strict_hits") > 0) | (F.col("soft_hits") >= soft_limit))
    return judged.select("page_id", "host", "path", "rule",
                         F.when(blocked, "block").otherwise("allow").alias("verdict"),
                         "strict_hits", "soft_hits")
