"""The table manifest against a plain Python tree on made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from curbwatch.llm import merkle
from tests.llm.builders import ODD_TEXTS

FIELDS = ["doc_id", "lang", "text"]


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(leaves):
    """The last node, and for every leaf the siblings' digests on each level."""
    proofs, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 8 * 8
            proofs[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 8])))
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [place // 8 for place in at]
    return nodes[0], proofs


def _expected(rows):
    """Each row's leaf, subroot, root and proof."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((own, *_tree([_leaf(r) for r in own])))
    root, tops = _tree([top for _, top, _ in trees])
    return sorted((_leaf(r), subroot, root, proof + top)
                  for (own, subroot, proofs), top in zip(trees, tops) for r, proof in zip(own, proofs))


@pytest.mark.parametrize("digits", [1, 2, 4])
def test_manifest_equals_plain_tree(spark, digits):
    rows = [(i * 7 % 300, "en", f"text {i}") for i in range(300)]
    rows += [(i, "de", t) for i, t in enumerate(ODD_TEXTS)] + [(i, None, "x") for i in range(8)]
    rows += [(5, "é", "alone"), (None, "de", "no id"), (None, "de", None), (3, "de", "again"), (3, "de", "again")]
    rows += [(i, f"l{i}", "many languages") for i in range(9)]
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows],
                                 "doc_id bigint, lang string, text string, proof string, total int")
    found = merkle.build_manifest(docs, FIELDS, digits=digits).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "other", merkle.folded_root(merkle.sha256(F.lit("x")), F.col("proof"))).withColumn(
        "siblings", merkle.proof_digest(F.col("proof"))).collect()
    got = sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found)
    assert got == _expected(rows)
    assert all(r.folded == r.root != r.other for r in found)
    assert all(r.siblings == _hash(*(x for s in r.proof for x in s)) for r in found)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "en", "a")], "doc_id bigint, lang string, text string")
    entry, = merkle.build_manifest(docs, FIELDS, carry=["text"]).collect()
    assert entry.leaf == entry.subroot == entry.root == _leaf((1, "en", "a"))
    assert (entry.proof, entry.text) == ([], "a")
    assert merkle.build_manifest(docs.limit(0), FIELDS).count() == 0
