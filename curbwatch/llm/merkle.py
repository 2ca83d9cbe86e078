"""A Merkle tree over a table: one digest for all rows, and a short proof for each.

Rows are ranked within their group, and the digits of the rank (base ``FANOUT``)
say where a row stands in the tree.  Grouping the last digit away collects up to
``FANOUT`` nodes as child structs of their parent; this is repeated, without
another shuffle, within blocks of ``FANOUT ** DIGITS`` rows, which bounds the
nested rows.  The digests of whole blocks, one row each, go through the same
steps until one node per group remains.

Proofs are read off by exploding the nested structs again from the top: every
child takes over its parent's proof and adds the digests of its siblings.  Only
blocks are joined with the proof of their place in the tree, never single rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.operators.ordering import number_rows
from curbwatch.session import shared_dir

FANOUT = 8  # nodes hashed together
DIGITS = 4  # levels rolled up in one block, so at most 4096 rows
_STEP = "array<struct<before: string, after: string>>"


def sha256(text: Column) -> Column:
    """Lowercase hex digest of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """One digest of several values: ``-`` for NULL, else its length in bytes, ``:`` and itself."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return sha256(F.concat(*parts))


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _roll_up(nodes: DataFrame, digits: int) -> DataFrame:
    """Group rows ``part, place, total, digest`` into blocks, nesting children in ``kids``.

    ``total`` is the number of nodes of the part; a level on which the part has a
    single node left passes it on as it is.
    """
    carried = [c for c in nodes.columns if c not in ("part", "place", "total", "digest")]
    digit = [F.expr(f"cast(shiftright(place, {3 * i}) & {FANOUT - 1} as int)").alias(f"digit{i}")
             for i in range(digits)]
    block = F.expr(f"shiftright(place, {3 * digits})").alias("block")
    rows = nodes.select("part", "total", block, *digit, F.struct("digest", *carried).alias("node"))
    # Later groupings keep these two columns, so that none of them shuffles again.
    rows = rows.repartition("part", "block")
    for level in range(digits):
        above = [f"digit{i}" for i in range(level + 1, digits)]
        rows = rows.groupBy("part", "block", *above).agg(
            F.first("total").alias("total"),
            F.sort_array(F.collect_list(F.struct(f"digit{level}", "node"))).alias("kids"))
        rows = rows.withColumn("kids", F.transform("kids", lambda k: k["node"]))
        alone = F.col("total") <= FANOUT ** level
        digest = F.when(alone, F.col("kids")[0]["digest"]).otherwise(sha256(_digests(F.col("kids"))))
        rows = rows.select("part", "block", "total", *above,
                           F.struct(digest.alias("digest"), (~alone).alias("hashed"), "kids").alias("node"))
    return rows


def _unfold(blocks: DataFrame, digits: int) -> DataFrame:
    """The nodes that ``_roll_up`` nested, each with its ``proof`` from there to the top."""
    rows = blocks
    for _ in range(digits):
        others = [c for c in rows.columns if c not in ("node", "proof")]
        rows = rows.select(*others, "proof", "node.hashed", "node.kids",
                           F.posexplode("node.kids").alias("i", "kid"))
        step = F.struct(_digests(F.slice("kids", F.lit(1), F.col("i"))).alias("before"),
                        _digests(F.slice("kids", F.col("i") + 2, F.lit(FANOUT))).alias("after"))
        rows = rows.select(*others, F.col("kid").alias("node"), F.when(
            F.col("hashed"), F.concat(F.array(step), "proof")).otherwise(F.col("proof")).alias("proof"))
    return rows.select(*[c for c in rows.columns if c != "node"], "node.*")


def _prove(nodes: DataFrame, digits: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give every node its proof.

    ``finish`` takes the last node of every part, ``part, digest``, and returns
    ``part`` with that node's own ``proof`` and any further columns.
    """
    blocks = _roll_up(nodes, digits).checkpoint()
    size = FANOUT ** digits
    tops = blocks.select("part", F.col("block").alias("place"), F.expr(
        f"(total + {size - 1}) div {size}").alias("total"), "node.digest")
    if tops.filter("total > 1").isEmpty():
        placed = finish(tops.select("part", "digest")).withColumn("block", F.lit(0).cast("bigint"))
    else:
        placed = _prove(tops.withColumn("block", F.col("place")), digits, finish).drop("digest")
    return _unfold(blocks.drop("total").join(placed, ["part", "block"]).drop("block"), digits)


def build_manifest(docs: DataFrame, fields: list[str], order: str = "doc_id", part: str = "lang",
                   carry: Sequence[str] = (), digits: int = DIGITS) -> DataFrame:
    """One digest for the whole table, and every row's proof that it belongs to it.

    A row's leaf is the digest of its ``fields``.  Each value of ``part`` has its
    own tree over its leaves in ascending ``order``, and the trees' last nodes
    (``subroot``), ordered by ``part``, are the leaves of the tree that ends in
    ``root``.  Returns ``order``, ``leaf, subroot, root, proof`` and the columns
    named in ``carry``.  ``proof`` holds, per level, the digests that stand before
    and after the row's own branch.

    NULLs come first in both orders and are digested as such.  Rows that are equal
    in ``part`` and ``order`` are ordered by their leaf, so that the root does not
    depend on how the table is stored.  No rows give no rows.
    """
    shared_dir(docs.sparkSession)
    leaves = docs.select(docs[part].alias("lang"), docs[order].alias("id"),
                         leaf_digest(*[docs[c] for c in fields]).alias("digest"),
                         F.struct(F.lit(0), *[docs[c] for c in carry]).alias("carried")).checkpoint()
    ranked = number_rows(leaves, [F.asc_nulls_first("lang"), F.asc_nulls_first("id"), F.asc("digest")])
    parts = number_rows(ranked.groupBy("lang").agg(F.min("position").alias("first"), F.count("*").alias("total")),
                        [F.asc_nulls_first("lang")], "part").withColumnRenamed("lang", "name")
    n_parts = parts.count()
    nodes = ranked.join(parts, F.col("lang").eqNullSafe(F.col("name"))).select(
        "part", (F.col("position") - F.col("first")).alias("place"), "total", "digest", "id",
        F.col("digest").alias("leaf"), "carried")

    def whole_table(last: DataFrame) -> DataFrame:
        return last.select("part", F.col("digest").alias("root"), F.array().cast(_STEP).alias("proof"))

    def all_parts(last: DataFrame) -> DataFrame:
        tops = last.select(F.lit(0).cast("bigint").alias("part"), (F.col("part") - 1).alias("place"),
                           F.lit(n_parts).cast("bigint").alias("total"), "digest",
                           F.col("part").alias("own_part"), F.col("digest").alias("subroot"))
        return _prove(tops, digits, whole_table).select(
            F.col("own_part").alias("part"), "subroot", "root", "proof")

    proven = _prove(nodes, digits, all_parts)
    return proven.select(F.col("id").alias(order), "leaf", "subroot", "root", "proof",
                         *[F.col("carried")[c].alias(c) for c in carry])


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; the table's root if both are genuine."""
    return F.aggregate(proof, leaf, lambda digest, step: sha256(
        F.concat(step["before"], digest, step["after"])))


def proof_digest(proof: Column) -> Column:
    """One digest of all sibling digests in a proof."""
    return sha256(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))
