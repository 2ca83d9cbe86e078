"""Approximate nearest neighbours with one navigable small-world graph per shard.

Vectors are spread over shards of bounded size.  Each shard gets a hierarchical
graph: every level holds a sixteenth of the nodes of the level below, and each
node links to diverse near neighbours among the nodes placed before it and back.
The graph is stored as flat arrays in one row.  A search starts at the top level,
walks down to good starting points, and explores the lowest level with a beam;
whole blocks of queries walk together.  The best hits of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.session import shared_dir

# A shard's limits; a search takes about as long in a large shard as in a small one.
SHARD_ROWS = 32768
SHARD_BYTES = 64 << 20
QUERY_BLOCK = 2048
LINKS = 32  # most links of a node
CANDIDATES = 64  # near nodes considered for links
BEAM = 192  # nodes kept while exploring the lowest level
LEVEL_STEP = 16
COMPARED = 1 << 22  # most similarities held at once while building


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def _diverse(vectors: np.ndarray, near: np.ndarray, close: np.ndarray, links: int) -> np.ndarray:
    """Choose links among candidates sorted by closeness; -1 fills the rest.

    A candidate that is closer to a chosen link than to the node itself adds
    little; such ones only fill places that stay free.
    """
    points = vectors[near]
    between = points @ points.transpose(0, 2, 1)
    rows, width = near.shape
    usable = np.isfinite(close)
    chosen = np.zeros((rows, width), bool)
    blocked = np.full((rows, width), -np.inf, np.float32)
    for c in range(width):
        take = usable[:, c] & (close[:, c] > blocked[:, c]) & (chosen.sum(axis=1) < links)
        chosen[:, c] = take
        blocked = np.where(take[:, None], np.maximum(blocked, between[:, c]), blocked)
    rank = np.where(chosen, 0, np.where(usable, 1, 2)) * width + np.arange(width)
    order = np.argsort(rank, axis=1)[:, :links]
    found = np.take_along_axis(near, order, axis=1)
    return np.where(np.take_along_axis(usable, order, axis=1), found, -1).astype(np.int32)


def _closest(vectors: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes placed before each of the nodes ``first`` to ``last``."""
    close = vectors[first:last] @ vectors[:last].T
    close[np.arange(last) >= np.arange(first, last)[:, None]] = -np.inf
    width = min(CANDIDATES, last)
    near = np.argpartition(-close, width - 1, axis=1)[:, :width]
    order = np.argsort(-np.take_along_axis(close, near, axis=1), axis=1, kind="stable")
    near = np.take_along_axis(near, order, axis=1)
    return near, np.take_along_axis(close, near, axis=1)


def build_level(vectors: np.ndarray, block: int = 512) -> np.ndarray:
    """Links of each node of one level, one row per node; -1 where a row is not full."""
    count = len(vectors)
    step = max(1, min(block, COMPARED // count))
    placed = [_diverse(vectors, *_closest(vectors, a, min(a + step, count)), LINKS // 2)
              for a in range(0, count, step)]
    placed = np.concatenate([np.pad(p, ((0, 0), (0, LINKS // 2 - p.shape[1])), constant_values=-1)
                             for p in placed])
    source, slot = np.nonzero(placed >= 0)
    target = placed[source, slot]
    ends = np.concatenate([source, target]), np.concatenate([target, source])
    close = np.einsum("ij,ij->i", vectors[ends[0]], vectors[ends[1]])
    order = np.lexsort((-close, ends[0]))
    own, other, close = ends[0][order], ends[1][order], close[order]
    place = np.arange(len(own)) - np.searchsorted(own, own)
    keep = place < CANDIDATES
    near = np.zeros((count, CANDIDATES), np.int64)
    sims = np.full((count, CANDIDATES), -np.inf, np.float32)
    near[own[keep], place[keep]], sims[own[keep], place[keep]] = other[keep], close[keep]
    return np.concatenate([_diverse(vectors, near[a:a + block], sims[a:a + block], LINKS)
                           for a in range(0, count, block)])


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Links per level, lowest first; a level's nodes are the first ones of the level below."""
    levels, count = [], len(vectors)
    while True:
        levels.append(build_level(vectors[:count]))
        if count <= LINKS:
            return levels
        count = -(-count // LEVEL_STEP)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray,
          beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Explore one level from ``start`` for all queries at once: nodes and similarities."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True  # where missing links point
    nodes = np.full((len(queries), beam), len(links), np.int64)
    close = np.full((len(queries), beam), -np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    nodes[:, 0], done[:, 0], seen[rows, start] = start, False, True
    close[:, 0] = np.einsum("ij,ij->i", vectors[start], queries)
    while len(active := np.flatnonzero(~done.all(axis=1))):
        best = np.argmax(np.where(done[active], -np.inf, close[active]), axis=1)
        done[active, best] = True
        next_nodes = links[nodes[active, best]].astype(np.int64)
        fresh = ~seen[active[:, None], next_nodes]
        seen[active[:, None], next_nodes] = True
        sims = np.einsum("ijk,ik->ij", vectors[np.where(fresh, next_nodes, 0)], queries[active])
        sims = np.where(fresh, sims, -np.inf)
        all_close = np.concatenate([close[active], sims], axis=1)
        top = np.argpartition(-all_close, beam - 1, axis=1)[:, :beam]
        close[active] = np.take_along_axis(all_close, top, axis=1)
        nodes[active] = np.take_along_axis(
            np.concatenate([nodes[active], next_nodes], axis=1), top, axis=1)
        done[active] = np.take_along_axis(
            np.concatenate([done[active], ~fresh], axis=1), top, axis=1)
    return nodes, close


def search_graph(vectors: np.ndarray, levels: list[np.ndarray], queries: np.ndarray,
                 beam: int = BEAM) -> np.ndarray:
    """Node numbers found near each query; the number of nodes marks unused places."""
    start = np.zeros(len(queries), np.int64)
    for level, links in reversed(list(enumerate(levels))):
        links = np.where(links < 0, len(links), links)
        width = beam if level == 0 else 4
        nodes, close = _walk(vectors, links, queries, start, width)
        start = nodes[np.arange(len(queries)), np.argmax(close, axis=1)]
    return nodes


def usable_vectors(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id, vector`` of rows with an id and a finite vector that is not zero."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = table.select(table[vec_id].cast("bigint").alias("vec_id"),
                        table[embedding].cast("array<float>").alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & vector.isNotNull() & finite
                       & F.exists(vector, lambda x: x != 0)).groupBy("vec_id").agg(
        F.min("vector").alias("vector"))


def build_index(vectors: DataFrame, nearest: int) -> tuple[DataFrame, int]:
    """One row per shard with its ids, vectors and graph; and the number of shards.

    Of equal vectors only the ``nearest + 1`` smallest ids are indexed: no query
    can return more of them, since ties go to smaller ids.
    """
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("vec_id")
    indexed = vectors.withColumn("copy", F.row_number().over(same)).filter(
        F.col("copy") <= nearest + 1).drop("copy").checkpoint()
    rows, numbers = indexed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    shards = max(1, -(-rows // SHARD_ROWS), -(-4 * numbers // SHARD_BYTES))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        vectors = np.stack(group["vector"].to_numpy()).astype(np.float32)
        levels = build_graph(_unit(vectors))
        return pd.DataFrame({
            "size": [group["size"].iloc[0]], "shard": [group["shard"].iloc[0]],
            "ids": [group["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
            "links": [[x.tobytes() for x in levels]]})

    index = indexed.select(
        "vec_id", "vector", F.size("vector").alias("size"), F.xxhash64("vec_id").alias("place"),
        F.pmod(F.xxhash64(F.lit("shard"), "vec_id"), F.lit(shards)).cast("int").alias("shard"))
    return index.groupBy("size", "shard").applyInPandas(
        build, "size int, shard int, ids binary, vectors binary, links array<binary>"
    ).checkpoint(), shards


def nearest_vectors(table: DataFrame, is_query, nearest: int = 5, vec_id: str = "vec_id",
                    embedding: str = "embedding", beam: int = BEAM) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest other vectors found for each query.

    ``is_query`` maps the id column to a condition.  Nearness is the cosine in
    double precision; ties go to the smaller id.  Rows with a NULL id and vectors
    that are NULL, empty, zero or hold NULL or non-finite values take no part.
    Rows with equal ids count once, with the smallest of their vectors.  Vectors
    are only compared with vectors of the same length.
    """
    shared_dir(table.sparkSession)
    vectors = usable_vectors(table, vec_id, embedding).checkpoint()
    index, shards = build_index(vectors, nearest)
    queries = vectors.filter(is_query(F.col("vec_id")))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(group["vector"].to_numpy()).astype(np.float32)
        return pd.DataFrame({"size": [group["size"].iloc[0]], "block": [group["block"].iloc[0]],
                             "query_ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                             "queries": [vectors.tobytes()]})

    packed = queries.select(
        "vec_id", "vector", F.size("vector").alias("size"),
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")).groupBy(
        "size", "block").applyInPandas(
        pack, "size int, block int, query_ids binary, queries binary")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        row = group.iloc[0]
        ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
        vectors, asked = (np.frombuffer(row[c], np.float32).reshape(-1, row["size"])
                          for c in ("vectors", "queries"))
        levels = [np.frombuffer(x, np.int32).reshape(-1, LINKS) for x in row["links"]]
        nodes = search_graph(_unit(vectors), levels, _unit(asked), beam)
        query, slot = np.nonzero(nodes < len(ids))
        node = nodes[query, slot]
        other = ids[node] != query_ids[query]
        query, node = query[other], node[other]
        a, b = asked[query].astype(np.float64), vectors[node].astype(np.float64)
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        order = np.lexsort((ids[node], -score, query))
        query, node, score = query[order], node[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < nearest
        return pd.DataFrame({"query_id": query_ids[query[best]], "vec_id": ids[node[best]],
                             "score": score[best]})

    # Every block of queries visits every shard once.
    visits = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    hits = visits.join(index, ["size", "shard"]).groupBy("size", "shard", "block").applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).filter(
        F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
