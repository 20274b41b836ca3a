"""Approximate nearest neighbours with a robust-pruned directed graph per shard.

Every vector is in one shard. There, greedy searches from a central vector propose
neighbours for each vector, and pruning with a relaxed distance keeps edges in
different directions, some of them long. A beam search walks the graph of each
shard for a block of queries at once. Equal vectors are indexed once. A shard's
index and its queries meet in a task by their keys, so neither is held elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from abode.llm.store import written

SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
# A task searches a shard for about this many queries; more queries take further tasks.
TASK_QUERIES = 16 * BLOCK_QUERIES
DEGREE = 32
RELAXED = 1.2


def beam_search(x: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest vectors found for each query, nearest first, and their squared distances; -1 where there are fewer."""
    rows = np.arange(len(queries))
    found = np.full((len(rows), width), -1, np.int64)
    far = np.full((len(rows), width), np.inf, np.float32)
    done = np.zeros((len(rows), width), bool)
    seen = np.zeros((len(rows), len(x)), bool)
    found[:, 0], seen[:, entry] = entry, True
    far[:, 0] = ((queries - x[entry]) ** 2).sum(axis=1)
    live = rows
    while True:
        open_ = ~done[live] & (found[live] >= 0)
        go = open_.any(axis=1)
        live, first = live[go], open_[go].argmax(axis=1)
        if not len(live):
            return found, far
        done[live, first] = True
        near = graph[found[live, first]]
        r, c = np.nonzero((near >= 0) & ~seen[live[:, None], near])
        at = near[r, c]
        seen[live[r], at] = True
        away = np.full(near.shape, np.inf, np.float32)
        away[r, c] = ((x[at] - queries[live[r]]) ** 2).sum(axis=1)
        near = np.where(np.isinf(away), -1, near)
        every = np.concatenate((far[live], away), axis=1)
        order = np.argsort(every, axis=1, kind="stable")[:, :width]
        far[live] = np.take_along_axis(every, order, axis=1)
        found[live] = np.take_along_axis(np.concatenate((found[live], near), axis=1), order, axis=1)
        done[live] = np.take_along_axis(np.concatenate((done[live], np.zeros(near.shape, bool)), axis=1), order, axis=1)


def _pruned(x: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """At most DEGREE of the candidates ``near`` for each vector in ``own``: a candidate goes if a kept one is much nearer to it."""
    away = ((x[near] - x[own][:, None]) ** 2).sum(axis=2)
    away[(near < 0) | (near == own[:, None])] = np.inf
    order = np.argsort(away, axis=1)
    near, away = np.take_along_axis(near, order, axis=1), np.take_along_axis(away, order, axis=1)
    there = x[near]
    out = np.full((len(own), DEGREE), -1, np.int64)
    rows = np.arange(len(own))
    for i in range(DEGREE):
        free = np.isfinite(away)
        some = free.any(axis=1)
        if not some.any():
            break
        best = free.argmax(axis=1)
        out[some, i] = near[rows, best][some]
        between = ((there - there[rows, best][:, None]) ** 2).sum(axis=2)
        away[RELAXED**2 * between <= away] = np.inf
        away[rows, best] = np.inf
    return out


def build_graph(x: np.ndarray, width: int = 64, batch: int = 512, seed: int = 11) -> tuple[np.ndarray, int]:
    """Neighbours of each vector (-1 where there are fewer than DEGREE) and the vector where searches begin."""
    rng = np.random.default_rng(seed)
    n = len(x)
    entry = int(((x - x.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.full((n, DEGREE), -1, np.int64)
    graph[:, : DEGREE // 2] = rng.integers(0, n, (n, DEGREE // 2))
    for own in np.array_split(rng.permutation(n), -(-n // batch)):
        found, _ = beam_search(x, graph, entry, x[own], width)
        graph[own] = _pruned(x, own, np.concatenate((found, graph[own]), axis=1))
        to, back = graph[own].ravel(), np.repeat(own, DEGREE)
        to, back = to[to >= 0], back[to >= 0]
        order = np.argsort(to, kind="stable")
        to, back = to[order], back[order]
        target, first, more = np.unique(to, return_index=True, return_counts=True)
        extra = np.full((len(target), more.max(initial=0)), -1, np.int64)
        extra[np.repeat(np.arange(len(target)), more), np.arange(len(to)) - np.repeat(first, more)] = back
        for part in np.array_split(np.arange(len(target)), -(-len(target) // batch)) if len(target) else ():
            graph[target[part]] = _pruned(x, target[part], np.concatenate((graph[target[part]], extra[part]), axis=1))
    return graph, entry


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _index(table: pa.Table) -> pa.Table:
    x = _matrix(table.column("vector"))
    graph, entry = build_graph(x.astype(np.float32))
    return pa.table(
        {
            "shard": table.column("shard").slice(0, 1),
            "entry": pa.array([entry]),
            "ids": pa.array([table.column("node").to_numpy().tobytes()], pa.binary()),
            "vectors": pa.array([x.astype("<f8").tobytes()], pa.binary()),
            "graph": pa.array([graph.astype("<i4").tobytes()], pa.binary()),
        }
    )


def _searched(k: int, width: int):
    def run(index: pa.Table, asked: pa.Table) -> pa.Table:
        none = pa.table({"query_id": np.zeros(0, np.int64), "node": np.zeros(0, np.int64), "score": np.zeros(0)})
        if not index.num_rows or not asked.num_rows:
            return none
        row = index.to_pylist()[0]
        ids = np.frombuffer(row["ids"], np.int64)
        x = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
        graph = np.frombuffer(row["graph"], "<i4").astype(np.int64).reshape(len(ids), -1)
        near = x.astype(np.float32)
        parts = [none]
        for first in range(0, asked.num_rows, BLOCK_QUERIES):
            block = asked.slice(first, BLOCK_QUERIES)
            query, vectors = block.column("vec_id").to_numpy(), _matrix(block.column("vector"))
            found, _ = beam_search(near, graph, row["entry"], vectors.astype(np.float32), max(width, k))
            r, c = np.nonzero(found[:, :k] >= 0)
            at = found[r, c]
            score = np.sqrt(((x[at] - vectors[r]) ** 2).sum(axis=1))
            parts.append(pa.table({"query_id": query[r], "node": ids[at], "score": score}))
        return pa.concat_tables(parts)

    return run


def usable(vector: str) -> Column:
    """Whether a vector is finite in all components and not zero."""
    good = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, width: int = 160) -> DataFrame:
    """The k nearest of ``vectors`` for each query, by Euclidean distance, found by beam search.

    Both have ``vec_id`` (long) and ``vector`` (array of float or double). A
    query's own vec_id is no candidate. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the exact distance, in double precision); ties go to
    the smaller vec_id. Rows without vec_id, with an unusable vector (see
    ``usable``) or one of another than the most frequent length take no part.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull() & usable("vector")).select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length = lengths[0]["length"] if lengths else 0
    vectors = vectors.where(F.size("vector") == length)
    same = Window.partitionBy("vector").orderBy("vec_id")
    # Of equal vectors no more than k can be among a query's nearest, besides the query itself.
    copies = written(
        vectors.distinct().withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
        .withColumn("node", F.min("vec_id").over(same)), "copies"
    )
    distinct = copies.where("nth = 1")
    shards = -(-distinct.count() // SHARD_VECTORS) or 1
    shard = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int")
    index = written(
        distinct.select("node", "vector", shard.alias("shard")).groupBy("shard")
        .applyInArrow(_index, "shard int, entry long, ids binary, vectors binary, graph binary"), "index"
    )
    asked = queries.where(F.col("vec_id").isNotNull() & usable("vector")).select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    asked = asked.where(F.size("vector") == length).dropDuplicates(["vec_id"])
    parts = -(-asked.count() // TASK_QUERIES) or 1
    every_shard, every_part = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (shards, parts))
    sent = asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn("shard", every_shard)
    found = (
        index.withColumn("part", every_part).groupBy("shard", "part").cogroup(sent.groupBy("shard", "part"))
        .applyInArrow(_searched(k + 1, width), "query_id long, node long, score double")
    )
    # A node is the smallest vec_id of its copies, so the k + 1 first nodes hold all of a query's nearest besides itself.
    first = Window.partitionBy("query_id").orderBy("score", "node")
    found = found.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= k + 1).drop("nth")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.join(copies.select("node", "vec_id"), "node").where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
