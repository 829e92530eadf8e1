"""Approximate nearest neighbours by robust-pruned directed graphs, one for each shard.

A graph grows by batches: a greedy search from the entry point proposes neighbours for each
new vector, and pruning keeps a neighbour only if no kept one is much closer to it, which
leaves near and far edges in different directions.  Queries run a beam search in every
shard; the nearest of all shards win.  Equal vectors are one node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludus.llm.common import ship_package, written
from ludus.llm.top_k import ranked
from ludus.llm.vectors import BLOCK_ROWS, against_all, matrix, parts_of, usable

SHARD_ROWS = 16_384         # large enough for a search to measure less than a tenth of them
DEGREE = 32                 # most edges of a node
BEAM = 64                   # nodes a search keeps
WIDTH = 4                   # nodes it expands at a time
ALPHA = 1.2                 # how much closer a kept neighbour must be to prune another
BATCH = 512                 # vectors inserted or searched at a time
PRUNE_CELLS = 1 << 22       # distances between candidates held in memory at a time


def distances(points: np.ndarray, ids: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Squared distances of ``to[i]`` to the points ``ids[i]``; infinite where an id is -1."""
    gap = points[ids] - to[:, None, :]
    return np.where(ids < 0, np.inf, np.einsum("ijk,ijk->ij", gap, gap))


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest nodes found for each query, nearest first, and their squared distances."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((n, beam), -1)
    ids[:, 0] = 0                                   # the entry point
    far = distances(points, ids, queries)
    open_ = ids >= 0
    seen = np.zeros((n, len(points) + 1), bool)     # the last place stands for "no node"
    seen[:, [0, -1]] = True
    while open_.any():
        pick = np.argsort(~open_, axis=1, kind="stable")[:, :WIDTH]     # the nearest open nodes
        chosen = np.where(open_[rows, pick], ids[rows, pick], -1)
        open_[rows, pick] = False
        near = np.where(chosen[:, :, None] < 0, -1, edges[chosen]).reshape(n, -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1                   # the same node from two others
        near[seen[rows, near]] = -1
        seen[rows, near] = True
        ids = np.concatenate([ids, near], axis=1)
        far = np.concatenate([far, distances(points, near, queries)], axis=1)
        open_ = np.concatenate([open_, near >= 0], axis=1)
        best = np.argsort(far, axis=1, kind="stable")[:, :beam]
        ids, far, open_ = ids[rows, best], far[rows, best], open_[rows, best]
    return ids, far


def robust_prune(points: np.ndarray, nodes: np.ndarray, near: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """At most ``degree`` of the candidates ``near`` for each node, in different directions."""
    step = max(1, PRUNE_CELLS // near.shape[1] ** 2)
    if len(nodes) > step:
        return np.concatenate([robust_prune(points, nodes[at:at + step], near[at:at + step], degree, alpha)
                               for at in range(0, len(nodes), step)])
    near = np.where(near == nodes[:, None], -1, near)
    far = distances(points, near, points[nodes])
    order = np.argsort(far, axis=1, kind="stable")
    rows = np.arange(len(nodes))
    near, far = near[rows[:, None], order], far[rows[:, None], order]
    vectors = points[near] - points[nodes][:, None, :]
    squares = np.einsum("ijk,ijk->ij", vectors, vectors)
    between = squares[:, :, None] + squares[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
    alive = near >= 0
    kept = np.full((len(nodes), degree), -1)
    for i in range(degree):
        if not alive.any():
            break
        first = alive.argmax(axis=1)
        has = alive[rows, first]
        kept[:, i] = np.where(has, near[rows, first], -1)
        alive &= (alpha ** 2 * between[rows, first] > far) | ~has[:, None]
        alive[rows, first] = False
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Edges (-1: none) of a graph over the points; the first one is the entry point."""
    n = len(points)
    edges = np.full((n + 1, DEGREE), -1)            # the last row serves id -1
    done = 1
    while done < n:
        batch = np.arange(done, min(n, done + min(BATCH, done)))        # never more than stand already
        found, _ = beam_search(points, edges, points[batch], BEAM)
        edges[batch] = robust_prune(points, batch, found, DEGREE, ALPHA)
        # Edges back, pruned together with those the neighbour has.
        source, target = np.repeat(batch, DEGREE), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        for some in np.array_split(np.argsort(count, kind="stable"), max(1, len(nodes) // BATCH)):
            extra = np.full((len(some), count[some].max()), -1)
            for row, node in enumerate(some):
                extra[row, :count[node]] = source[first[node]:first[node] + count[node]]
            edges[nodes[some]] = robust_prune(points, nodes[some], np.concatenate([edges[nodes[some]], extra], axis=1), DEGREE, ALPHA)
        done = batch[-1] + 1
    return edges[:n]


def build_index(rows: DataFrame, vector: str = "vector") -> DataFrame:
    """Index table (dim, shard, place, id, vector, edges) over rows (id, vector), written to the
    shared folder.  Every row is a node; shards hold about ``SHARD_ROWS`` of them."""
    ship_package(rows.sparkSession)
    shards = parts_of(rows.count(), SHARD_ROWS)

    def build(table: pa.Table) -> pa.Table:
        points = matrix(table[vector])
        middle = np.einsum("ij,ij->i", points - points.mean(axis=0), points - points.mean(axis=0)).argmin()
        order = np.random.default_rng(0).permutation(len(points))
        order = np.concatenate([[middle], order[order != middle]])
        table = table.take(order)
        edges = build_graph(points[order])
        return pa.table({"dim": table["dim"], "shard": table["shard"], "place": np.arange(len(order)), "id": table["id"],
                         vector: table[vector], "edges": pa.array(list(edges), pa.list_(pa.int64()))})

    dealt = rows.select(F.size(vector).alias("dim"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "id", vector)
    # A stated number of partitions, so that the few large shards aren't put together in one task.
    return written(dealt.repartition(4 * shards, "dim", "shard").groupBy("dim", "shard").applyInArrow(
        build, f"dim int, shard int, place long, id long, {vector} array<double>, edges array<long>"), "graph-index")


def search_index(index: DataFrame, queries: DataFrame, k: int, beam: int = BEAM) -> DataFrame:
    """(query_id, id, distance): the ``k`` nearest nodes of each shard for queries (id, vector)."""
    blocks = parts_of(queries.count(), BLOCK_ROWS)
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search(table: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(table) and len(wanted):
            table = table.sort_by("place")
            points, edges, ids = matrix(table["vector"]), matrix(table["edges"], "<i8"), table["id"].to_numpy()
            edges = np.concatenate([edges, np.full((1, edges.shape[1]), -1)])
            vectors, names = matrix(wanted["vector"]), wanted["id"].to_numpy()
            for at in range(0, len(names), BATCH):
                found, far = beam_search(points, edges, vectors[at:at + BATCH], max(beam, k))
                q, place = np.nonzero(found[:, :k] >= 0)
                out.append((names[at:at + BATCH][q], ids[found[q, place]], np.sqrt(far[q, place])))
        return pa.table(dict(zip(("query_id", "id", "distance"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    dealt = queries.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector")
    return against_all(dealt, index, blocks, shards, search, "query_id long, id long, distance double")


def nearest(queries: DataFrame, rows: DataFrame, k: int, id: str = "vec_id", vector: str = "embedding",
            beam: int = BEAM) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` nearest rows of each query by Euclidean
    distance, nearest first, ties to the smaller id; the distance itself is exact.

    A query's own row (same id) is no candidate.  Null ids and vectors, zero vectors and those
    with null or non-finite components take no part; vectors meet those of the same length.
    Of rows that share an id the one with the smallest vector counts.
    """
    shape = lambda df: df.filter(F.col(f"`{id}`").isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0)).select(
        F.col(f"`{id}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vector")).groupBy("vec_id").agg(
        F.min("vector").alias("vector"))
    # Of equal vectors only the k + 1 smallest ids can be in a result: one may be the query itself.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    known = written(shape(rows).withColumn("copy", copy).filter(F.col("copy") <= k + 1)
                    .withColumn("id", F.min("vec_id").over(Window.partitionBy("vector"))), "vectors")
    index = build_index(known.filter("copy = 1").select("id", "vector"))
    found = search_index(index, shape(queries).select(F.col("vec_id").alias("id"), "vector"), k + 1, beam)
    members = known.select("id", "vec_id")
    found = found.join(members, "id").filter("query_id <> vec_id").withColumnRenamed("distance", "score")
    return ranked(found, F.asc("score"), k)
