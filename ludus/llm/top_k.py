"""Exact top-k search by distributed histogram selection.

Every query is scored against every row.  Global histograms of the scores, each finer than
the one before, close in on the k-th highest score of each query; rows above it and, among
equal ones, those with the smallest ids are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludus.llm.common import written
from ludus.llm.vectors import BLOCK_ROWS, against_all, matrix, parts_of, usable

SHARD_ROWS = 4096
BUCKETS = 1024
SCORED_QUERIES = 256        # queries scored at a time


def quantized(vector: str, scale: int = 256) -> Column:
    """Each component as floor(scale * x), computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _scores(rows: pa.Table, queries: pa.Table, exact: str):
    """Scores by slices of queries, without each query's own row: (first query, scores, own)."""
    ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"], exact)
    names, wanted = queries["id"].to_numpy(), matrix(queries["vector"], exact)
    for at in range(0, len(names), SCORED_QUERIES):
        part = slice(at, at + SCORED_QUERIES)
        yield part, (wanted[part] @ vectors.T).astype(np.int64), names[part][:, None] == ids[None, :]


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner product per query.

    Vectors hold whole numbers.  A query's own row (same id) is no candidate, ties go to the
    smaller id, and there are fewer than ``k`` rows only if there are no more candidates.
    Null vectors and ids, and vectors that hold nulls, take no part; vectors are compared with
    those of the same length.  Of rows that share an id the one with the smallest vector counts.
    """
    shape = lambda df: df.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<long>").alias("vector")).filter(
        F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))).groupBy("id").agg(
        F.min("vector").alias("vector")).withColumn("dim", F.size("vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    size = lambda df: df.agg(F.count("*").alias("n"), F.max(square).alias("most")).first()
    rows, queries = written(shape(rows), "candidates"), written(shape(queries), "queries")
    n_rows, n_queries = size(rows), size(queries)
    shards, blocks = parts_of(n_rows.n, SHARD_ROWS), parts_of(n_queries.n, BLOCK_ROWS)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    # No score lies beyond the product of the largest norms.
    bound = min(math.isqrt(int((n_rows.most or 0) * (n_queries.most or 0))) + 2, 1 << 61)
    exact = "<f8" if bound < 1 << 53 else "<i8"
    width = -(-(2 * bound + 1) // BUCKETS)
    state = queries.select("id", "dim").distinct().select(
        "id", "dim", F.lit(-bound).cast("long").alias("low"), F.lit(bound + 1).cast("long").alias("top"), F.lit(k).cast("long").alias("need"))

    def narrowed(state: DataFrame, width: int) -> DataFrame:
        """One histogram pass: the bucket of each query's k-th score becomes its new range."""
        def count(rows: pa.Table, queries: pa.Table) -> pa.Table:
            found = []
            if len(rows) and len(queries):
                low, top, need = (queries[c].to_numpy() for c in ("low", "top", "need"))
                for part, scores, own in _scores(rows, queries, exact):
                    inside = (scores >= low[part, None]) & (scores < top[part, None]) & ~own
                    bucket = (scores - low[part, None]) // width + np.arange(len(scores))[:, None] * BUCKETS
                    counts = np.bincount(bucket[inside], minlength=len(scores) * BUCKETS).reshape(-1, BUCKETS)
                    # Below the bucket that completes k here, no bucket can hold the k-th score of all.
                    above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                    q, b = np.nonzero((counts > 0) & (above < need[part, None]))
                    found.append((queries["id"].to_numpy()[part][q], b, counts[q, b]))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
            return pa.table({"id": columns[0], "dim": np.full(len(columns[0]), queries["dim"][0].as_py() if len(queries) else 0, np.int32),
                             "bucket": columns[1], "n": columns[2]})

        counts = (against_all(queries.join(state, ["id", "dim"]), rows, blocks, shards, count, "id long, dim int, bucket long, n long")
                  .groupBy("id", "dim", "bucket").agg(F.sum("n").alias("n")))
        down = Window.partitionBy("id", "dim").orderBy(F.desc("bucket"))
        counts = counts.withColumn("above", F.sum("n").over(down) - F.col("n"))
        # The lowest bucket that begins above the k-th score; the last one if candidates are few.
        chosen = counts.join(state, ["id", "dim"]).filter("above < need").groupBy("id", "dim", "low", "need").agg(
            F.min_by(F.struct("bucket", "above"), "bucket").alias("hit"))
        low = F.col("low") + F.col("hit.bucket") * width
        return written(chosen.select("id", "dim", low.alias("low"), (low + width).alias("top"),
                                     (F.col("need") - F.col("hit.above")).alias("need")), "score-ranges")

    while True:
        state = narrowed(state, width)
        if width == 1:
            break
        width = -(-width // BUCKETS)

    def select(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(queries):
            order = np.argsort(rows["id"].to_numpy(), kind="stable")
            rows = rows.take(order)
            ids, low, need = rows["id"].to_numpy(), queries["low"].to_numpy(), queries["need"].to_numpy()
            for part, scores, own in _scores(rows, queries, exact):
                tied = (scores == low[part, None]) & ~own
                keep = (scores > low[part, None]) & ~own | tied & (tied.cumsum(axis=1) <= need[part, None])
                q, r = np.nonzero(keep)
                found.append((queries["id"].to_numpy()[part][q], ids[r], scores[q, r]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    best = against_all(queries.join(state, ["id", "dim"]), rows, blocks, shards, select, "query_id long, vec_id long, score long")
    return ranked(best, F.desc("score"), k)


def ranked(found: DataFrame, order: Column, k: int) -> DataFrame:
    """The first ``k`` rows of each query with their rank; ties go to the smaller id."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable_vectors(df: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """Rows whose vector is complete and finite, with its quantized form as ``vector``."""
    return df.filter(usable(vector)).select("vec_id", quantized(vector, scale).alias("vector"))
