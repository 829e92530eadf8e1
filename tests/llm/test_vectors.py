"""Exact and approximate vector search against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludus.llm import graph_index, top_k

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, score int, shard int, dim int"


def rows(seed: int, n: int = 300) -> list[tuple]:
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, 6)).round(1)
    vectors[n // 2:] = vectors[0]                       # many equal vectors
    out = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [NAN] * 6, [INF] + [0.0] * 5, [None] + [1.0] * 5, [0.0] * 6, [1.0, 2.0], []]
    return [(*r, 1, 1, 1) for r in [*out, *((1000 + 50 * i, v) for i, v in enumerate(odd)), (None, [1.0] * 6)]]


def wanted(data: list[tuple], k: int, every: int, score, usable) -> dict[int, list[tuple]]:
    known = [(i, np.array(v, np.float32).astype(float)) for i, v, *_ in data
             if i is not None and v is not None and None not in v and np.isfinite(v).all() and usable(v)]
    return {q: sorted((score(x, y), i) for i, y in known if i != q and len(y) == len(x))[:k] for q, x in known if q % every == 0}


def grouped(df) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("k", [1, 5, 400])
def test_top_k_equals_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 64)
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 8)
    monkeypatch.setattr(top_k, "BUCKETS", 16)
    data = rows(1)
    df = top_k.usable_vectors(spark.createDataFrame(data, SCHEMA), "embedding")
    got = grouped(top_k.exact_top_k(df.filter("vec_id % 50 = 0"), df, k))
    whole = lambda v: np.floor(256 * v)
    want = wanted(data, k, 50, lambda x, y: -int(whole(x) @ whole(y)), lambda v: True)
    assert got == {q: [(-s, i) for s, i in found] for q, found in want.items() if found}


def test_huge_components_use_whole_numbers(spark):
    big = 10 ** 8 + 1
    df = spark.createDataFrame([(0, [big, 1]), (1, [big, 0]), (2, [big, 1]), (3, [-big, 5])], "vec_id long, vector array<long>")
    got = grouped(top_k.exact_top_k(df.filter("vec_id = 0"), df, 2))
    assert got == {0: [(big * big + 1, 2), (big * big, 1)]}


def test_graph_search_on_odd_and_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(graph_index, "SHARD_ROWS", 64)
    data = rows(2)
    df = spark.createDataFrame(data, SCHEMA)
    got = grouped(graph_index.nearest(df.filter("vec_id % 100 = 0"), df, 10))
    want = wanted(data, 10, 100, lambda x, y: float(np.sqrt(((x - y) ** 2).sum())), any)
    assert set(got) == {q for q, found in want.items() if found}
    hits = [len({i for _, i in got[q]} & {i for _, i in want[q]}) / len(want[q]) for q in got]
    assert np.mean(hits) >= 0.9
    assert all(abs(s - t) < 1e-9 for q in got for (s, i), (t, j) in zip(got[q], want[q]) if i == j)


def test_recall_of_the_graph_index(spark, medium):
    df = spark.read.parquet(f"{medium}/embeddings.parquet")
    got = grouped(graph_index.nearest(df.filter("vec_id % 100 = 0"), df, 10))
    want = wanted([(r.vec_id, r.embedding) for r in df.collect()], 10, 100, lambda x, y: float(((x - y) ** 2).sum()), any)
    assert np.mean([len({i for _, i in got[q]} & {i for _, i in want[q]}) / 10 for q in want]) >= 0.9


def test_repeated_rows_change_nothing(spark):
    once = spark.createDataFrame(rows(3), SCHEMA)
    often = once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(14)))).drop("copy")
    whole = lambda df: top_k.usable_vectors(df, "embedding")
    exact = lambda df: grouped(top_k.exact_top_k(whole(df).filter("vec_id % 50 = 0"), whole(df), 3))
    near = lambda df: grouped(graph_index.nearest(df.filter("vec_id % 100 = 0"), df, 3))
    assert exact(often) == exact(once) and near(often) == near(once)


def test_pruning_keeps_neighbours_in_different_directions():
    points = np.array([[0.0, 0.0], [1.0, 0.0], [1.1, 0.0], [0.0, 2.0]])
    assert graph_index.robust_prune(points, np.array([0]), np.array([[1, 2, 3, -1, 0]]), 4, 1.2).tolist() == [[1, 3, -1, -1]]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert graph_index.nearest(none, none, 3).count() == 0
    whole = none.select("vec_id", F.lit(None).cast("array<long>").alias("vector"))
    assert top_k.exact_top_k(whole, whole, 3).count() == 0
