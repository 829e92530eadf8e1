"""Evaluation on the test split: its laws, and the ranking of unseen games."""

from __future__ import annotations

from ludus.operators.retrieval import merge_user_vectors
from ludus.plans.split_evaluation import rank_unseen, split_evaluation


def test_laws(spark, odd):
    rows = split_evaluation(spark, odd).orderBy("k").collect()
    assert [r.k for r in rows] == [10, 20, 50, 100] and len({r.n_users for r in rows}) == 1 and rows[0].n_users > 0
    for name in ("recall", "baseline_recall"):
        values = [r[name] for r in rows]
        assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
    assert all(0 <= r.ndcg <= 1 for r in rows)


def test_seen_games_give_their_place_away(spark):
    ranked = spark.createDataFrame([("u", g, i + 1) for i, g in enumerate("abcd")], "user_id string, item_name string, rank int")
    seen = spark.createDataFrame([("u", "a"), ("u", "c"), ("v", "b")], "user_id string, item_name string")
    assert {tuple(r) for r in rank_unseen(ranked, seen, 2).collect()} == {("u", "b", 1), ("u", "d", 2)}


def test_merged_vectors_keep_the_later_write(spark):
    schema = "user_id string, model_version string, embedding array<float>, updated_at timestamp"
    from datetime import datetime as at
    current = spark.createDataFrame([(u, "v", [0.0], at(2026, 4, 2)) for u in "abc"], schema)
    new = spark.createDataFrame([("a", "v", [1.0], at(2026, 4, 1)), ("b", "v", [1.0], at(2026, 4, 2)),
                                 ("d", "v", [1.0], at(2026, 4, 1))], schema)
    merged = {r.user_id: (r.embedding, r.refreshed) for r in merge_user_vectors(current, new).collect()}
    assert merged == {"a": ([0.0], False), "b": ([1.0], True), "c": ([0.0], False), "d": ([1.0], True)}
