"""Content vectors, learned vectors, and the jobs that evaluate and publish a version."""

from __future__ import annotations

import json

import numpy as np

from ludus.operators import catalog as cat
from ludus.operators import learning
from ludus.plans import jobs, pairs, serving, training
from ludus.sources.tables import read_table


def test_content_vectors_spread_one_unit_over_the_features(spark, odd):
    features = {}
    for r in training.content_features(spark, odd).collect():
        features.setdefault(r.item_idx, set()).add(r.feature_idx)
    rows = training.content_embeddings(spark, odd).collect()
    assert len(rows) == training.item_vocabulary(spark, odd).count() and features
    for r in rows:
        vector, own = np.array(r.vector), sorted(features.get(r.item_idx, ()))
        assert len(vector) == 320 and np.flatnonzero(vector).tolist() == own
        assert np.allclose(vector[own], 1 / np.sqrt(max(1, len(own))))


def test_enriched_recommendations_carry_the_last_record_of_a_name(spark, odd):
    records = {}
    for r in cat.build_web_catalog(read_table(spark, odd, "game_catalog")).orderBy("line_no").collect():
        records[r.app_name] = r
    expected = {}
    for r in serving.recommend_all_users(spark, odd).collect():
        if r.item_name in records:
            record = records[r.item_name]
            price = record.price_label if record.price_amount is None else f"{record.price_amount:.2f}"
            expected[r.user_id, r.rank] = (r.item_name, record.id, price, record.genres, record.developer)
    got = serving.enrich_recommendations(spark, odd).collect()
    assert expected and len(got) == len(expected)
    assert {(r.user_id, r.rank): (r.item_name, r.id, r.price, r.genres, r.developer) for r in got} == expected


def test_probe_averages_scores_by_label(spark):
    users = spark.createDataFrame([("u", [1.0, 2.0]), ("v", [0.0, -1.0])], "user_id string, embedding array<float>")
    items = spark.createDataFrame([("a", [3.0, 1.0]), ("b", [0.0, 4.0])], "item_name string, embedding array<float>")
    rows = spark.createDataFrame([("u", "a", 1), ("v", "b", 1), ("u", "b", 0), ("w", "a", 0), ("u", "c", 1)],
                                 "user_id string, item_name string, label int")
    got = {r.label: (r.mean_score, r.n_pairs) for r in learning.score_probe(rows, users, items).collect()}
    assert got == {1: (0.5, 2), 0: (8.0, 1)}


def test_training_separates_played_games_from_others(spark, small):
    rows = pairs.training_history(spark, small, epochs=2).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == [1, 2]
    assert all(r.loss > 0 and -1 <= r.neg_score < r.pos_score <= 1 for r in rows)


def test_only_a_version_that_passes_is_published(spark, small):
    row = jobs.publish_version(spark, small).first()
    assert row.published == row.gate_passed and row.n_families == (len(jobs.FAMILIES) if row.gate_passed else 0)


def test_retraining_goes_on_until_a_step_fails(spark, small):
    rows = jobs.retrain_schedule(spark, small).collect()
    steps = [r.step for r in rows]
    whole = ["retention", "validation", "retrain", "evaluate", "publish", "rotate"]
    assert steps == whole or (steps == [*whole[:4], "gate"] and rows[-1].status == "failed")
    assert all(r.status == "ok" for r in rows[:-1])
    for r in rows:      # every step left its record
        record = jobs.read_json_record(spark, r.manifest)
        assert record["step"] == r.step and json.loads(r.detail).items() <= record.items()
