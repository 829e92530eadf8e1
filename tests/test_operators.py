"""Operators against brute-force versions on small frames built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludus.functions.hashing import hash_bucket, seeded_hash
from ludus.operators import cleaning, evaluation, events, experiments, features, pairs, ranking, retention, retrieval
from ludus.operators.ranking import blocked_top_n, exact_rank
from ludus.plans import experiments as experiment_plans
from ludus.plans import serving
from ludus.session import new_run_dir
from ludus.sources.tables import SCHEMAS


def test_exact_rank_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["a", "b", "c"])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string").withColumn("h", seeded_hash(42, "id"))
    ranked = exact_rank(df, [F.col("h"), F.col("id")], hash_bucket(F.col("h"), 4), "r", "n").collect()
    expected = sorted(ranked, key=lambda r: (r["h"], r["id"]))
    assert [r["id"] for r in sorted(ranked, key=lambda r: r["r"])] == [r["id"] for r in expected]
    assert sorted(r["r"] for r in ranked) == list(range(1, 501))
    assert {r["n"] for r in ranked} == {500}


def test_blocked_top_n_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    users = rng.normal(size=(40, 6)).round(1)
    items = rng.normal(size=(90, 6)).round(1)
    items[5] = items[6]  # two items with equal scores: ties go to the smaller key
    left = spark.createDataFrame([(f"u{i}", users[i].tolist()) for i in range(40)], "key string, vec array<double>")
    right = spark.createDataFrame([(f"i{j:03d}", items[j].tolist()) for j in range(90)], "key string, vec array<double>")
    # many partitions, no coalescing: rows of one block pair must still meet in one task
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = blocked_top_n(left, right, n=7, right_block_rows=16, left_block_rows=5).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got_map = {}
    for r in got:
        got_map.setdefault(r["lkey"], []).append((r["rank"], r["rkey"]))
    for i in range(40):
        scores = [(-float(users[i] @ items[j]), f"i{j:03d}") for j in range(90)]
        want = [k for _, k in sorted(scores)[:7]]
        assert [k for _, k in sorted(got_map[f"u{i}"])] == want


def test_blocked_top_n_excludes_self_and_limits_per_row(spark):
    vecs = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.9, 0.1]), ("c", [0.0, 1.0])], "key string, vec array<double>")
    got = blocked_top_n(vecs, vecs, n=5, exclude_self=True).collect()
    assert all(r["lkey"] != r["rkey"] for r in got)
    assert len(got) == 6


def test_blocked_top_n_sends_only_results_and_ignores_broken_vectors(spark, capsys):
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(30, 8)).astype("float32"), rng.normal(size=(200, 8)).astype("float32")
    left = spark.createDataFrame([(f"u{i}", users[i].tolist(), i % 6) for i in range(30)], "key string, vec array<float>, most long")
    right = spark.createDataFrame([(f"i{j:03d}", items[j].tolist()) for j in range(200)] + [("broken", [float("nan")] * 8)],
                                  "key string, vec array<float>")
    best = blocked_top_n(left, right, n_col="most", right_block_rows=16)
    best.explain()      # one shuffle brings the rows together, none ranks the candidates of several tasks
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Window" not in plan
    got = {(r["lkey"], r["rank"]): r["rkey"] for r in best.collect()}
    scores = users.astype("float64") @ items.astype("float64").T
    assert got == {(f"u{i}", k + 1): f"i{j:03d}" for i in range(30) for k, j in enumerate(np.argsort(-scores[i])[:i % 6])}


def test_kept_names_do_not_hold_the_vectors_they_came_with():
    batch = pa.record_batch({"key": [f"i{j}" for j in range(100)], "vec": [[float(j)] * 64 for j in range(100)]})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    names = pa.ipc.open_stream(sink.getvalue()).read_next_batch()["key"]
    held = lambda column: max(b.parent.size if b.parent else b.size for b in column.buffers() if b)
    assert held(names) > 64 * 8 * 100 and held(ranking.apart(names.slice(10, 50))) < 1024
    assert ranking.apart(names.slice(10, 50)).equals(names.slice(10, 50))


def test_coplay_rate_meets_neighbors_without_their_names(spark, capsys):
    played = [("u1", "a"), ("u1", "b"), ("u2", "b"), ("u2", "c"), ("u3", "d"), ("u4", "a"), ("u4", "a")]
    interactions = spark.createDataFrame([(u, g, 1.0) for u, g in played] + [("u3", "a", 0.0)], "user_id string, item_name string, interaction double")
    similar = spark.createDataFrame([("a", "b"), ("a", "c"), ("a", "nobody"), ("b", "a"), ("b", "c"), ("d", "a"), ("nobody", "a")],
                                    "item_name string, neighbor string")
    rate = evaluation.coplay_rate(similar, interactions)
    row = rate.first()
    assert (round(row.mean_rate, 9), row.n_items, row.passed) == (round((1 / 3 + 1) / 2, 9), 2, True)
    rate.explain()
    assert not re.search(r"(Join|Exchange).*\[?user_id#\d+, neighbor#", capsys.readouterr().out)


def test_content_centroid_is_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(features, "TASK_ROWS", 5)
    played = {f"u{i}": [(i * k) % 9 for k in range(4)] for i in range(50)}
    slots = {j: [j % 3, 5 + j % 2] for j in range(8)}               # item 8 has no features
    interactions = spark.createDataFrame([(u, f"g{j}", 1.0) for u, items in played.items() for j in items],
                                         "user_id string, item_name string, interaction double")
    vocab = spark.createDataFrame([(f"g{j}", j) for j in range(9)], "item_name string, item_idx int")
    content = spark.createDataFrame([(j, s, 1.0) for j in slots for s in slots[j]], "item_idx int, feature_idx int, value double")
    means = features.content_centroid(interactions, vocab, content)
    assert {(r["user_id"], r["feature_idx"]): r["value"] for r in means.collect()} == {
        (u, s): sum(s in slots.get(j, []) for j in set(items)) / len(set(items))
        for u, items in played.items() for s in {s for j in items for s in slots.get(j, [])}}
    assert means.rdd.getNumPartitions() == 40


def test_event_metrics_compare_redelivered_events_without_their_metadata(spark, tmp_path, capsys):
    at = dt.datetime(2026, 5, 1)
    event = ("1-0", at, "caller", "u1", "G1", "click", "", '{"made": "up"}')
    events_of = spark.createDataFrame([event, event, ("2-0", at, "caller", "u1", "G1", "impression", "", "{}")], SCHEMAS["game_events"])
    log = spark.createDataFrame([("test", "a", "b", 0.5, "running", at, None, at)], SCHEMAS["experiment_log"])
    events_of.write.parquet(f"{tmp_path}/game_events.parquet")
    log.write.parquet(f"{tmp_path}/experiment_log.parquet")
    metrics = experiment_plans.experiment_event_metrics(spark, str(tmp_path))
    metrics.explain()
    assert "first(metadata" not in capsys.readouterr().out
    assert sorted((r["n_users"], r["clicks"], r["impressions"]) for r in metrics.collect()) == [(0, 0, 0), (1, 1, 1)]


def test_trailing_window_counts_match_brute_force(spark):
    rng = random.Random(11)
    base = 1_770_000_000_000_000
    rows = []
    for i in range(400):
        caller = rng.choice(["hot", "hot", "hot", "a", "b"])
        t = base + rng.randrange(0, 300) * 1_000_000 + rng.choice([0, 0, 500_000])
        rows.append((f"{i}-0", caller, t))
    rows.append(("400-0", "a", base + 60_000_000))  # exactly 60 s after an event at base: excluded bound
    rows.append(("401-0", "a", base))
    df = (spark.createDataFrame(rows, "msg_id string, caller string, t long")
          .withColumn("received_at", F.timestamp_micros("t")))
    got = {r["msg_id"]: r["n_window"] for r in events.trailing_window_counts(df).collect()}
    for mid, caller, t in rows:
        want = sum(1 for _, c2, t2 in rows if c2 == caller and t - 60_000_000 < t2 <= t)
        assert got[mid] == want, mid


def test_normalize_interactions_rules(spark):
    # made-up library rows: duplicate game, all-zero user, null name
    rows = [(1, 0, None, "u1", "g1", "G1", 10), (1, 1, None, "u1", "g1", "G1 again", 99),
            (1, 2, None, "u1", "g2", "G2", 0), (2, 0, None, "zero", "g1", "G1", 0),
            (3, 0, None, "u3", "g3", None, 5), (3, 1, None, "u3", "g4", "G4", 2)]
    df = spark.createDataFrame(rows, "line_no long, position int, catalog_line_no long, user_id string, "
                                     "item_id string, item_name string, playtime int")
    out = {(r["user_id"], r["item_id"]): r["interaction"] for r in cleaning.normalize_interactions(df).collect()}
    assert out[("u1", "g1")] == pytest.approx(5.0)
    assert out[("u1", "g2")] == 0.0
    assert ("zero", "g1") not in out
    assert ("u3", "g3") not in out
    assert out[("u3", "g4")] == pytest.approx(np.log1p(2) / np.log1p(5) * 5)


def test_user_profiles_weigh_content_by_interaction(spark):
    """Profiles against the definition, on random rows."""
    rng = np.random.default_rng(11)
    vocab = spark.createDataFrame([(i, f"game-{i}") for i in range(12)], "item_idx int, item_name string")
    slots = {i: sorted(rng.choice(320, size=4, replace=False).tolist()) for i in range(12)}
    content = spark.createDataFrame([(i, f, 1.0) for i, fs in slots.items() for f in fs], "item_idx int, feature_idx int, value double")
    rows = [(f"user-{u}", f"game-{i}", float(rng.integers(1, 90)) / 8) for u in range(4) for i in rng.choice(12, size=u + 2, replace=False).tolist()]
    inter = spark.createDataFrame([*rows, ("stranger", "no such game", 2.0)], "user_id string, item_name string, interaction double")
    got = {r["user_id"]: r for r in features.user_profiles(inter, vocab, content).collect()}
    totals = {u: sum(x for v, _, x in rows if v == u) for u in {r[0] for r in rows}}
    counts = {u: sum(v == u for v, _, _ in rows) for u in totals}
    for u, total in totals.items():
        want = np.zeros(322)
        for v, name, x in rows:
            if v == u:
                want[slots[int(name.split("-")[1])]] += x / total
        want[320:] = total / max(totals.values()), counts[u] / max(counts.values())
        assert np.allclose(got[u]["features"], want, atol=1e-5)
    assert not any(got["stranger"]["features"])


def test_rerank_rules(spark):
    cands = spark.createDataFrame(
        [("u", r, f"g{r}", 1.0 - r / 100) for r in range(1, 9)], "user_id string, rank int, item_name string, score double")
    played = spark.createDataFrame([("u", "g2")], "user_id string, item_name string")
    meta = spark.createDataFrame(
        [("g1", ["Action"]), ("g2", ["Action"]), ("g3", ["Action", "RPG"]), ("g4", ["Action"]), ("g5", ["Action"]),
         ("g6", []), ("g8", ["Indie"])], "item_name string, genres array<string>")
    out = retrieval.rerank(cands, played, meta, count=5, context="cart").orderBy("rank").collect()
    assert [r["item_name"] for r in out] == ["g1", "g3", "g4", "g6", "g7"]
    assert [r["primary_genre"] for r in out] == ["Action", "Action", "Action", "Unknown", "Unknown"]
    assert out[0]["boosted"] and out[0]["score"] == pytest.approx(0.99 * 1.05)
    assert not out[3]["boosted"] and out[3]["score"] == pytest.approx(0.94)


def test_route_bucket_matches_python(spark):
    users = [("84000000000000001",), ("guest_00000ff4",), ("x",)]
    reg = spark.createDataFrame([("exp_a", "running", 0.5), ("exp_b", "paused", 1.0)],
                                "name string, status string, traffic_fraction double")
    out = experiments.route(spark.createDataFrame(users, "user_id string"), reg).collect()
    for r in out:
        digest = hashlib.sha256(f"{r['user_id']}:{r['experiment']}".encode()).hexdigest()
        bucket = (int(digest, 16) % 1000) / 1000
        assert r["bucket"] == pytest.approx(bucket)
        if r["experiment"] == "exp_b":
            assert r["group_name"] == "control"
        else:
            assert r["group_name"] == ("treatment" if bucket < 0.5 else "control")


@pytest.mark.parametrize("metrics,passed,reason", [
    ({"baseline_gate_passed": 1, "recall_20": 0.15, "ndcg_20": 0.05}, True, None),
    ({"baseline_gate_passed": 1, "recall_20": 0.1499, "ndcg_20": 0.5}, False, "recall_20"),
    ({"baseline_gate_passed": 1, "recall_20": 0.5, "ndcg_20": 0.0499}, False, "ndcg_20"),
    ({"baseline_gate_passed": 0, "recall_20": 0.5, "ndcg_20": 0.5}, False, "baseline"),
    ({"recall_20": 0.5, "ndcg_20": 0.5}, False, "baseline"),
    ({"baseline_gate_passed": 1, "ndcg_20": 0.5}, False, "recall_20"),
])
def test_deploy_gate(spark, metrics, passed, reason):
    df = spark.createDataFrame([(k, float(v)) for k, v in metrics.items()], "metric string, value double")
    row = evaluation.deploy_gate(df).first()
    assert row["passed"] is passed and row["reason"] == reason


def test_cluster_coherence_matches_pairs(spark):
    rng = np.random.default_rng(5)
    vecs = rng.normal(size=(6, 4))
    items = spark.createDataFrame([(f"i{k}", vecs[k].astype(float).tolist()) for k in range(6)],
                                  "item_name string, embedding array<double>")
    vocab = spark.createDataFrame([(f"i{k}", ["A"] if k < 4 else ["B", "A"] if k == 4 else ["C"]) for k in range(6)],
                                  "item_name string, genres array<string>")
    fv = spark.createDataFrame([("genre", "A"), ("genre", "C")], "kind string, value string")
    out = {r["genre"]: r for r in evaluation.cluster_coherence(fv, vocab, items).collect()}
    group = [vecs[k] for k in range(5)]
    pairs = [a @ b for i, a in enumerate(group) for j, b in enumerate(group) if i != j]
    assert out["A"]["mean_sim"] == pytest.approx(np.mean(pairs))
    assert out["A"]["n_items"] == 5
    assert "C" not in out


def test_reconcile_statuses(spark, tmp_path):
    base = str(tmp_path / "archive")
    rows = spark.createDataFrame([("2026-03-01", "a"), ("2026-03-01", "b"), ("2026-03-02", "c")], "d string, msg_id string")
    rows.select(F.col("d").cast("date").alias("dt"), "msg_id").write.partitionBy("dt").parquet(base)
    manifest = spark.createDataFrame([("2026-03-01", 2), ("2026-03-02", 5), ("2026-03-03", 4), ("2026-03-04", 0)],
                                     "d string, expected long").select(F.col("d").cast("date").alias("dt"), "expected")
    out = {str(r["dt"]): (r["actual"], r["status"]) for r in retention.reconcile(spark, manifest, base).collect()}
    assert out["2026-03-01"] == (2, "valid")
    assert out["2026-03-02"] == (1, "mismatch")
    assert out["2026-03-03"] == (None, "missing")
    assert out["2026-03-04"][1] == "valid"


def test_reconcile_unreadable(spark, tmp_path):
    base = tmp_path / "archive"
    spark.createDataFrame([("a",)], "msg_id string").write.parquet(str(base / "dt=2026-03-01"))
    bad = base / "dt=2026-03-02"
    bad.mkdir()
    (bad / "part-0.parquet").write_bytes(b"not parquet at all")  # deliberately corrupted file made up for the test
    manifest = spark.createDataFrame([("2026-03-01", 1), ("2026-03-02", 3)], "d string, expected long") \
        .select(F.col("d").cast("date").alias("dt"), "expected")
    out = {str(r["dt"]): r["status"] for r in retention.reconcile(spark, manifest, str(base)).collect()}
    assert out == {"2026-03-01": "valid", "2026-03-02": "unreadable"}


def test_exact_percentiles_match_numpy(spark):
    from ludus.operators.ranking import exact_percentiles
    rng = np.random.default_rng(9)
    rows = []
    rows += [("big", float(x)) for x in rng.lognormal(size=5000)]
    rows += [("ties", float(x)) for x in rng.integers(0, 2, size=3000)]  # 0/1 values, heavy duplicates
    rows += [("one", 7.0), ("two", 1.0), ("two", 4.0), ("nulls", None), ("nulls", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r["g"]: r for r in exact_percentiles(df, ["g"], "v", [0.5, 0.95], accuracy=1000).collect()}
    for g in ["big", "ties", "one", "two", "nulls"]:
        vals = np.array([v for k, v in rows if k == g and v is not None])
        assert out[g]["n"] == len(vals)
        assert out[g]["p50"] == pytest.approx(np.percentile(vals, 50))
        assert out[g]["p95"] == pytest.approx(np.percentile(vals, 95))


def test_resolve_name_tiers(spark):
    # vocabulary and queries made up for the test
    vocab = spark.createDataFrame(
        [(0, "Star Quest"), (1, "star quest "), (2, "Dungeon"), (3, "Dungeon Master Deluxe"), (4, "Ore")],
        "item_idx int, item_name string")
    queries = spark.createDataFrame(
        [("Star Quest",), ("  STAR QUEST",), ("Master",), ("The Dungeon Master Deluxe Pack",), ("",),
         ("zzz",), ("Core Ore",)], "query string")
    out = {r["query"]: (r["resolved"], r["tier"]) for r in retrieval.resolve_names(queries, vocab).collect()}
    assert out["Star Quest"] == ("Star Quest", 1)
    assert out["  STAR QUEST"] == ("star quest ", 2)          # same key: the largest index wins
    assert out["Master"] == ("Dungeon Master Deluxe", 3)       # query inside a name
    assert out["The Dungeon Master Deluxe Pack"] == ("Dungeon", 3)  # names inside the query: smallest index first
    assert out[""] == ("star quest ", 3)                       # empty query: the first key's name
    assert out["zzz"] == (None, None)
    assert out["Core Ore"] == ("Ore", 3)


def test_folding_in_skips_users_whose_games_all_have_weight_zero(spark):
    interactions = spark.createDataFrame([("idle", "a", 0.0), ("idle", "b", 0.0), ("busy", "a", 0.0), ("busy", "b", 2.0)],
                                         "user_id string, item_name string, interaction double")
    items = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 3.0])], "item_name string, embedding array<float>")
    got = retrieval.fold_in_vectors(interactions, items, spark.createDataFrame([], "user_id string")).collect()
    assert [(r.user_id, r.embedding) for r in got] == [("busy", [0.0, 1.0])]


def test_random_negatives_send_on_only_what_they_keep(spark):
    vocab = spark.createDataFrame([(i, f"game {i}") for i in range(300)], "item_idx int, item_name string")
    played = spark.createDataFrame([("u", f"game {i}", 1.0) for i in range(5)], "user_id string, item_name string, interaction double")
    drawn = pairs.random_negatives(played, vocab)
    names = [r.item_name for r in drawn.collect()]
    assert len(set(names)) == len(names) == 10 and not {f"game {i}" for i in range(5)} & set(names)
    assert "explode(sequence" not in drawn._jdf.queryExecution().optimizedPlan().toString()      # a row for every draw


def test_equal_scores_leave_a_block_only_up_to_the_limit():
    left = pd.DataFrame({"_key": ["u", "v"], "_vec": [[0], [2]], "_n": [2, 3]})
    right = pd.DataFrame({"_key": [f"i{k}" for k in (4, 2, 0, 3, 1)], "_vec": [[1], [1], [1], [5], [1]]})
    best = ranking._block_scores(0, False, True)(left, right)
    assert sorted(best.itertuples(index=False, name=None)) == [("u", "i0", 0.0), ("u", "i1", 0.0), ("v", "i0", 2.0), ("v", "i1", 2.0), ("v", "i3", 10.0)]


def test_users_who_never_started_their_games_are_cold(spark):
    root = new_run_dir(spark, "tiers-test")
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    tables = {"user_libraries": [(i, user, user, user, 1, [("1", "Chess", minutes, 0)]) for i, (user, minutes) in enumerate({"idle": 0, "busy": 60}.items())],
              "game_catalog": [(0, "1", "Chess", "Chess", ["Board"], ["Board"], [], "1", None, None, None, None, None, False)],
              "item_embeddings": [("Chess", "v1", [0.0, 2.0])], "user_embeddings": [("other", "v1", [1.0, 0.0], at)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    got = {r.user_id: (r.tier, r.embedding) for r in serving.user_vector_tiers(spark, root).collect()}
    assert got == {"idle": ("cold", None), "busy": ("folded", [0.0, 1.0])}


def test_pair_features_join_the_long_user_vectors_last(spark, capsys):
    pair = spark.createDataFrame([("u1", "Chess", 1, 1.0), ("u2", "Go", 0, 1.0)], "user_id string, item_name string, label int, weight double")
    profiles = spark.createDataFrame([("u1", [0.5] * 322)], "user_id string, features array<float>")
    vocab = spark.createDataFrame([(0, "Go"), (1, "Chess")], "item_idx int, item_name string")
    content = spark.createDataFrame([(1, 3, 1.0)], "item_idx int, feature_idx int, value double")
    df = pairs.pair_features(pair, profiles, vocab, content)
    rows = {r.user_id: (r.item_idx, sum(r.user_features), [i for i, x in enumerate(r.item_content) if x]) for r in df.collect()}
    assert rows == {"u1": (1, 161.0, [3]), "u2": (0, 0.0, [])}
    capsys.readouterr()
    df.explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1]
    assert "user_id" in next(line for line in plan.splitlines() if "Join " in line)
