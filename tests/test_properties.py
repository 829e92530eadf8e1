"""Queries without reference SQL, checked by their laws or against brute force."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ludus.operators import learning
from ludus.plans import catalog, jobs, pairs, serving, streams, training
from ludus.sources.tables import read_table


@pytest.fixture(scope="module")
def pair_stages(spark, small):
    return pairs.PairStages(spark, small)


def test_split_is_exact_disjoint_and_stable(spark, small):
    a = training.train_test_split(spark, small).collect()
    b = training.train_test_split(spark, small).collect()
    n = len(a)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sum(1 for r in a if r["split"] == "test") == math.ceil(0.2 * n)
    keys = [(r["line_no"], r["position"], r["catalog_line_no"]) for r in a]
    assert len(set(keys)) == n == training.transform_interactions(spark, small).count()


def test_sample_fraction_size(spark, small):
    n = training.transform_interactions(spark, small).count()
    got = training.sample_fraction(spark, small, fraction=0.1).collect()
    assert len(got) == round(0.1 * n)
    assert len({(r["line_no"], r["position"], r["catalog_line_no"]) for r in got}) == len(got)


def test_stage_row_counts(spark, small):
    counts = {r["stage"]: r["n_rows"] for r in training.stage_row_counts(spark, small).collect()}
    assert counts["records"] == read_table(spark, small, "user_libraries").count()
    assert counts["train"] + counts["test"] == counts["after_tail"]
    assert counts["merged"] >= counts["flattened"]


def test_random_negatives_laws(spark, pair_stages):
    neg = pair_stages.random.collect()
    played = {(r["user_id"], r["item_name"]) for r in pair_stages.normalized.select("user_id", "item_name").collect()}
    vocab = {r["item_name"] for r in pair_stages.vocab.collect()}
    assert all((r["user_id"], r["item_name"]) not in played for r in neg)
    assert len({(r["user_id"], r["item_name"]) for r in neg}) == len(neg)
    p = pair_stages.normalized.filter("interaction > 0.01").groupBy("user_id").count().collect()
    per_user = pd.Series([r["user_id"] for r in neg]).value_counts()
    for r in p:
        unplayed = len(vocab - {i for u, i in played if u == r["user_id"]})
        assert per_user.get(r["user_id"], 0) == min(2 * r["count"], unplayed)


def test_hard_negatives_laws(spark, pair_stages):
    neg = pair_stages.hard.collect()
    played = {(r["user_id"], r["item_name"]) for r in pair_stages.normalized.select("user_id", "item_name").collect()}
    assert all((r["user_id"], r["item_name"]) not in played for r in neg)
    assert all(r["label"] == 0 and r["weight"] == 1.0 for r in neg)
    by_user = pd.Series([r["user_id"] for r in neg]).value_counts()
    for r in pair_stages.normalized.filter("interaction > 0.01").groupBy("user_id").count().collect():
        assert by_user.get(r["user_id"], 0) <= 2 * r["count"]


def test_training_pairs_and_cap(spark, pair_stages):
    pairs_df = pair_stages.pairs
    total = pairs_df.count()
    assert total == pair_stages.positives.count() + pair_stages.hard.count() + pair_stages.random.count()
    capped = pairs.pr.cap_pairs(pairs_df, cap=50)
    assert capped.count() == min(50, total)
    again = pairs.pr.cap_pairs(pairs_df, cap=50)
    assert sorted(map(tuple, capped.collect())) == sorted(map(tuple, again.collect()))
    assert pairs.pr.cap_pairs(pairs_df, cap=10 ** 9).count() == total


def test_pair_features_shapes(spark, pair_stages):
    out = pairs.pr.pair_features(pair_stages.pairs, pair_stages.profiles, pair_stages.vocab, pair_stages.content)
    rows = out.limit(50).collect()
    assert all(len(r["user_features"]) == 322 and len(r["item_content"]) == 320 for r in rows)
    assert out.count() == pair_stages.pairs.count()


def test_learned_embeddings_are_unit_length(spark, small):
    vecs = pairs.learn_embeddings(spark, small, rank=8, max_iter=3).collect()
    assert {r["kind"] for r in vecs} == {"user", "item"}
    for r in vecs:
        assert np.linalg.norm(np.asarray(r["embedding"], dtype=np.float64)) == pytest.approx(1.0, abs=1e-5)


def test_contrastive_loss_matches_numpy(spark):
    rng = np.random.default_rng(1)
    n, d = 10, 4
    u = rng.normal(size=(n, d))
    v = rng.normal(size=(n, d))
    w = rng.uniform(0.5, 5, size=n)
    positives = spark.createDataFrame([(f"u{i}", f"i{i}", float(w[i])) for i in range(n)],
                                      "user_id string, item_name string, weight double")
    users = spark.createDataFrame([(f"u{i}", u[i].tolist()) for i in range(n)], "user_id string, embedding array<double>")
    items = spark.createDataFrame([(f"i{i}", v[i].tolist()) for i in range(n)], "item_name string, embedding array<double>")
    row = learning.contrastive_loss(positives, users, items, batch_size=n, temperature=0.1).first()
    logits = u @ v.T / 0.1
    lse = np.log(np.exp(logits - logits.max(1, keepdims=True)).sum(1)) + logits.max(1)
    assert row["loss"] == pytest.approx(np.mean((lse - np.diag(logits)) * w))
    assert row["n_batches"] == 1
    assert learning.contrastive_loss(positives, users, items, batch_size=n + 1).first()["loss"] == pytest.approx(row["loss"])
    assert learning.contrastive_loss(positives, users, items, batch_size=4).first()["n_batches"] == 3


def test_similar_items_approx_recall(spark, medium):
    exact = serving.similar_items(spark, medium).collect()
    approx = serving.similar_items_approx(spark, medium).collect()
    ex = {}
    for r in exact:
        ex.setdefault(r["item_name"], set()).add(r["neighbor"])
    ap = {}
    for r in approx:
        ap.setdefault(r["item_name"], []).append(r)
    shares = [len(ex[k] & {r["neighbor"] for r in ap.get(k, [])}) / len(ex[k]) for k in ex]
    assert np.mean(shares) >= 0.9
    vecs = {r["item_name"]: np.asarray(r["embedding"], dtype=np.float64)
            for r in serving.Serving(spark, medium).items_v.collect()}
    for k, rows in ap.items():
        assert len({r["neighbor"] for r in rows}) == len(rows) and all(r["neighbor"] != k for r in rows)
        assert len(rows) >= min(10, len(vecs) - 1) - 2
        for r in rows:
            assert r["score"] == pytest.approx(float(vecs[k] @ vecs[r["neighbor"]]), abs=1e-5)


def _admission_brute_force(events: pd.DataFrame, limit=100, window_us=60_000_000):
    rejected = []
    for caller, grp in events.groupby("caller"):
        accepted = []
        for _, r in grp.sort_values(["t", "ms", "seq"]).iterrows():
            accepted = [a for a in accepted if r["t"] - a < window_us]
            if len(accepted) >= limit:
                rejected.append(r["msg_id"])
            else:
                accepted.append(r["t"])
    return sorted(rejected)


def test_rate_limit_stream_matches_brute_force(spark, odd):
    got = sorted(r["msg_id"] for r in streams.rate_limit_stream(spark, odd).collect())
    ev = (read_table(spark, odd, "game_events").dropDuplicates(["msg_id"])
          .select("msg_id", "caller", F.unix_micros("received_at").alias("t")).toPandas())
    ev["ms"] = ev["msg_id"].str.split("-").str[0].astype("int64")
    ev["seq"] = ev["msg_id"].str.split("-").str[1].astype("int64")
    assert got == _admission_brute_force(ev)


def test_played_sets_stream_equals_batch_form(spark, odd):
    a = sorted(map(tuple, streams.played_sets_stream(spark, odd).collect()))
    b = sorted(map(tuple, streams.played_sets_batch(spark, odd).collect()))
    assert a == b


def test_ingest_restart_neither_loses_nor_repeats(spark, odd, tmp_path):
    """Stop after the first file, add more files, restart from the checkpoint: every valid
    event arrives exactly once, including redelivered copies split across files."""
    from ludus.plans.events import valid_events
    from ludus.streaming import ingest
    src = tmp_path / "source"
    src.mkdir()
    events = read_table(spark, odd, "game_events").toPandas()
    parts = np.array_split(events, 3)
    out = str(tmp_path / "out")
    parts[0].to_parquet(src / "game_events.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    ingest.run_ingest(spark, str(src), out)
    first = {r["msg_id"] for r in ingest.read_valid(spark, out).collect()}
    for k, part in enumerate(parts[1:], start=1):
        part.to_parquet(src / f"game_events-{k}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    ingest.run_ingest(spark, str(src), out, max_files_per_trigger=1)
    valid = ingest.read_valid(spark, out)
    ids = [r["msg_id"] for r in valid.collect()]
    assert len(ids) == len(set(ids))
    assert first <= set(ids)
    assert set(ids) == {r["msg_id"] for r in valid_events(spark, odd).collect()}


def test_catalog_page_invariants(spark, medium):
    web = catalog.web_catalog(spark, medium)
    page = catalog.catalog_page(spark, medium, genre="action", q=" the ", page=2).collect()
    matching = (web.filter(F.exists("genres", lambda g: F.lower(g) == "action"))
                .filter(F.lower("app_name").contains("the")).count())
    assert all(r["total"] == matching for r in page)
    assert [r["pos"] for r in page] == list(range(11, 11 + len(page)))
    assert all(r["has_more"] == (20 < matching) for r in page)
    assert catalog.catalog_page(spark, medium, genre="", q="   ", page=1).count() == min(10, web.count())


def test_artifact_inventory_checksums(spark, small, tmp_path):
    folder = tmp_path / "artifacts"
    folder.mkdir()
    (folder / "a.bin").write_bytes(b"hello")
    (folder / "b.txt").write_bytes(b"")
    rows = {r["file"]: r for r in jobs.artifact_inventory(spark, small, str(folder)).collect()}
    assert rows["a.bin"]["size_bytes"] == 5 and rows["a.bin"]["md5"] == hashlib.md5(b"hello").hexdigest()
    assert rows["b.txt"]["size_bytes"] == 0


def test_publish_feature_store_counts(spark, small):
    counts = {r["family"]: r["n_keys"] for r in jobs.publish_feature_store(spark, small).collect()}
    sv = serving.Serving(spark, small)
    assert counts["item_meta"] == sv.vocab.count()
    assert counts["user_vector"] == sv.profiles.count()
    assert counts["popular"] == 1
    assert set(counts) == set(jobs.FAMILIES)


def test_safe_parse_lists_shape(spark, small):
    out = catalog.safe_parse_lists(spark, small)
    assert out.count() == 2 * read_table(spark, small, "game_catalog").count()


def test_stage_tables_are_reused_only_for_unchanged_inputs(spark, small, tmp_path):
    import shutil

    from ludus.plans.stages import Stages
    copy = tmp_path / "tables"
    shutil.copytree(small, copy)
    first = Stages(spark, str(copy)).normalized
    again = Stages(spark, str(copy)).normalized
    assert first.inputFiles() == again.inputFiles()
    table = copy / "user_libraries.parquet"
    table.touch()
    rebuilt = Stages(spark, str(copy)).normalized
    assert rebuilt.inputFiles() != first.inputFiles()
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, first.collect()))


def test_hard_negatives_for_users_without_content(spark):
    from ludus.operators import pairs as pr
    # made-up rows: user "bare" played only a game without content features
    inter = spark.createDataFrame([("bare", "g0", 3.0), ("rich", "g1", 2.0)],
                                  "user_id string, item_name string, interaction double")
    vocab = spark.createDataFrame([(i, f"g{i}") for i in range(6)], "item_idx int, item_name string")
    content = spark.createDataFrame([(1, 0, 1.0), (2, 0, 1.0), (3, 1, 1.0)], "item_idx int, feature_idx int, value double")
    from ludus.operators.features import content_centroid
    cen = content_centroid(inter, vocab, content)
    neg = pr.hard_negatives(inter, vocab, content, cen).collect()
    by_user = {}
    for r in neg:
        by_user.setdefault(r["user_id"], set()).add(r["item_name"])
    assert len(by_user["bare"]) == 2 and "g0" not in by_user["bare"]
    assert len(by_user["rich"]) == 2 and "g1" not in by_user["rich"]
