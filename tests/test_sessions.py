"""The gradient-descent learner, exact ranking by products, and retraining from sessions."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludus.operators import ranking, towers
from ludus.plans import sessions
from ludus.session import new_run_dir


def test_gradient_equals_differences_of_the_loss():
    draw = np.random.default_rng(1)
    v, share = draw.normal(size=(7, 4)), draw.normal(size=7)
    owner, game, weight = np.array([0, 0, 0, 1, 1, 2]), np.array([0, 3, 5, 1, 3, 6]), draw.random(6)
    gradient, _ = towers.batch_step(v, share, owner, game, weight)
    for place in np.ndindex(v.shape):
        step = np.zeros_like(v)
        step[place] = 1e-4
        change = towers.batch_step(v + step, share, owner, game, weight)[1] - towers.batch_step(v - step, share, owner, game, weight)[1]
        assert gradient[place] == pytest.approx(change / 2e-4, abs=1e-3)


@pytest.mark.parametrize("n", [1, 4, 50])
def test_best_products_equal_brute_force(spark, n):
    draw = np.random.default_rng(2)
    vectors = draw.integers(-2, 3, (40, 3)).astype(float)       # many ties
    right = [(i * 7 - 100, v.tolist()) for i, v in enumerate(vectors)]
    left = [(i, v.tolist(), [right[k][0] for k in range(i)]) for i, v in enumerate(vectors[::3])]
    got = ranking.best_products(spark.createDataFrame(left, "id long, vector array<double>, taken array<long>"),
                                spark.createDataFrame(right, "id long, vector array<double>"), n, block_rows=9)
    want = []
    for i, v, taken in left:
        scored = sorted((-float(np.dot(v, w)), j) for j, w in right if j not in taken)[:n]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scored, 1)]
    assert sorted(map(tuple, got.collect())) == want


@pytest.fixture(scope="module")
def plays(spark):
    """Made-up players who stay within one of two kinds of games."""
    rows = [(p, 2 * k + p % 2) for p in range(60) for k in range(12) if (p * 7 + k * 5) % 3]
    games = [(g, [["Puzzle", " Racing"][g % 2]], None if g > 20 else [f"Tag {g % 2}", f"tag {g % 2} "]) for g in range(26)]
    return (spark.createDataFrame(rows, "player long, game long"),
            towers.game_features(spark.createDataFrame(games, "id long, genres array<string>, tags array<string>"), "id", ["genres", "tags"]))


def test_features_ignore_case_blanks_order_and_repeats(plays):
    rows = {r.game: r for r in plays[1].collect()}
    assert rows[0].content == rows[2].content and len(rows[0].content) == 2 and len(rows[24].content) == 1
    assert rows[0].own != rows[2].own


def test_a_stopped_training_goes_on(spark, plays, monkeypatch):
    monkeypatch.setattr(towers, "SHARD_PLAYS", 100)
    monkeypatch.setattr(towers, "HISTORY_GAMES", 5)
    shards = towers.packed_histories(*plays).cache()
    assert shards.count() > 2
    whole, parts = new_run_dir(spark, "towers-test"), new_run_dir(spark, "towers-test")
    straight = towers.train(spark, shards, whole, 4)
    towers.train(spark, shards, parts, 2)
    ran = []
    epoch = towers._epoch
    monkeypatch.setattr(towers, "_epoch", lambda *a: ran.append(1) or epoch(*a))
    resumed = towers.train(spark, shards, parts, 4)
    assert len(ran) == 2
    assert [e.loss for e in resumed] == pytest.approx([e.loss for e in straight], rel=1e-4)
    assert np.allclose(resumed[-1].weights, straight[-1].weights, atol=1e-4)
    assert straight[-1].loss < straight[0].loss


def test_players_are_near_games_of_their_kind(spark, plays):
    shards = towers.packed_histories(*plays)
    weights = towers.train(spark, shards, new_run_dir(spark, "towers-test"), 6)[-1].weights
    players = {r.player: np.array(r.vector) for r in towers.player_vectors(shards, weights).collect()}
    games = {r.game: np.array(r.vector) for r in towers.game_vectors(plays[1], plays[0], weights).collect()}
    assert len(players) == 60 and len(games) == 26
    for kind in (0, 1):     # 24 and 25 were never played
        like, unlike = (np.mean([players[p] @ games[24 + kind] for p in players if (p % 2 == kind) == same]) for same in (True, False))
        assert like > unlike
    unit = towers.unit_vectors(towers.player_vectors(shards, weights), towers.game_vectors(*plays[::-1], weights)).collect()
    vectors = {(r.kind, r.name): np.array(r.embedding) for r in unit}
    assert all(np.linalg.norm(v) == pytest.approx(1, abs=1e-5) for v in vectors.values())
    for p in (0, 1, 17):    # unit vectors keep the order of each player's games
        products = [[float(players[p][:-1] @ games[g][:-1]) for g in range(24)], [float(vectors["user", p] @ vectors["item", g]) for g in range(24)]]
        assert np.corrcoef(*products)[0, 1] > 0.9999


def early_and_late(spark, root):
    rows = spark.read.parquet(f"{root}/play_sessions.parquet").join(spark.read.parquet(f"{root}/store_games.parquet"), "game_id", "left_semi").filter("minutes > 0")
    cutoff = F.lit(f"{sessions.CUTOFF}+00:00").cast("timestamp")
    pairs = lambda df: {(r.player_id, r.game_id) for r in df.select("player_id", "game_id").distinct().collect()}
    return pairs(rows.filter(F.col("started_at") < cutoff)), pairs(rows.filter(F.col("started_at") >= cutoff))


def test_recommendations_find_twice_the_games_that_popularity_finds(spark, small):
    early, late = early_and_late(spark, small)
    got = sessions.retrain_from_sessions(spark, small).collect()
    assert not {(r.player_id, r.game_id) for r in got} & early
    known, own = Counter(g for _, g in early), defaultdict(set)
    for p, g in early:
        own[p].add(g)
    ranked = sorted(known, key=lambda g: (-known[g], g))
    popular = sum((p, g) in late for p in own for g in [g for g in ranked if g not in own[p]][:20])
    assert Counter(r.player_id for r in got) == {p: min(20, len(known) - len(own[p])) for p in own}
    assert sum((r.player_id, r.game_id) in late for r in got) >= 2 * popular


def test_new_games_find_their_players(spark, small):
    early, late = early_and_late(spark, small)
    got = sessions.new_game_audience(spark, small).collect()
    games = {r.game_id for r in spark.read.parquet(f"{small}/store_games.parquet").collect()} - {g for _, g in early}
    active = Counter(p for p, _ in early)
    busiest = sorted(active, key=lambda p: (-active[p], p))[:100]
    assert Counter(r.game_id for r in got) == dict.fromkeys(games, 100)
    assert sum((r.player_id, r.game_id) in late for r in got) >= 1.5 * sum((p, g) in late for g in games for p in busiest)


def test_shards_of_a_batch_are_read_one_by_one():
    batch = pa.RecordBatch.from_pydict({"shard": [0, 1], "players": [["p"], ["q"]], "lengths": [[1], [2]], "plays": [[0], [0, 1]], "rows": [[[3, 4]], [[5], [6]]]})
    rows = towers.rows_of(batch)
    first = next(rows)
    assert (first["shard"], first["plays"].tolist(), first["rows"]) == (0, [0], [[3, 4]])
    second = next(rows)
    assert (second["lengths"].tolist(), second["rows"], next(rows, None)) == ([2], [[5], [6]], None)
