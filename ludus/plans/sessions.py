"""Retraining from play sessions: recommendations for players, and an audience for new games."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import towers
from ludus.operators.ranking import best_products
from ludus.session import fresh_dir, last_written, new_run_dir, note_written

CUTOFF = "2026-04-17 00:00:00"
EPOCHS = 6


@dataclass
class SessionModel:
    """Tables of one trained version: plays before the cutoff, and the vectors learned from them."""

    plays: DataFrame
    players: DataFrame
    games: DataFrame


def earlier_plays(spark: SparkSession, root: str, cutoff: str) -> DataFrame:
    """Distinct (player, game) of the sessions before ``cutoff`` in which a known game was played."""
    sessions = spark.read.parquet(f"{root}/play_sessions.parquet").filter((F.col("minutes") > 0) & (F.col("started_at") < F.lit(f"{cutoff}+00:00").cast("timestamp")))
    games = spark.read.parquet(f"{root}/store_games.parquet")
    return sessions.join(games, "game_id", "left_semi").select(F.col("player_id").alias("player"), F.col("game_id").alias("game")).distinct()


def train_model(spark: SparkSession, root: str, folder: str, cutoff: str = CUTOFF, epochs: int = EPOCHS) -> SessionModel:
    """Learn vectors from the sessions before ``cutoff`` and write them as a model version below ``folder``.

    The version has the plays, the packed histories, a table for each
    epoch with its weights and loss, and the
    vectors of players and games.  Called again with the folder of a stopped run, it goes on
    from the last finished epoch.
    """
    def stored(name: str, make) -> DataFrame:
        path = f"{folder}/{name}"
        done = last_written(spark, f"{path}/finished")
        if not done:
            done = fresh_dir(path, "table")
            make().write.parquet(done)
            note_written(spark, f"{path}/finished", done)
        return spark.read.parquet(done)

    features = towers.game_features(spark.read.parquet(f"{root}/store_games.parquet"), "game_id", ["genres", "tags"])
    plays = stored("plays", lambda: earlier_plays(spark, root, cutoff))
    shards = stored("histories", lambda: towers.packed_histories(plays, features))
    weights = towers.train(spark, shards, f"{folder}/training", epochs)[-1].weights
    return SessionModel(plays, stored("players", lambda: towers.player_vectors(shards, weights)),
                        stored("games", lambda: towers.game_vectors(features, plays, weights)))


def retrain_from_sessions(spark: SparkSession, root: str, cutoff: str = CUTOFF, count: int = 20) -> DataFrame:
    """The ``count`` games each player is most likely to play next, learned from the sessions before ``cutoff``."""
    model = train_model(spark, root, new_run_dir(spark, "session-model"), cutoff)
    taken = model.plays.groupBy("player").agg(F.collect_list("game").alias("taken"))
    players = model.players.join(taken, "player").select(F.col("player").alias("id"), "vector", "taken")
    games = model.games.filter("plays > 0").select(F.col("game").alias("id"), "vector")
    return best_products(players, games, count).select(
        F.col("left_id").alias("player_id"), "rank", F.col("right_id").alias("game_id"), "score")


def new_game_audience(spark: SparkSession, root: str, cutoff: str = CUTOFF, size: int = 100) -> DataFrame:
    """The ``size`` players most likely to play each game that nobody played before ``cutoff``."""
    model = train_model(spark, root, new_run_dir(spark, "session-model"), cutoff)
    games = model.games.filter("plays = 0").select(F.col("game").alias("id"), "vector", F.array().cast("array<bigint>").alias("taken"))
    return best_products(games, model.players.select(F.col("player").alias("id"), "vector"), size).select(
        F.col("left_id").alias("game_id"), "rank", F.col("right_id").alias("player_id"), "score")
