"""Player and game vectors learned by gradient descent from who played what.

A game's vector is a sum of rows of one weight table, picked by hashes of its genres, its tags
and its own id; a player's vector is the mean direction of the games played.  Training predicts
each game of a history from the others, against all games of the same batch that the player
doesn't have.  Genres and tags alone place a game nobody has played in the same space.

Histories are packed into shards once, a row each.  In every epoch tasks start from the same
weights, run through their shards and send back by how much they changed them; the mean change
makes the next weights.  The table has a fixed size, whatever the number of games, and each
epoch is stored, so a stopped training goes on from the last one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.session import all_written, fresh_dir, note_written, ship_by_value

ship_by_value(__name__)

BUCKETS = 1 << 15           # rows of the weight table, 4 MB in all
DIM = 32
SHARD_PLAYS = 200_000       # plays packed into a row
HISTORY_GAMES = 512         # a longer history is split into several
BATCH_PLAYS = 2048
RATE, DECAY = 0.1, 0.01
START_SIZE = 0.1            # length of a game's vector before training, about
BLOCK = 256                 # weight rows that are added up together
BRANCHES = 32


def game_features(games: DataFrame, game: str, lists: list[str]) -> DataFrame:
    """(game, own, content): weight rows of each game, for its id and for the texts in ``lists``.

    Case, white space around a text, order and repeats don't matter; null lists are empty.
    """
    row = lambda kind, value: F.pmod(F.xxhash64(F.lit(kind), value), F.lit(BUCKETS)).cast("int")
    return games.select(F.col(game).alias("game"), row("game", F.col(game)).alias("own"),
                        F.array_distinct(F.concat(*[_rows_of(c, row) for c in lists])).alias("content"))


def _rows_of(column: str, row) -> Column:
    known = F.filter(F.coalesce(F.col(column), F.array().cast("array<string>")), lambda x: x.isNotNull())
    return F.transform(known, lambda x: row(column, F.lower(F.trim(x))))


def packed_histories(plays: DataFrame, features: DataFrame) -> DataFrame:
    """Shards of histories, one row each, over distinct plays (player, game) that may have a ``weight``.

    A shard lists its games once: their weight rows and the log of their share of all plays.
    Weights are relative to their mean.
    """
    if "weight" in plays.columns:
        plays = plays.withColumn("weight", F.col("weight") / F.lit(plays.agg(F.avg("weight")).first()[0] or 1.0))
    else:
        plays = plays.withColumn("weight", F.lit(1.0))
    total = plays.count()
    shards = max(1, math.ceil(total / SHARD_PLAYS))
    share = F.log((F.count("*") + 0.5) / F.lit(float(max(total, 1))))
    games = plays.groupBy("game").agg(share.alias("share")).join(features, "game")
    sizes = plays.groupBy("player").agg(F.ceil(F.count("*") / HISTORY_GAMES).alias("parts"))
    rows = (plays.join(sizes, "player").join(games, "game")
            .withColumn("part", F.pmod(F.xxhash64("game"), F.col("parts")))
            .withColumn("shard", F.pmod(F.xxhash64("player", "part"), F.lit(shards)).cast("int"))
            .select("shard", "player", "part", "game", F.array_append("content", F.col("own")).alias("rows"), "share", "weight"))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("player", "ascending"), ("part", "ascending"), ("game", "ascending")])
        own = table["game"].combine_chunks().dictionary_encode()
        index = own.indices.to_numpy()
        first = np.unique(index, return_index=True)[1]
        keys = table.select(["player", "part"]).to_pandas()
        start = np.flatnonzero(np.r_[True, (keys.iloc[1:].values != keys.iloc[:-1].values).any(axis=1)])
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        return pa.table({"shard": table["shard"][:1], "players": one(table["player"].take(start).to_pylist(), table["player"].type),
                         "lengths": one(np.diff(np.r_[start, len(index)]), pa.int32()), "plays": one(index, pa.int32()),
                         "weights": one(table["weight"].to_pylist(), pa.float32()),
                         "rows": one(table["rows"].take(first).to_pylist(), pa.list_(pa.int32())),
                         "shares": one(table["share"].take(first).to_pylist(), pa.float32())})

    player = plays.schema["player"].dataType.simpleString()
    return rows.groupBy("shard").applyInArrow(pack, f"shard int, players array<{player}>, lengths array<int>, plays array<int>, weights array<float>, "
                                                    "rows array<array<int>>, shares array<float>")


def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """The shards of a batch one after the other, as a single one takes much memory; flat lists become arrays."""
    for i in range(batch.num_rows):
        row = {name: column[i] for name, column in zip(batch.schema.names, batch.columns, strict=True) if name != "players"}
        yield {name: value.values.to_numpy(zero_copy_only=False) if pa.types.is_list(value.type) and not pa.types.is_nested(value.type.value_type)
               else value.as_py() for name, value in row.items()}


def first_weights(seed: int, dim: int = DIM) -> np.ndarray:
    """Random weights to start from."""
    return (np.random.default_rng(seed).normal(size=(BUCKETS, dim)) * START_SIZE).astype(np.float32)


def mixed(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Weight rows in use, and how much of each every game takes."""
    sizes = np.array([len(r) for r in rows])
    used, where = np.unique(np.concatenate(rows), return_inverse=True)
    mix = np.zeros((len(rows), len(used)), np.float32)
    np.add.at(mix, (np.repeat(np.arange(len(rows)), sizes), where), np.repeat(1 / np.sqrt(sizes), sizes).astype(np.float32))
    return used, mix


def batch_step(v: np.ndarray, share: np.ndarray, owner: np.ndarray, game: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Gradient by game vectors, and the loss, of predicting each play from the rest of its history.

    ``owner`` and ``game`` say which history and which game a play belongs to.
    """
    played = np.zeros((owner[-1] + 1, len(v)), np.float32)
    played[owner, game] = 1
    scale = (1 / np.sqrt(np.maximum(played.sum(axis=1) - 1, 1)))[owner, None]
    others = ((played @ v)[owner] - v[game]) * scale
    play = np.arange(len(game))
    logits = others @ v.T + share
    own = logits[play, game]
    logits[played[owner] > 0] = -np.inf                  # other games of the player are no negatives
    logits[play, game] = own
    logits -= logits.max(axis=1, keepdims=True)
    p = np.exp(logits)
    p /= p.sum(axis=1, keepdims=True)
    loss = -float(np.log(p[play, game] + 1e-30) @ weight)
    p[play, game] -= 1
    p *= weight[:, None]
    by_others = (p @ v) * scale
    by_history = np.zeros((len(played), v.shape[1]), np.float32)
    np.add.at(by_history, owner, by_others)
    gradient = p.T @ others + played.T @ by_history
    np.subtract.at(gradient, game, by_others)
    return gradient, loss


def shard_pass(weights: np.ndarray, shard: dict, seed: int) -> tuple[np.ndarray, float]:
    """Weights after one pass over the histories of a shard in random order, and the summed loss."""
    weights, squares, loss = weights.copy(), np.full(len(weights), 0.01, np.float32), 0.0
    rows, shares = [np.array(r) for r in shard["rows"]], np.array(shard["shares"], np.float32)
    lengths, plays, weight = np.array(shard["lengths"]), np.array(shard["plays"]), np.array(shard["weights"], np.float32)
    ends = lengths.cumsum()
    order = np.random.default_rng(seed).permutation(len(lengths))
    for batch in np.split(order, np.flatnonzero(np.diff(lengths[order].cumsum() // BATCH_PLAYS)) + 1):
        owner = np.repeat(np.arange(len(batch)), lengths[batch])
        own = np.concatenate([np.arange(ends[h] - lengths[h], ends[h]) for h in batch])
        games, game = np.unique(plays[own], return_inverse=True)
        used, mix = mixed([rows[g] for g in games])
        gradient, lost = batch_step(mix @ weights[used], shares[games], owner, game, weight[own])
        step = mix.T @ gradient / len(batch) + DECAY * weights[used]
        squares[used] += (step * step).mean(axis=1)
        weights[used] -= RATE * step / np.sqrt(squares[used])[:, None]
        loss += lost
    return weights, loss


def _epoch(shards: DataFrame, weights: np.ndarray, seed: int) -> tuple[np.ndarray, float]:
    """The next weights, and the mean loss of a play."""
    table = shards.sparkSession.sparkContext.broadcast(weights)
    kind = "branch int, block int, change binary, touched binary, loss double, plays long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = table.value
        change, touched, loss, plays = np.zeros_like(start), np.zeros(len(start), np.float32), 0.0, 0
        for batch in batches:
            for shard in rows_of(batch):
                after, lost = shard_pass(start, shard, seed * 1_000_003 + shard["shard"])
                change += after - start
                touched += (after != start).any(axis=1)
                loss, plays = loss + lost, plays + len(shard["plays"])
        blocks = np.flatnonzero(touched.reshape(-1, BLOCK).any(axis=1))
        n, branch = len(blocks), TaskContext.get().partitionId() % BRANCHES
        yield pa.RecordBatch.from_arrays(
            [pa.array([branch] * n, pa.int32()), pa.array(blocks, pa.int32()),
             pa.array([change[b * BLOCK:(b + 1) * BLOCK].tobytes() for b in blocks], pa.binary()),
             pa.array([touched[b * BLOCK:(b + 1) * BLOCK].tobytes() for b in blocks], pa.binary()),
             pa.array([loss] + [0.0] * (n - 1) if n else [], pa.float64()), pa.array([plays] + [0] * (n - 1) if n else [], pa.int64())],
            names=["branch", "block", "change", "touched", "loss", "plays"])

    def add(part: pa.Table) -> pa.Table:
        total = lambda c: sum(np.frombuffer(x.as_buffer(), np.float32) for x in part[c]).tobytes()
        return pa.table({"branch": part["branch"][:1], "block": part["block"][:1], "change": pa.array([total("change")], pa.binary()),
                         "touched": pa.array([total("touched")], pa.binary()), "loss": [sum(part["loss"].to_pylist())],
                         "plays": [sum(part["plays"].to_pylist())]})

    sums = shards.mapInArrow(run, kind).groupBy("branch", "block").applyInArrow(add, kind).groupBy("block").applyInArrow(add, kind)
    weights, loss, plays = weights.copy(), 0.0, 0
    for row in sums.collect():                          # one row for each block of the table
        touched = np.frombuffer(row.touched, np.float32)[:, None]
        weights[row.block * BLOCK:(row.block + 1) * BLOCK] += np.frombuffer(row.change, np.float32).reshape(BLOCK, -1) / np.maximum(touched, 1)
        loss, plays = loss + row.loss, plays + row.plays
    return weights, loss / max(plays, 1)


class Epoch(NamedTuple):
    """The weights after an epoch, and the mean loss of a play in it."""

    weights: np.ndarray
    loss: float


def train(spark: SparkSession, shards: DataFrame, folder: str, epochs: int, seed: int = 42, dim: int = DIM) -> list[Epoch]:
    """Train for ``epochs`` epochs in all.

    Each finished epoch is a table of its own below ``folder``; a stopped training goes on from
    the last of them.
    """
    out: list[Epoch] = []
    for path in all_written(spark, f"{folder}/finished")[:epochs]:
        rows = spark.read.parquet(path).orderBy("block").collect()
        out.append(Epoch(np.frombuffer(b"".join(r.weights for r in rows), np.float32).reshape(BUCKETS, -1), rows[0].loss))
    weights = out[-1].weights if out else first_weights(seed, dim)
    for epoch in range(len(out) + 1, epochs + 1):
        weights, loss = _epoch(shards, weights, seed + epoch)
        path = fresh_dir(folder, f"epoch-{epoch:03d}")
        rows = [(b, weights[b * BLOCK:(b + 1) * BLOCK].tobytes(), loss) for b in range(BUCKETS // BLOCK)]
        spark.createDataFrame(rows, "block int, weights binary, loss double").coalesce(1).write.parquet(path)
        note_written(spark, f"{folder}/finished", path)
        out.append(Epoch(weights, loss))
    return out


def game_vectors(features: DataFrame, plays: DataFrame, weights: np.ndarray) -> DataFrame:
    """(game, plays, vector) of every game, from its genres and tags alone if nobody played it.

    The last two components are the log of the game's share of all plays and 1; those of a
    player are 1 and the log of the number of games played.  So the product of both ranks games
    for a player by how likely they are, and players for a game as well.
    """
    table = features.sparkSession.sparkContext.broadcast(weights)
    known = plays.groupBy("game").agg(F.count("*").alias("plays"))
    total = float(max(plays.count(), 1))
    rows = F.when(F.col("plays") > 0, F.array_append("content", F.col("own"))).otherwise(F.col("content"))
    df = features.join(known, "game", "left").withColumn("plays", F.coalesce("plays", F.lit(0)))
    df = df.select("game", "plays", F.log((F.col("plays") + 0.5) / total).alias("share"), rows.alias("rows"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [[*(table.value[r].sum(axis=0, dtype=np.float64) / math.sqrt(max(len(r), 1))).tolist(), share, 1.0]
                       for r, share in zip(batch.column(3).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(vectors, pa.list_(pa.float64()))],
                                             names=["game", "plays", "vector"])

    return df.mapInArrow(run, f"game {features.schema['game'].dataType.simpleString()}, plays long, vector array<double>")


def player_vectors(shards: DataFrame, weights: np.ndarray) -> DataFrame:
    """(player, vector) of every player with a history."""
    table = shards.sparkSession.sparkContext.broadcast(weights)
    player = shards.schema["players"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shard in enumerate(rows_of(batch)):
                games = np.array([table.value[r].sum(axis=0) / math.sqrt(len(r)) for r in shard["rows"]], np.float64)
                lengths = np.array(shard["lengths"])
                sums = np.add.reduceat(games[shard["plays"]], lengths.cumsum() - lengths)
                yield pa.RecordBatch.from_arrays([batch.column("players")[i].values, pa.array(lengths, pa.int64()), pa.array(list(sums), pa.list_(pa.float64()))],
                                                 names=["player", "n", "total"])

    parts = shards.mapInArrow(run, f"player {player}, n long, total array<double>")
    sums = parts.groupBy("player").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(weights.shape[1])])
    return sums.select("player", F.array(*[F.col(f"t{i}") / F.sqrt("n") for i in range(weights.shape[1])], F.lit(1.0), F.log("n")).alias("vector"))


def unit_vectors(players: DataFrame, games: DataFrame, dim: int = DIM) -> DataFrame:
    """(kind, name, embedding): the vectors of 'user's and 'item's at unit length.

    All games are scaled by the longest one, and a component that no player has fills them up,
    so each player's products keep their order.
    """
    mean = games.agg(F.avg(F.col("vector")[dim])).first()[0] or 0.0
    square = lambda v: F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x)
    centred = games.select("game", F.array_append(F.slice("vector", 1, dim), F.col("vector")[dim] - mean).alias("v"))
    longest = math.sqrt(centred.agg(F.max(square("v"))).first()[0] or 1.0) or 1.0
    scaled = centred.select("game", F.transform("v", lambda x: x / longest).alias("v"))
    items = scaled.select(F.lit("item").alias("kind"), F.col("game").alias("name"),
                          F.array_append("v", F.sqrt(F.greatest(1 - square("v"), F.lit(0.0)))).alias("embedding"))
    own = F.slice("vector", 1, dim + 1)
    users = players.select("player", own.alias("v"), F.sqrt(square(own)).alias("length")).select(
        F.lit("user").alias("kind"), F.col("player").alias("name"),
        F.array_append(F.transform("v", lambda x: x / F.col("length")), F.lit(0.0)).alias("embedding"))
    return users.unionByName(items).withColumn("embedding", F.col("embedding").cast("array<float>"))
