"""Embedding learning and model-quality values.

User and item vectors are learned by gradient descent (see `ludus.operators.towers`) from the
weighted positive pairs; what a user doesn't play is negative.  They have unit length, so users
and items share one space scored by inner product.  The
contrastive loss is computed per batch of pairs in a grouped pandas function
(each group is one batch of at most ``batch_size`` rows).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludus.functions.hashing import hash_bucket, seeded_hash
from ludus.functions.vectors import dot
from ludus.operators import towers
from ludus.operators.ranking import exact_rank
from ludus.session import fresh_dir, ship_by_value

ship_by_value(__name__)


EPOCHS = 6


class Training:
    """A training on (user_id, item_name, weight) pairs, stored and continued below ``folder``.

    ``vocab`` has the item_name, genres and tags of every game that gets a vector.
    """

    def __init__(self, positives: DataFrame, vocab: DataFrame, folder: str, epochs: int = EPOCHS, seed: int = 42,
                 dim: int = towers.DIM):
        spark = positives.sparkSession
        self.features = towers.game_features(vocab, "item_name", ["genres", "tags"])
        paths = {name: fresh_dir(folder, name) for name in ("plays", "histories")}
        (positives.groupBy(F.col("user_id").alias("player"), F.col("item_name").alias("game")).agg(F.sum("weight").alias("weight"))
         .write.parquet(paths["plays"]))
        self.plays = spark.read.parquet(paths["plays"])
        towers.packed_histories(self.plays, self.features).write.parquet(paths["histories"])
        self.shards = spark.read.parquet(paths["histories"])
        self.epochs = towers.train(spark, self.shards, f"{folder}/training", epochs, seed, dim)

    def vectors(self, epoch: int = -1) -> DataFrame:
        """(kind, name, embedding) after an epoch, the last one by default."""
        weights = self.epochs[epoch].weights
        return towers.unit_vectors(towers.player_vectors(self.shards, weights), towers.game_vectors(self.features, self.plays, weights),
                                   weights.shape[1])


def pair_scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Inner product of each pair's user and item vector (pairs without both are dropped)."""
    users = vectors.filter(F.col("kind") == "user").select(F.col("name").alias("user_id"), F.col("embedding").alias("u"))
    items = vectors.filter(F.col("kind") == "item").select(F.col("name").alias("item_name"), F.col("embedding").alias("v"))
    return pairs.join(users, "user_id").join(items, "item_name").withColumn("score", dot("u", "v"))


def history(training: Training, pairs: DataFrame) -> DataFrame:
    """Per epoch: the training loss, and the mean score of the pairs with either label."""
    out = None
    for number, epoch in enumerate(training.epochs, 1):
        scored = pair_scores(pairs, training.vectors(number - 1))
        row = scored.agg(
            F.avg(F.when(F.col("label") == 1, F.col("score"))).alias("pos_score"),
            F.avg(F.when(F.col("label") == 0, F.col("score"))).alias("neg_score"),
        ).select(F.lit(number).alias("epoch"), F.lit(epoch.loss).alias("loss"), "pos_score", "neg_score")
        out = row if out is None else out.unionByName(row)
    return out


def _batch_loss(temperature: float):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        u = np.stack([np.asarray(x, dtype=np.float64) for x in pdf["u"]])
        v = np.stack([np.asarray(x, dtype=np.float64) for x in pdf["v"]])
        w = pdf["weight"].to_numpy(dtype=np.float64)
        logits = u @ v.T / temperature
        m = logits.max(axis=1, keepdims=True)
        lse = (m[:, 0] + np.log(np.exp(logits - m).sum(axis=1)))
        row_loss = lse - np.diag(logits)
        return pd.DataFrame({"batch": [int(pdf["batch"].iloc[0])], "loss": [float(np.mean(row_loss * w))],
                             "n": [len(pdf)]})
    return fn


def contrastive_loss(positives: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame,
                     batch_size: int = 512, temperature: float = 0.1, seed: int = 42) -> DataFrame:
    """Mean in-batch softmax cross-entropy (target: the pair's own item), weighted.

    Positive pairs with both vectors are put in a seeded order and cut into
    batches of ``batch_size``; the last one may be smaller, and batches count by their pairs.
    """
    rows = (positives.join(user_vectors.select("user_id", F.col("embedding").alias("u")), "user_id")
            .join(item_vectors.select("item_name", F.col("embedding").alias("v")), "item_name")
            .withColumn("_h", seeded_hash(seed, F.lit("batches"), "user_id", "item_name", "weight")))
    ranked = exact_rank(rows, [F.col("_h"), F.col("user_id"), F.col("item_name"), F.col("weight")],
                        hash_bucket(F.col("_h")), "_r")
    batched = (ranked.withColumn("batch", F.floor((F.col("_r") - 1) / batch_size).cast("long"))
               .select("batch", "u", "v", "weight"))
    schema = T.StructType([T.StructField("batch", T.LongType()), T.StructField("loss", T.DoubleType()),
                           T.StructField("n", T.LongType())])
    per_batch = batched.groupBy("batch").applyInPandas(_batch_loss(temperature), schema)
    n_pairs = rows.agg(F.count(F.lit(1))).scalar()
    return per_batch.agg((F.sum(F.col("loss") * F.col("n")) / F.sum("n")).alias("loss"), F.count(F.lit(1)).alias("n_batches")).select(
        "loss", "n_batches", n_pairs.alias("n_pairs"), F.lit(batch_size).alias("batch_size"),
        F.lit(temperature).alias("temperature"))


def score_probe(pairs: DataFrame, user_vectors: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Mean inner product of positive and of negative pairs that have both vectors."""
    scored = (pairs.join(user_vectors.select("user_id", F.col("embedding").alias("u")), "user_id")
              .join(item_vectors.select("item_name", F.col("embedding").alias("v")), "item_name")
              .withColumn("score", dot("u", "v")))
    return scored.groupBy("label").agg(F.avg("score").alias("mean_score"), F.count(F.lit(1)).alias("n_pairs"))
