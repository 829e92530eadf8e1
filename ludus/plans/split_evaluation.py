"""Offline evaluation that learns from the train split alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import cleaning
from ludus.operators import evaluation as ev
from ludus.operators import learning as lr
from ludus.operators.pairs import positive_pairs
from ludus.operators.ranking import blocked_top_n, top_n_per_group
from ludus.plans.stages import Stages
from ludus.session import new_run_dir


def rank_unseen(ranked: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """Each user's first ``n`` games without those in ``seen``, ranked anew."""
    left = ranked.select("user_id", "item_name", F.col("rank").alias("place")).join(seen, ["user_id", "item_name"], "left_anti")
    return top_n_per_group(left, ["user_id"], [F.asc("place")], n).select("user_id", "item_name", "rank")


def split_evaluation(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Recall and NDCG on the test split's games, and the recall of the popular ones, for each k.

    Neither vectors nor popularity see a test row.  A user's candidates are the games with a
    vector that the user's train rows don't hold.
    """
    folder, ks = new_run_dir(spark, "split-evaluation"), ev.RECALL_KS

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    stages = Stages(spark, root)
    rows = stored(cleaning.split_train_test(stages.transformed, seed), "split")
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    interactions = stored(cleaning.normalize_interactions(train), "interactions")
    vocab = stored(cleaning.item_vocabulary(cleaning.first_items(train)), "vocabulary")
    vectors = stored(lr.Training(positive_pairs(interactions, vocab), vocab, f"{folder}/model", seed=seed).vectors(), "vectors")
    users = vectors.filter("kind = 'user'").select(F.col("name").alias("user_id"), "embedding")
    items = vectors.filter("kind = 'item'").select(F.col("name").alias("item_name"), "embedding")

    seen = train.select("user_id", "item_name").distinct()
    relevant = stored(test.filter("playtime > 0").select("user_id", "item_name").distinct()
                      .join(seen, ["user_id", "item_name"], "left_anti")
                      .join(items, "item_name", "left_semi").join(users, "user_id", "left_semi"), "relevant")
    evaluated = relevant.select("user_id").distinct()

    # No user has more train games than rows kept for each user, so this many places always suffice.
    places = max(ks) + stages.tail
    best = blocked_top_n(users.join(evaluated, "user_id", "left_semi").select(F.col("user_id").alias("key"), F.col("embedding").alias("vec")),
                         items.select(F.col("item_name").alias("key"), F.col("embedding").alias("vec")), n=places)
    ranked = stored(rank_unseen(best.select(F.col("lkey").alias("user_id"), F.col("rkey").alias("item_name"), "rank"), seen, max(ks)), "ranked")
    popular = ev.popularity_ranking(interactions.join(items, "item_name", "left_semi"), places)
    baseline = rank_unseen(ev.popularity_ranked_for(evaluated, popular), seen, max(ks))

    recall = ev.recall_at_k(relevant, ranked, evaluated, ks)
    ndcg = ev.ndcg_at_k(relevant, ranked, evaluated, ks)
    base = ev.recall_at_k(relevant, baseline, evaluated, ks).select("k", F.col("recall").alias("baseline_recall"))
    return recall.join(ndcg, "k").join(base, "k").select("k", "recall", "ndcg", "baseline_recall", "n_users")
