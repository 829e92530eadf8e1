"""Training-pair generation: positives, hard negatives, random negatives, the
shuffled pair table, its cap and the model-input features per pair.

Randomness is keyed hashing of (seed, user, ...), so draws do not depend on
partitioning or on the order rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludus.functions.hashing import hash_bucket, seeded_hash
from ludus.functions.vectors import dense_from_entries
from ludus.operators.features import N_CONTENT, played_item_idx
from ludus.operators.ranking import blocked_top_n, exact_rank, top_n_per_group

PAIR_COLUMNS = ["user_id", "item_name", "label", "weight"]


def positive_pairs(interactions: DataFrame, vocab: DataFrame, min_interaction: float = 0.01) -> DataFrame:
    """Label-1 pairs: rows above ``min_interaction`` whose name is in the vocabulary."""
    rows = (interactions.filter(F.col("interaction") > min_interaction)
            .join(vocab.select("item_name"), "item_name", "left_semi"))
    return rows.select("line_no", "position", "catalog_line_no", "user_id", "item_name",
                       F.lit(1).alias("label"), F.col("interaction").alias("weight"))


def _active_users(interactions: DataFrame, min_interaction: float) -> DataFrame:
    return (interactions.filter(F.col("interaction") > min_interaction)
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("p")))


def _idx_key(c) -> Column:
    """Item index as a fixed-width string, so string order equals index order."""
    return F.lpad(F.col(c).cast("string"), 12, "0")


def hard_negatives(interactions: DataFrame, vocab: DataFrame, content: DataFrame, centroid: DataFrame,
                   seed: int = 42, min_interaction: float = 0.01, pool_floor: int = 50) -> DataFrame:
    """Seeded draw of unplayed items most similar to each user's content centroid.

    For a user with p active rows, n = 2p.  With played set P and vocabulary
    size N, the pool is the K = min(N - |P|, max(pool_floor, n)) unplayed
    items with the best centroid dot product (ties by smaller index), and
    min(n, K) of them are drawn without replacement.  A user with no played
    vocabulary item gets n uniform draws with replacement.  The pool is
    exact: each user keeps its best K + |P| items from the blocked scorer
    and the played ones are removed afterwards.
    """
    active = _active_users(interactions, min_interaction)
    played = played_item_idx(interactions, vocab, min_interaction)
    n_played = played.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_played"))
    n_vocab = vocab.agg(F.count(F.lit(1))).scalar()
    users = (active.join(n_played, "user_id", "left")
             .withColumn("n_played", F.coalesce("n_played", F.lit(0)))
             .withColumn("n", 2 * F.col("p"))
             .withColumn("k", F.least(n_vocab - F.col("n_played"), F.greatest(F.lit(pool_floor), F.col("n")))))
    # users with played items: exact pool from the blocked scorer; the means times the number of
    # played items are whole numbers, so that equal scores are exactly equal
    dense_centroid = (centroid.join(n_played, "user_id")
                      .withColumn("value", F.round(F.col("value") * F.col("n_played"))).groupBy("user_id")
                      .agg(F.collect_list(F.struct("feature_idx", "value")).alias("e"))
                      .select("user_id", dense_from_entries("e", N_CONTENT).alias("vec")))
    # a user whose played games have no content features has an all-zero centroid: every score is 0
    scored_users = (users.filter(F.col("n_played") > 0).join(dense_centroid, "user_id", "left")
                    .select(F.col("user_id").alias("key"),
                            F.coalesce("vec", F.array_repeat(F.lit(0.0), N_CONTENT)).cast("array<int>").alias("vec"),
                            (F.col("k") + F.col("n_played")).alias("_need")))
    item_vecs = (vocab.select("item_idx")
                 .join(content.groupBy("item_idx").agg(F.collect_list(F.struct("feature_idx", "value")).alias("e")),
                       "item_idx", "left")
                 .select(_idx_key("item_idx").alias("key"), dense_from_entries("e", N_CONTENT).cast("array<tinyint>").alias("vec")))
    top = blocked_top_n(scored_users, item_vecs, n_col="_need")
    top = (top.select(F.col("lkey").alias("user_id"), F.col("rkey").cast("int").alias("item_idx"), "score")
           .join(played, ["user_id", "item_idx"], "left_anti"))
    pool = top_n_per_group(top.join(users.select("user_id", "k", "n"), "user_id"), ["user_id"],
                           [F.desc("score"), F.asc("item_idx")], F.col("k"), "_pool")
    drawn = top_n_per_group(pool.withColumn("_h", seeded_hash(seed, F.lit("hard"), "user_id", "item_idx")),
                            ["user_id"], [F.asc("_h"), F.asc("item_idx")], F.col("n"), "_draw")
    from_pool = drawn.select("user_id", "item_idx")
    # users without played vocabulary items: n uniform draws with replacement
    blind = (users.filter(F.col("n_played") == 0)
             .select("user_id", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("j"))
             .select("user_id", F.pmod(seeded_hash(seed, F.lit("hard-uniform"), "user_id", "j"),
                                       F.lit(n_vocab)).cast("int").alias("item_idx")))
    chosen = from_pool.unionByName(blind).join(vocab.select("item_idx", "item_name"), "item_idx")
    return chosen.select("user_id", "item_name", F.lit(0).alias("label"), F.lit(1.0).alias("weight"))


def random_negatives(interactions: DataFrame, vocab: DataFrame, seed: int = 42,
                     min_interaction: float = 0.01) -> DataFrame:
    """min(2p, U) distinct unplayed vocabulary names per active user, drawn uniformly.

    With s = 2p + |played|, a user with 2s < N draws 4s + 64 independent indices, each a
    hash of (seed, user, draw), and keeps the first 2p unplayed ones: at least half of all
    names are free at any time, so running short has a chance below 2^-60.  A user with a
    larger s takes all N <= 2s names in the order of a hash per user and name.
    """
    active = _active_users(interactions, min_interaction)
    played = (interactions.select("user_id", "item_name").distinct()
              .join(vocab.select("item_name", F.col("item_idx").cast("int").alias("item_idx")), "item_name")
              .groupBy("user_id").agg(F.collect_list("item_idx").alias("played")))
    n_vocab = vocab.agg(F.count(F.lit(1))).scalar()
    users = (active.join(played, "user_id", "left")
             .withColumn("played", F.coalesce("played", F.array().cast("array<int>")))
             .select("user_id", "played", (2 * F.col("p")).alias("want"),
                     (2 * F.col("p") + F.size("played")).alias("s"), n_vocab.alias("size"))
             .filter("size > 0"))
    key = lambda j: seeded_hash(seed, F.lit("random"), "user_id", j)
    draws = F.transform(F.sequence(F.lit(0), 4 * F.col("s") + 63), lambda j: F.pmod(key(j), F.col("size")).cast("int"))
    names = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda j: F.struct(key(j).alias("key"), j.cast("int").alias("item_idx")))
    order = F.when(2 * F.col("s") >= F.col("size"), F.array_sort(names)["item_idx"]).otherwise(draws)
    # A user's draws stay in one row, so only the names that are kept are sent on.
    kept = users.select("user_id", F.explode(F.slice(F.array_except(order, "played"), F.lit(1), F.col("want").cast("int"))).alias("item_idx"))
    return (kept.join(vocab.select("item_idx", "item_name"), "item_idx")
            .select("user_id", "item_name", F.lit(0).alias("label"), F.lit(1.0).alias("weight")))


def training_pairs(positives: DataFrame, hard: DataFrame, random: DataFrame) -> DataFrame:
    """Bag union of positive, hard-negative and random-negative pairs."""
    return positives.select(*PAIR_COLUMNS).unionByName(hard.select(*PAIR_COLUMNS)).unionByName(random.select(*PAIR_COLUMNS))


def shuffle_key(seed: int = 42) -> Column:
    return seeded_hash(seed, F.lit("shuffle"), *[F.col(c) for c in PAIR_COLUMNS])


def cap_pairs(pairs: DataFrame, cap: int = 500_000, seed: int = 42) -> DataFrame:
    """The first ``cap`` pairs of a seeded shuffle (all of them when fewer)."""
    keyed = pairs.withColumn("_h", shuffle_key(seed))
    ranked = exact_rank(keyed, [F.col("_h")] + [F.col(c) for c in PAIR_COLUMNS], hash_bucket(F.col("_h")), "_r")
    return ranked.filter(F.col("_r") <= cap).select(*PAIR_COLUMNS)


def pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.agg(F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg"),
                     F.count(F.lit(1)).alias("n_total"))


def pair_features(pairs: DataFrame, profiles: DataFrame, vocab: DataFrame, content: DataFrame) -> DataFrame:
    """Model inputs per pair: user features (zeros when unknown), item index (0 when
    unknown) and the item's 320 content slots."""
    dense = (content.groupBy("item_idx").agg(F.collect_list(F.struct("feature_idx", "value")).alias("e"))
             .select("item_idx", dense_from_entries("e", N_CONTENT).cast("array<float>").alias("item_content")))
    zeros_user = F.array_repeat(F.lit(0.0).cast("float"), N_CONTENT + 2)
    zeros_item = F.array_repeat(F.lit(0.0).cast("float"), N_CONTENT)
    # The user's numbers are joined last: few of them are zero, so they would take the most room if sent on with every pair.
    out = (pairs.join(vocab.select("item_name", "item_idx"), "item_name", "left")
           .withColumn("item_idx", F.coalesce("item_idx", F.lit(0)))
           .join(dense, "item_idx", "left")
           .join(profiles.select("user_id", F.col("features").alias("user_features")), "user_id", "left"))
    return out.select("user_id", "item_name", "label", "weight",
                      F.coalesce("user_features", zeros_user).alias("user_features"),
                      F.col("item_idx").cast("int"), F.coalesce("item_content", zeros_item).alias("item_content"))
