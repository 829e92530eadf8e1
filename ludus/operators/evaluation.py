"""Offline evaluation: hold-out users, ranking metrics, similarity quality and
embedding sanity checks, and the deployment gate.

Set-valued comparisons (positives within a top-K list, co-played
neighbors) are joins on (user, item) or (item, neighbor) keys; within-group
pairwise means are computed from vector sums, never from all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludus.functions.hashing import hash_bucket
from ludus.functions.vectors import l2_norm
from ludus.operators.ranking import exact_rank

RECALL_KS = [10, 20, 50, 100]
NDCG_KS = [10, 20, 50]


def holdout_users(users: DataFrame, seed: int = 42, fraction: float = 0.1) -> DataFrame:
    """The first floor(fraction * n) users in the order of SHA-256('seed:' + user_id) hex, ties by id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("user_id")), 256)
    keyed = users.select("user_id").distinct().withColumn("_d", digest)
    ranked = exact_rank(keyed, [F.col("_d"), F.col("user_id")],
                        F.conv(F.substring("_d", 1, 5), 16, 10).cast("long"), "_r", "_n")
    return ranked.filter(F.col("_r") <= F.floor(F.col("_n") * F.lit(fraction))).select("user_id")


def eval_positives(holdout: DataFrame, interactions: DataFrame, vocab: DataFrame,
                   threshold: float = 0.5, minimum: int = 5) -> DataFrame:
    """Distinct liked vocabulary games (interaction > threshold) of held-out users with at least ``minimum``."""
    liked = (interactions.filter(F.col("interaction") > threshold)
             .join(holdout, "user_id", "left_semi")
             .join(vocab.select("item_name"), "item_name", "left_semi")
             .select("user_id", "item_name").distinct())
    enough = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= minimum)
    return liked.join(enough.select("user_id"), "user_id", "left_semi")


def _per_k(users: DataFrame, ks: list[int]) -> DataFrame:
    return users.select("user_id", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))


def recall_at_k(positives: DataFrame, ranked: DataFrame, users: DataFrame, ks: list[int] = RECALL_KS) -> DataFrame:
    """Mean over ``users`` of |positives within the top K| / |positives| for each K.

    ``ranked`` holds (user_id, item_name, rank); a user without hits counts
    with recall 0.
    """
    n_pos = positives.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pos"))
    hits = ranked.join(positives, ["user_id", "item_name"]).select("user_id", "rank")
    per_k = hits.select("user_id", "rank", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    counted = per_k.filter(F.col("rank") <= F.col("k")).groupBy("user_id", "k").agg(F.count(F.lit(1)).alias("h"))
    grid = _per_k(n_pos, ks).join(n_pos, "user_id").join(counted, ["user_id", "k"], "left")
    per_user = grid.select("k", (F.coalesce("h", F.lit(0)) / F.col("n_pos")).alias("r"))
    agg = per_user.groupBy("k").agg(F.avg("r").alias("recall"), F.count(F.lit(1)).alias("n_users"))
    spark = positives.sparkSession
    all_k = spark.createDataFrame([(k,) for k in ks], "k int")
    return (all_k.join(agg, "k", "left")
            .select(F.col("k").cast("int"), F.coalesce("recall", F.lit(0.0)).alias("recall"),
                    F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users")))


def ndcg_at_k(positives: DataFrame, ranked: DataFrame, users: DataFrame, ks: list[int] = NDCG_KS) -> DataFrame:
    """Binary-gain NDCG@K averaged over ``users`` (0 when the ideal DCG is 0)."""
    n_pos = positives.join(users, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pos"))
    hits = (ranked.join(positives, ["user_id", "item_name"])
            .select("user_id", "rank", F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")))
    dcg = (hits.filter(F.col("rank") <= F.col("k"))
           .groupBy("user_id", "k").agg(F.sum(F.lit(1.0) / F.log2(F.col("rank") + 1)).alias("dcg")))
    grid = _per_k(n_pos, ks).join(n_pos, "user_id").join(dcg, ["user_id", "k"], "left")
    ideal = F.aggregate(F.sequence(F.lit(1), F.greatest(F.least("n_pos", "k"), F.lit(1))), F.lit(0.0),
                        lambda acc, i: acc + F.lit(1.0) / F.log2(i + 1))
    ideal = F.when(F.least("n_pos", "k") > 0, ideal).otherwise(F.lit(0.0))
    per_user = grid.select("k", F.when(ideal > 0, F.coalesce("dcg", F.lit(0.0)) / ideal)
                           .otherwise(F.lit(0.0)).alias("v"))
    agg = per_user.groupBy("k").agg(F.avg("v").alias("ndcg"))
    spark = positives.sparkSession
    all_k = spark.createDataFrame([(k,) for k in ks], "k int")
    return all_k.join(agg, "k", "left").select(F.col("k").cast("int"), F.coalesce("ndcg", F.lit(0.0)).alias("ndcg"))


def popularity_ranking(interactions: DataFrame, n: int = 100) -> DataFrame:
    """Global popularity list: summed interaction per name, ties by name; ranks 1..n."""
    scores = interactions.groupBy("item_name").agg(F.sum("interaction").alias("score"))
    best = scores.orderBy(F.desc("score"), F.asc("item_name")).limit(n)
    return best.select("item_name", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("item_name"))).alias("rank"))


def popularity_ranked_for(users: DataFrame, popular: DataFrame) -> DataFrame:
    """The same popular list for each evaluated user, attached without a join (the list is bounded)."""
    lst = popular.agg(F.collect_list(F.struct("item_name", "rank")).alias("l")).scalar()
    return users.select("user_id", F.explode(lst).alias("p")).select("user_id", "p.item_name", "p.rank")


def recall_lift(model: DataFrame, base: DataFrame) -> DataFrame:
    """Lift of model recall over the baseline per K, with the all-K pass flag."""
    j = (model.select("k", F.col("recall").alias("model_recall"))
         .join(base.select("k", F.col("recall").alias("base_recall")), "k"))
    lift = (F.col("model_recall") - F.col("base_recall")) / F.greatest(F.col("base_recall"), F.lit(1e-9)) * 100
    out = j.select("k", "model_recall", "base_recall", lift.alias("lift_pct"))
    out = out.withColumn("passed", F.col("lift_pct") > 0)
    all_passed = out.agg(F.bool_and("passed")).scalar()
    return out.withColumn("all_passed", F.coalesce(all_passed, F.lit(False)))


def tag_jaccard(similar: DataFrame, vocab: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Mean Jaccard of tag sets over (item, neighbor) pairs where both tag sets are non-empty."""
    tags = vocab.select("item_name", F.array_distinct("tags").alias("t"))
    a = tags.select(F.col("item_name"), F.col("t").alias("ta"))
    b = tags.select(F.col("item_name").alias("neighbor"), F.col("t").alias("tb"))
    pairs = (similar.select("item_name", "neighbor").join(a, "item_name").join(b, "neighbor")
             .filter((F.size("ta") > 0) & (F.size("tb") > 0)))
    j = F.size(F.array_intersect("ta", "tb")) / F.size(F.array_union("ta", "tb"))
    agg = pairs.agg(F.avg(j).alias("m"), F.count(F.lit(1)).alias("n_pairs"))
    return agg.select(F.coalesce("m", F.lit(0.0)).alias("mean_jaccard"), "n_pairs",
                      (F.coalesce("m", F.lit(0.0)) > threshold).alias("passed"))


def _numbered(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a text column with a number each, which takes less room than the text."""
    keyed = df.select(column).distinct().withColumn("_h", F.xxhash64(column))
    return exact_rank(keyed, [F.col("_h"), F.col(column)], hash_bucket(F.col("_h")), "number").select(column, "number")


def coplay_rate(similar: DataFrame, interactions: DataFrame, min_interaction: float = 0.01,
                threshold: float = 0.4) -> DataFrame:
    """Mean share of each item's neighbors that some user also played with it.

    Every play meets all neighbors of its game, so users and games are numbered before.
    """
    played = interactions.filter(F.col("interaction") > min_interaction).select("user_id", "item_name").distinct()
    users = _numbered(played, "user_id").select("user_id", F.col("number").alias("user"))
    items = _numbered(played, "item_name")
    hist = (played.join(users, "user_id").join(items.withColumnRenamed("number", "item"), "item_name")
            .select("user", "item"))
    sizes = hist.groupBy("user").agg(F.count(F.lit(1)).alias("_h"))
    with_coplay = hist.join(sizes.filter(F.col("_h") >= 2), "user", "left_semi").select("item").distinct()
    # a neighbor that nobody played keeps its row, without a number
    nbrs = (similar.select("item_name", "neighbor").distinct()
            .join(items.withColumnRenamed("number", "item"), "item_name").join(with_coplay, "item", "left_semi")
            .join(items.select(F.col("item_name").alias("neighbor"), F.col("number").alias("other")), "neighbor", "left")
            .groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.collect_list("other").alias("others")))
    # (user, item, other) for users who played the item, then keep pairs the user also played
    via_users = hist.join(nbrs, "item").select("user", "item", F.explode("others").alias("other"))
    coplayed = (via_users.join(hist.select("user", F.col("item").alias("other")), ["user", "other"], "left_semi")
                .select("item", "other").distinct().groupBy("item").agg(F.count(F.lit(1)).alias("hits")))
    per_item = nbrs.select("item", "n").join(coplayed, "item", "left").select((F.coalesce("hits", F.lit(0)) / F.col("n")).alias("rate"))
    agg = per_item.agg(F.avg("rate").alias("m"), F.count(F.lit(1)).alias("n_items"))
    return agg.select(F.coalesce("m", F.lit(0.0)).alias("mean_rate"), "n_items",
                      (F.coalesce("m", F.lit(0.0)) > threshold).alias("passed"))


def dead_dimensions(item_embeddings: DataFrame, threshold: float = 1e-4, max_dead: int = 10) -> DataFrame:
    """Per version: dimensions whose population variance across items is below ``threshold``."""
    vals = (item_embeddings.filter(F.col("embedding").isNotNull())
            .dropDuplicates(["item_name", "model_version"])
            .select("model_version", F.posexplode("embedding").alias("d", "x")))
    var = vals.groupBy("model_version", "d").agg(F.var_pop(F.col("x").cast("double")).alias("v"))
    out = var.groupBy("model_version").agg(F.count(F.lit(1)).cast("int").alias("dims"),
                                           F.count_if(F.col("v") < threshold).cast("int").alias("dead"))
    return out.withColumn("passed", F.col("dead") < max_dead)


def off_norm_vectors(item_embeddings: DataFrame, latest_users: DataFrame, tol: float = 2e-5) -> DataFrame:
    """Vectors whose L2 norm is off unit length by more than ``tol``; null vectors are off too."""
    items = item_embeddings.dropDuplicates(["item_name", "model_version"]).select(
        F.lit("item").alias("kind"), F.col("item_name").alias("name"), "model_version", l2_norm("embedding").alias("norm"))
    users = latest_users.select(F.lit("user").alias("kind"), F.col("user_id").alias("name"), "model_version",
                                l2_norm("embedding").alias("norm"))
    both = items.unionByName(users)
    return both.filter(F.col("norm").isNull() | (F.abs(F.col("norm") - 1) > tol))


def cluster_coherence(feature_vocab: DataFrame, vocab: DataFrame, items: DataFrame,
                      threshold: float = 0.3) -> DataFrame:
    """Mean dot product over ordered pairs of different items within each genre group.

    Uses sum over pairs a != b of a.b = |sum v|^2 - sum |v|^2, so a genre
    with many items costs one pass over its members, not all their pairs.
    """
    genres = feature_vocab.filter(F.col("kind") == "genre").select(F.col("value").alias("genre"))
    members = (vocab.select("item_name", F.explode("genres").alias("genre")).join(genres, "genre")
               .join(items.select("item_name", "embedding"), "item_name").dropDuplicates(["genre", "item_name"]))
    sums = (members.select("genre", F.posexplode("embedding").alias("d", "x"))
            .groupBy("genre", "d").agg(F.sum(F.col("x").cast("double")).alias("s"))
            .groupBy("genre").agg(F.sum(F.col("s") * F.col("s")).alias("sq_of_sum")))
    stats = members.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))).alias("sum_sq"))
    out = stats.filter(F.col("n_items") >= 2).join(sums, "genre")
    mean = (F.col("sq_of_sum") - F.col("sum_sq")) / (F.col("n_items") * (F.col("n_items") - 1))
    return out.select("genre", F.col("n_items").cast("long"), mean.alias("mean_sim"), (mean > threshold).alias("passed"))


def artifact_consistency(item_embeddings: DataFrame, vocab: DataFrame, tol: float = 1e-4) -> DataFrame:
    """Per version: one vector per vocabulary item and unit norms."""
    n_vocab = vocab.agg(F.count(F.lit(1))).scalar()
    rows = item_embeddings.filter(F.col("embedding").isNotNull()).dropDuplicates(["item_name", "model_version"])
    in_vocab = rows.join(vocab.select("item_name"), "item_name", "left_semi")
    counts = in_vocab.groupBy("model_version").agg(F.count(F.lit(1)).alias("n_vectors"))
    units = rows.groupBy("model_version").agg(F.bool_and(F.abs(l2_norm("embedding") - 1) <= tol).alias("all_unit"))
    versions = item_embeddings.select("model_version").distinct()
    out = (versions.join(counts, "model_version", "left").join(units, "model_version", "left")
           .select("model_version", n_vocab.alias("n_vocab"), F.coalesce("n_vectors", F.lit(0)).alias("n_vectors"),
                   F.coalesce("all_unit", F.lit(True)).alias("all_unit")))
    out = out.withColumn("counts_match", F.col("n_vectors") == F.col("n_vocab"))
    return out.select("model_version", "n_vocab", "n_vectors", "counts_match", "all_unit",
                      (F.col("counts_match") & F.col("all_unit")).alias("ok"))


def deploy_gate(metrics: DataFrame, min_recall_20: float = 0.15, min_ndcg_20: float = 0.05) -> DataFrame:
    """Publication decision from a metrics table (metric, value); missing metrics count as 0."""
    def metric(name: str):
        return F.coalesce(F.max(F.when(F.col("metric") == name, F.col("value"))), F.lit(0.0))
    m = metrics.agg(metric("baseline_gate_passed").alias("b"), metric("recall_20").alias("recall_20"),
                    metric("ndcg_20").alias("ndcg_20"))
    reason = (F.when(F.col("b") != 1, F.lit("baseline"))
              .when(F.col("recall_20") < min_recall_20, F.lit("recall_20"))
              .when(F.col("ndcg_20") < min_ndcg_20, F.lit("ndcg_20")))
    return m.select(reason.isNull().alias("passed"), reason.alias("reason"), "recall_20", "ndcg_20")
