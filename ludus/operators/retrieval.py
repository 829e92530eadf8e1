"""Vector retrieval: current vectors, nearest items, candidates, re-rank and fallbacks.

All user x item and item x item scoring goes through the blocked top-n
operator: scores are computed block by block inside tasks and only each
row's best candidates leave the task.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludus.functions.hashing import seeded_hash
from ludus.functions.text import name_key
from ludus.functions.vectors import dot, l2_norm
from ludus.operators.ranking import blocked_top_n, grouped_top_n, top_n_per_group
from ludus.session import new_run_dir


def latest_user_vectors(user_embeddings: DataFrame) -> DataFrame:
    """Current vector per (user, version): the latest write wins (an upsert by key)."""
    latest = (user_embeddings.groupBy("user_id", "model_version")
              .agg(F.max_by(F.struct("embedding", "updated_at"), F.col("updated_at")).alias("r")))
    return latest.select("user_id", "model_version", "r.embedding", "r.updated_at")


def greatest_version(item_embeddings: DataFrame) -> Column:
    """The greatest model version text, as a scalar subquery."""
    return item_embeddings.agg(F.max("model_version")).scalar()


def version_items(item_embeddings: DataFrame, version=None) -> DataFrame:
    """Item vectors of one version (default: the greatest), non-null, one row per name."""
    v = F.lit(version) if isinstance(version, str) else (version if version is not None
                                                        else greatest_version(item_embeddings))
    return (item_embeddings.filter((F.col("model_version") == v) & F.col("embedding").isNotNull())
            .dropDuplicates(["item_name", "model_version"]))


def version_users(latest: DataFrame, item_embeddings: DataFrame, version=None) -> DataFrame:
    v = F.lit(version) if isinstance(version, str) else (version if version is not None
                                                        else greatest_version(item_embeddings))
    return latest.filter((F.col("model_version") == v) & F.col("embedding").isNotNull())


def similar_items(items: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` other items per item by inner product; ties by neighbor name."""
    side = items.select(F.col("item_name").alias("key"), F.col("embedding").alias("vec"))
    ranked = blocked_top_n(side, side, n=n, exclude_self=True)
    return ranked.select(F.col("lkey").alias("item_name"), F.col("rank").cast("int"),
                         F.col("rkey").alias("neighbor"), "score")


def similar_items_approx(items: DataFrame, n: int = 10, clusters: int | None = None, target_recall: float = 0.95,
                         sample_size: int = 512, seed: int = 42) -> DataFrame:
    """Approximate top ``n`` neighbors with an inverted-file index and a measured recall.

    Items are clustered with k-means (k about the square root of the item
    count).  How many nearest clusters each item must probe is chosen from
    data: for a seeded sample of query items the exact neighbors are computed,
    and the smallest probe count whose probed clusters hold at least
    ``target_recall`` of those neighbors is used for every item.  Each item
    is then scored only against members of its probed clusters, inside
    tasks, and the exact dot product of every kept pair is reported.  On
    strongly clustered vectors few probes suffice.  An item goes on to further
    clusters until those before hold more than ``n`` items, so that none is
    short of neighbors.
    """
    spark = items.sparkSession
    n_items = items.count()
    k = clusters or max(1, min(n_items, int(round(n_items ** 0.5))))
    vec_items = items.select("item_name", array_to_vector("embedding").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=8, featuresCol="features").fit(vec_items)
    # the k centers (k x dim, bounded by the square root of the item count) come from the model
    center_df = spark.createDataFrame([(str(i), [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                      "key string, vec array<double>")
    # nearest clusters by Euclidean distance: maximize x.c - |c|^2 / 2
    center_aug = center_df.select("key", F.concat("vec", F.array(-0.5 * l2_norm("vec") * l2_norm("vec"))).alias("vec"))
    item_aug = items.select(F.col("item_name").alias("key"),
                            F.concat(F.transform("embedding", lambda x: x.cast("double")), F.array(F.lit(1.0))).alias("vec"))
    cluster_rank = blocked_top_n(item_aug, center_aug, n=k).select(
        F.col("lkey").alias("item_name"), F.col("rkey").alias("cluster"), F.col("rank").alias("crank"))
    ranked_path = new_run_dir(spark, "cluster-ranks")     # several steps below start from it
    cluster_rank.write.parquet(ranked_path)
    cluster_rank = spark.read.parquet(ranked_path)
    home = cluster_rank.filter(F.col("crank") == 1).select("item_name", F.col("cluster").alias("home"))
    side = items.select(F.col("item_name").alias("key"), F.col("embedding").alias("vec"))
    # probe count from the recall measured on a seeded sample of queries
    sample = (side.withColumn("_h", seeded_hash(seed, F.lit("probe-sample"), "key"))
              .orderBy("_h", "key").limit(sample_size).drop("_h"))
    truth = blocked_top_n(sample, side, n=n, exclude_self=True).select(
        F.col("lkey").alias("item_name"), F.col("rkey").alias("neighbor"))
    located = (truth.join(home.withColumnRenamed("item_name", "neighbor"), "neighbor")
               .join(cluster_rank, ["item_name"]).filter(F.col("cluster") == F.col("home"))
               .select("crank"))
    needed = located.agg(F.percentile("crank", target_recall).alias("p")).first()["p"]
    probes = int(min(k, max(1, math.ceil(needed or 1))))
    sizes = home.groupBy(F.col("home").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    nearer = Window.partitionBy("item_name").orderBy("crank").rowsBetween(Window.unboundedPreceding, -1)
    reached = (cluster_rank.join(sizes, "cluster", "left")
               .withColumn("before", F.coalesce(F.sum("size").over(nearer), F.lit(0))))
    queries = (reached.filter((F.col("crank") <= probes) | (F.col("before") <= n))
               .select(F.col("item_name").alias("key"), "cluster").join(side, "key"))
    members = home.select(F.col("item_name").alias("key"), F.col("home").alias("cluster")).join(side, "key")
    cands = grouped_top_n(queries, members, ["cluster"], n=n, exclude_self=True)
    ranked = top_n_per_group(cands.dropDuplicates(["lkey", "rkey"]), ["lkey"],
                             [F.desc("score"), F.asc("rkey")], n)
    return ranked.select(F.col("lkey").alias("item_name"), F.col("rank").cast("int"),
                         F.col("rkey").alias("neighbor"), "score")


def candidates(users: DataFrame, items: DataFrame, n: int = 60) -> DataFrame:
    """The ``n`` best items per user by inner product; ties by item name."""
    left = users.select(F.col("user_id").alias("key"), F.col("embedding").alias("vec"))
    right = items.select(F.col("item_name").alias("key"), F.col("embedding").alias("vec"))
    ranked = blocked_top_n(left, right, n=n)
    return ranked.select(F.col("lkey").alias("user_id"), F.col("rank").cast("int"),
                         F.col("rkey").alias("item_name"), "score")


def rerank(cands: DataFrame, played_pairs: DataFrame, meta: DataFrame, count: int = 20,
           context: str = "homepage", per_genre: int = 3) -> DataFrame:
    """Business-rule re-rank of candidates.

    Played games are removed (anti-join), at most ``per_genre`` games per
    primary genre are kept in rank order, the first ``count`` are accepted,
    and in cart context Action and Indie games get a 5 % score boost without
    re-sorting.  Only accepted games advance a genre's count, so the windowed
    form equals walking the list greedily.
    """
    unplayed = cands.join(played_pairs.select("user_id", "item_name"), ["user_id", "item_name"], "left_anti")
    with_genre = (unplayed.join(meta.select("item_name", "genres"), "item_name", "left")
                  .withColumn("primary_genre", F.coalesce(F.try_element_at("genres", F.lit(1)), F.lit("Unknown"))))
    capped = top_n_per_group(with_genre, ["user_id", "primary_genre"], [F.asc("rank")], per_genre, "_g")
    accepted = top_n_per_group(capped.withColumnRenamed("rank", "cand_rank"), ["user_id"],
                               [F.asc("cand_rank")], count, "rank")
    boosted = F.lit(context == "cart") & F.col("primary_genre").isin("Action", "Indie")
    return accepted.select("user_id", F.col("rank").cast("int"), "item_name",
                           F.when(boosted, F.col("score") * F.lit(1.05)).otherwise(F.col("score")).alias("score"),
                           "primary_genre", boosted.alias("boosted"))


def recommend_all(users: DataFrame, reranked: DataFrame, cand_users: DataFrame, popular: DataFrame,
                  version: Column, count: int = 20) -> DataFrame:
    """Model rows for ``users`` with candidates, the popularity list for the other ``users``."""
    model_rows = reranked.join(users, "user_id", "left_semi").select("user_id", "rank", "item_name", "score",
                                 F.lit(None).cast("string").alias("reason"), "boosted",
                                 F.lit("model").alias("source"))
    cold = users.join(cand_users, "user_id", "left_anti")
    fallback_list = (popular.filter(F.col("rank") <= count)
                     .agg(F.collect_list(F.struct("rank", "item_name", "score")).alias("l")))
    fallback = (cold.select("user_id", F.explode(fallback_list.scalar()).alias("p"))
                .select("user_id", F.col("p.rank").cast("int").alias("rank"), F.col("p.item_name").alias("item_name"),
                        F.col("p.score").alias("score"), F.lit("popular").alias("reason"),
                        F.lit(False).alias("boosted"), F.lit("popularity_fallback").alias("source")))
    return model_rows.unionByName(fallback).withColumn("model_version", version)


def unit_sums(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Sum of the (weighted) ``embedding`` rows per user at unit length; users whose sum is zero are left out.

    The vectors are added up before the shuffle, so a user costs one row for each task.
    """
    if weight:
        rows = rows.filter(F.col(weight) != 0)      # adds nothing, and the summarizer rejects users with no other rows
    total = Summarizer.sum(F.col("_vector"), F.col(weight)) if weight else Summarizer.sum(F.col("_vector"))
    summed = (rows.withColumn("_vector", array_to_vector("embedding")).groupBy("user_id")
              .agg(vector_to_array(total).alias("v")).withColumn("_norm", l2_norm("v")))
    return (summed.filter(F.col("_norm") > 0)
            .select("user_id", F.transform("v", lambda x: (x / F.col("_norm")).cast("float")).alias("embedding")))


def fold_in_vectors(interactions: DataFrame, items: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Unit-length interaction-weighted sum of item vectors for users without a stored vector."""
    rows = (interactions.join(stored_users.select("user_id"), "user_id", "left_anti")
            .join(items.select("item_name", "embedding"), "item_name"))
    return unit_sums(rows, "interaction")


def merge_user_vectors(current: DataFrame, new: DataFrame) -> DataFrame:
    """Current vectors with ``new`` ones merged in by user and version.

    The later one stays, and at equal times the new one; ``refreshed`` tells which it was.
    """
    both = (current.withColumn("refreshed", F.lit(False))
            .unionByName(new.select(current.columns).withColumn("refreshed", F.lit(True))))
    latest = F.max_by(F.struct("embedding", "updated_at", "refreshed"), F.struct("updated_at", "refreshed"))
    return both.groupBy("user_id", "model_version").agg(latest.alias("r")).select("user_id", "model_version", "r.*")


def _grams(df: DataFrame, key: str, out: str) -> DataFrame:
    """Every substring of length 1..3 of ``key`` (one row per occurrence)."""
    k = F.col(key)
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.greatest(F.length(k), F.lit(1))),
                                  lambda i: F.array(F.substring(k, i, 1), F.substring(k, i, 2), F.substring(k, i, 3))))
    return df.select("*", F.explode(F.array_distinct(grams)).alias(out)).filter(F.length(out) > 0)


def _containment(containers: DataFrame, ckey: str, contained: DataFrame, nkey: str) -> DataFrame:
    """Pairs where ``ckey`` contains ``nkey``, found by joining on the rarest gram of ``nkey``.

    Every occurrence of ``nkey`` inside ``ckey`` carries all of ``nkey``'s
    grams, so joining on one of them and verifying with ``contains`` is exact
    and never pairs every container with every contained string.
    """
    cgrams = _grams(containers.select(ckey).distinct(), ckey, "gram")
    freq = cgrams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    nonempty = contained.filter(F.length(nkey) > 0).select(nkey).distinct()
    ngrams = (_grams(nonempty, nkey, "gram").filter(F.length("gram") == F.least(F.length(nkey), F.lit(3)))
              .join(freq, "gram"))
    rarest = ngrams.groupBy(nkey).agg(F.min_by("gram", F.struct("df", "gram")).alias("gram"))
    pairs = rarest.join(cgrams, "gram").filter(F.col(ckey).contains(F.col(nkey)))
    return pairs.select(ckey, nkey)


def resolve_names(queries: DataFrame, vocab: DataFrame) -> DataFrame:
    """Map free-text names to vocabulary names in three tiers.

    1. exact name; 2. same key (lower case, trimmed), the largest item_idx
    among names sharing the key; 3. the key of the query contains a name key
    or is contained in one, keys tried in order of their smallest item_idx.
    """
    q = queries.select("query").distinct().withColumn("qk", name_key("query"))
    names = vocab.select("item_name", "item_idx").withColumn("nk", name_key("item_name"))
    keys = names.groupBy("nk").agg(F.max_by("item_name", "item_idx").alias("key_name"),
                                   F.min("item_idx").alias("first_idx"))
    exact = q.join(vocab.select(F.col("item_name").alias("query")), "query", "left_semi") \
             .select("query", F.col("query").alias("resolved"), F.lit(1).alias("tier"))
    by_key = (q.join(exact.select("query"), "query", "left_anti")
              .join(keys, q["qk"] == keys["nk"])
              .select("query", F.col("key_name").alias("resolved"), F.lit(2).alias("tier")))
    rest = q.join(exact.select("query"), "query", "left_anti").join(by_key.select("query"), "query", "left_anti")
    # name key contains query key
    a_pairs = _containment(keys, "nk", rest, "qk")
    # query key contains name key
    b_pairs = _containment(rest, "qk", keys, "nk")
    hits = a_pairs.unionByName(b_pairs)
    first_key = keys.agg(F.min_by(F.struct("first_idx", "key_name"), F.col("first_idx")).alias("f")).scalar()
    blank_key = keys.filter(F.length("nk") == 0).agg(
        F.min_by(F.struct("first_idx", "key_name"), F.col("first_idx")).alias("f")).scalar()
    cand = (hits.join(keys.select("nk", "first_idx", "key_name"), "nk")
            .join(rest.select("query", "qk"), "qk")
            .select("query", F.struct("first_idx", "key_name").alias("c")))
    # an empty query key is contained in every key; an empty name key in every query
    cand = cand.unionByName(rest.filter(F.length("qk") == 0).select("query", first_key.alias("c")))
    cand = cand.unionByName(rest.select("query", blank_key.alias("c")).filter(F.col("c").isNotNull()))
    sub = (cand.groupBy("query").agg(F.min("c").alias("c"))
           .select("query", F.col("c.key_name").alias("resolved"), F.lit(3).alias("tier")))
    unresolved = (rest.join(sub.select("query"), "query", "left_anti")
                  .select("query", F.lit(None).cast("string").alias("resolved"), F.lit(None).cast("int").alias("tier")))
    return exact.unionByName(by_key).unionByName(sub).unionByName(unresolved)


def item_search(vocab: DataFrame, q: str = "forge", limit: int = 10) -> DataFrame:
    """First ``limit`` vocabulary names containing ``q`` (case-insensitive), in index order."""
    hits = vocab.filter(F.lower("item_name").contains(q.lower())).orderBy("item_idx").limit(limit)
    return hits.select(F.row_number().over(Window.orderBy("item_idx")).cast("int").alias("rank"), "item_name")
