"""Catalog vocabularies, multi-hot content features and user profiles.

Content features are kept in long form (item_idx, feature_idx, value); dense
arrays are assembled only at the output, per row, from at most 320 entries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludus.functions.vectors import dense_from_entries, to_float_array

N_GENRES = 20
N_TAGS = 300
N_CONTENT = N_GENRES + N_TAGS
EPS = 1e-9
TASK_ROWS = 250_000     # played items whose features one task counts


def feature_vocabularies(vocab: DataFrame, n_genres: int = N_GENRES, n_tags: int = N_TAGS) -> DataFrame:
    """Most frequent genres and tags over the item vocabulary, indexed by rank.

    Every list element counts (repeats too); ties go to the value seen first
    (lowest item_idx, then list position).
    """
    def top(kind: str, column: str, limit: int) -> DataFrame:
        values = (vocab.select("item_idx", F.posexplode(column).alias("pos", "value"))
                  .filter(F.col("value").isNotNull()))
        counted = values.groupBy("value").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("item_idx", "pos")).alias("first"))
        best = counted.orderBy(F.desc("n"), F.asc("first")).limit(limit)
        ranked = best.withColumn("idx", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("first"))) - 1)
        return ranked.select(F.lit(kind).alias("kind"), F.col("idx").cast("int"), "value", "n")
    return top("genre", "genres", n_genres).unionByName(top("tag", "tags", n_tags))


def content_features(vocab: DataFrame, feature_vocab: DataFrame) -> DataFrame:
    """Distinct (item_idx, feature_idx, 1.0): genre slots 0-19, tag slots 20-319."""
    genre_idx = feature_vocab.filter(F.col("kind") == "genre").select(F.col("value").alias("v"), F.col("idx"))
    tag_idx = feature_vocab.filter(F.col("kind") == "tag").select(
        F.col("value").alias("v"), (F.col("idx") + N_GENRES).alias("idx"))
    g = vocab.select("item_idx", F.explode("genres").alias("v")).join(genre_idx, "v")
    t = vocab.select("item_idx", F.explode("tags").alias("v")).join(tag_idx, "v")
    return (g.unionByName(t).select("item_idx", F.col("idx").cast("int").alias("feature_idx"))
            .distinct().withColumn("value", F.lit(1.0)))


def dense_content(content: DataFrame) -> DataFrame:
    """(item_idx, content array<double>[320]) for items with at least one feature."""
    return (content.groupBy("item_idx")
            .agg(F.collect_list(F.struct("feature_idx", "value")).alias("e"))
            .select("item_idx", dense_from_entries("e", N_CONTENT).alias("content")))


def user_profiles(interactions: DataFrame, vocab: DataFrame, content: DataFrame) -> DataFrame:
    """322-value user vectors: weighted mean content, then normalized total weight and row count.

    Valid rows are those whose name is in the vocabulary with interaction > 0.
    Slot sums are grouped by (user, feature), so no user's rows meet in one
    task; the two corpus maxima are scalar subqueries.
    """
    valid = (interactions.join(vocab.select("item_name", "item_idx"), "item_name")
             .filter(F.col("interaction") > 0))
    totals = valid.groupBy("user_id").agg(F.sum("interaction").alias("raw_total"),
                                          F.count(F.lit(1)).alias("raw_count"))
    slots = (valid.join(content.select("item_idx", "feature_idx"), "item_idx")
             .groupBy("user_id", "feature_idx").agg(F.sum("interaction").alias("s")))
    slots = (slots.join(totals.select("user_id", "raw_total"), "user_id")
             .withColumn("value", F.col("s") / (F.col("raw_total") + F.lit(EPS))))
    dense = (slots.groupBy("user_id").agg(F.collect_list(F.struct("feature_idx", "value")).alias("e"))
             .select("user_id", dense_from_entries("e", N_CONTENT).alias("content")))
    users = interactions.select("user_id").distinct()
    max_total = totals.agg(F.max("raw_total")).scalar()
    max_count = totals.agg(F.max("raw_count")).scalar()
    out = (users.join(totals, "user_id", "left").join(dense, "user_id", "left")
           .withColumn("raw_total", F.coalesce("raw_total", F.lit(0.0)))
           .withColumn("raw_count", F.coalesce("raw_count", F.lit(0)).cast("long")))
    zeros = F.array_repeat(F.lit(0.0), N_CONTENT)
    tail = F.array(F.col("raw_total") / (F.coalesce(max_total, F.lit(0.0)) + F.lit(EPS)),
                   F.col("raw_count") / (F.coalesce(max_count, F.lit(0)) + F.lit(EPS)))
    features = F.concat(F.coalesce("content", zeros), tail)
    return out.select("user_id", features.cast("array<float>").alias("features"), "raw_total", "raw_count")


def played_item_idx(interactions: DataFrame, vocab: DataFrame, min_interaction: float = 0.01) -> DataFrame:
    """Distinct (user_id, item_idx) played by users with at least one row above ``min_interaction``."""
    active = interactions.filter(F.col("interaction") > min_interaction).select("user_id").distinct()
    rows = interactions.join(vocab.select("item_name", "item_idx"), "item_name").select("user_id", "item_idx")
    return rows.join(active, "user_id", "left_semi").distinct()


def content_centroid(interactions: DataFrame, vocab: DataFrame, content: DataFrame,
                     min_interaction: float = 0.01) -> DataFrame:
    """Unweighted mean content of each active user's distinct played items (non-zero slots).

    A user's features are counted in one task, for about ``TASK_ROWS`` played items at a time.
    """
    items = content.groupBy("item_idx").agg(F.collect_list("feature_idx").alias("features"))
    played = played_item_idx(interactions, vocab, min_interaction).join(items, "item_idx", "left")
    tasks = max(interactions.sparkSession.sparkContext.defaultParallelism, math.ceil(interactions.count() / TASK_ROWS))
    users = (played.repartition(tasks, "user_id").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n_played"), F.flatten(F.collect_list("features")).alias("features")))
    return (users.select("user_id", "n_played", F.explode("features").alias("feature_idx"))
            .groupBy("user_id", "n_played", "feature_idx").agg(F.count(F.lit(1)).alias("k"))
            .select("user_id", F.col("feature_idx").cast("int"), (F.col("k") / F.col("n_played")).alias("value")))


def played_sets(interactions: DataFrame) -> DataFrame:
    """Sorted distinct game names per user (deduplicated before collecting)."""
    pairs = interactions.select("user_id", "item_name").filter(F.col("item_name").isNotNull()).distinct()
    return (pairs.groupBy("user_id").agg(F.array_sort(F.collect_list("item_name")).alias("played"))
            .withColumn("n_played", F.size("played")))


def item_meta(vocab: DataFrame, n_tags: int = 20) -> DataFrame:
    """Serving metadata: genres in source order, first ``n_tags`` tags, in stock."""
    return vocab.select("item_name", "genres", F.slice("tags", 1, n_tags).alias("tags"),
                        F.lit(True).alias("in_stock"))


def content_embeddings(vocab: DataFrame, content: DataFrame) -> DataFrame:
    """Unit-length 320-value multi-hot vector per item; an item without features is all zeros."""
    feats = content.groupBy("item_idx").agg(F.collect_list(F.struct("feature_idx", "value")).alias("e"))
    unit = feats.select("item_idx", F.transform("e", lambda x: F.struct(
        x["feature_idx"].alias("feature_idx"), (F.lit(1.0) / F.sqrt(F.size("e").cast("double"))).alias("value"))).alias("e"))
    joined = vocab.select("item_idx", "item_name").join(unit, "item_idx", "left")
    return joined.select("item_idx", "item_name", to_float_array(dense_from_entries("e", N_CONTENT)).alias("vector"))


def popularity(interactions: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` games with the largest summed interaction; ties by name."""
    scores = interactions.groupBy("item_name").agg(F.sum("interaction").alias("score"))
    best = scores.orderBy(F.desc("score"), F.asc("item_name")).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("score"), F.asc("item_name"))))
    return ranked.select(F.col("rank").cast("int"), "item_name", "score", F.lit("popularity").alias("source"))
