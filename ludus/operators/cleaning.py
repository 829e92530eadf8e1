"""Cleaning and feature-engineering stages over raw user libraries and the catalog.

File order is data here ("latest 20", "first row per game"), and Spark has no
row order, so every row carries its ordinal: the record's ``line_no``, the
item's ``position`` in the record's list and the ``catalog_line_no`` of the
catalog line it was joined to (nulls first).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludus.functions.hashing import hash_bucket, seeded_hash
from ludus.functions.text import list_to_text
from ludus.operators.ranking import exact_rank, top_n_per_group

MIN_LONG = -(1 << 63)
ROW_KEY = ["line_no", "position", "catalog_line_no"]


def catalog_line_key() -> Column:
    """``catalog_line_no`` with nulls sorting first."""
    return F.coalesce(F.col("catalog_line_no"), F.lit(MIN_LONG))


def file_order(descending: bool = False) -> list[Column]:
    cols = [F.col("line_no"), F.col("position"), catalog_line_key()]
    return [c.desc() for c in cols] if descending else [c.asc() for c in cols]


def flatten_libraries(libraries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per owned game in list order, plus a quarantine of unreadable records.

    A record with a null item list yields nothing and is quarantined.  The
    first item with a null ``item_id`` ends its record: earlier items stay,
    the record is quarantined.  Empty lists yield nothing.
    """
    first_bad = F.array_position(F.transform("items", lambda x: x["item_id"].isNull()), True)
    base = libraries.select("line_no", "user_id", "items", first_bad.alias("_bad"))
    rows = (base.select("line_no", "user_id", "_bad", F.posexplode("items").alias("position", "item"))
            .filter((F.col("_bad") == 0) | (F.col("position") < F.col("_bad") - 1))
            .select("line_no", F.col("position").cast("int").alias("position"), "user_id",
                    F.col("item.item_id").alias("item_id"), F.col("item.item_name").alias("item_name"),
                    F.col("item.playtime_forever").alias("playtime")))
    quarantine = (base.filter(F.col("items").isNull() | (F.col("_bad") > 0))
                  .select("line_no", "user_id",
                          F.when(F.col("items").isNull(), F.lit("null item list"))
                          .otherwise(F.lit("null item_id")).alias("reason"),
                          F.when(F.col("_bad") > 0, (F.col("_bad") - 1).cast("int")).alias("at_position")))
    return rows, quarantine


def latest_rows(flat: DataFrame, tail: int = 20) -> DataFrame:
    """Each user's last ``tail`` library rows in file order, more if rows share a place."""
    latest_first = Window.partitionBy("user_id").orderBy(F.desc("line_no"), F.desc("position"))
    return flat.withColumn("_recent", F.rank().over(latest_first)).filter(F.col("_recent") <= tail).drop("_recent")


def catalog_rows(catalog: DataFrame) -> DataFrame:
    """Training-side catalog: id renamed ``item_id``, lists and title as stored."""
    return catalog.select("line_no", F.col("id").alias("item_id"), "genres", "tags", "title")


def merge_with_catalog(flat: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join of library rows to catalog lines on the exact item id.

    A row matching k catalog lines appears k times; a miss keeps null
    metadata.  The catalog side is small and fixed in size, so adaptive
    execution broadcasts it; a hot item id never lands in one shuffle task.
    """
    cat = catalog.select(F.col("line_no").alias("catalog_line_no"), "item_id", "genres", "tags", "title")
    merged = flat.join(cat, "item_id", "left")
    return merged.select("line_no", "position", "catalog_line_no", "user_id", "item_id", "playtime",
                         "item_name", "genres", "tags", "title")


def transform_rows(merged: DataFrame, tail: int = 20) -> DataFrame:
    """Implicit rating, lists as text, and each user's latest ``tail`` rows in file order.

    Keeps the catalog lists as arrays too (``genres``, ``tags``) for the
    stages that need them; ``title`` is dropped.
    """
    rated = merged.select(
        "line_no", "position", "catalog_line_no", "user_id", "item_id", "item_name",
        F.coalesce(F.col("playtime"), F.lit(0)).alias("playtime"),
        "genres", "tags")
    rated = (rated.withColumn("rating", F.log1p(F.col("playtime").cast("double")))
             .withColumn("genres_text", list_to_text("genres"))
             .withColumn("tags_text", list_to_text("tags")))
    kept = top_n_per_group(rated, ["user_id"], file_order(descending=True), tail, "_recent")
    return kept.drop("_recent")


def seeded_rank(df: DataFrame, seed: int, purpose: str, key: list, rank_col: str = "rank",
                total_col: str | None = "n_total") -> DataFrame:
    """Exact 1-based rank of rows in a seeded hash order of ``key`` (partition independent)."""
    h = seeded_hash(seed, F.lit(purpose), *key)
    ranked = exact_rank(df.withColumn("_h", h), [F.col("_h")] + [F.col(k) if isinstance(k, str) else k for k in key],
                        hash_bucket(F.col("_h")), rank_col, total_col)
    return ranked.drop("_h")


def split_train_test(rows: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Label each row 'test' or 'train'; exactly ceil(test_fraction * n) rows are test."""
    ranked = seeded_rank(rows, seed, "split", ["line_no", "position", catalog_line_key()])
    limit = F.ceil(F.col("n_total") * F.lit(test_fraction))
    return (ranked.withColumn("split", F.when(F.col("rank") <= limit, F.lit("test")).otherwise(F.lit("train")))
            .drop("rank", "n_total"))


def sample_rows(rows: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Exactly round(fraction * n) rows (half to even) without replacement, seeded."""
    ranked = seeded_rank(rows, seed, "sample", ["line_no", "position", catalog_line_key()])
    limit = F.bround(F.col("n_total") * F.lit(fraction), 0)
    return ranked.filter(F.col("rank") <= limit).drop("rank", "n_total")


def normalize_interactions(transformed: DataFrame) -> DataFrame:
    """First row per (user, game); interaction = ln(1 + playtime) / user max * 5.

    The per-user maximum is a grouped aggregate joined back (not a window), so
    a user with a huge library is pre-aggregated on the map side and the join
    can be split by adaptive skew handling.  Users whose maximum is 0 are
    dropped, as are rows without user, name or interaction.
    """
    first = top_n_per_group(transformed, ["user_id", "item_id"], file_order(), 1, "_first").drop("_first")
    first = first.withColumn("_log", F.log1p(F.col("playtime").cast("double")))
    user_max = first.groupBy("user_id").agg(F.max("_log").alias("_max"))
    out = (first.join(user_max, "user_id")
           .withColumn("interaction", F.try_divide(F.col("_log"), F.col("_max")) * F.lit(5.0)))
    out = out.filter(F.col("_max") > 0).na.drop(subset=["user_id", "item_name", "interaction"])
    return out.select("line_no", "position", "catalog_line_no", "user_id", "item_id", "item_name", "interaction")


def first_items(transformed: DataFrame) -> DataFrame:
    """First row per game id in file order, with its catalog lists ([] when missing).

    ``first_seen`` is the 0-based rank of that row in file order among the
    kept games.
    """
    rows = transformed.filter(F.col("item_id").isNotNull())
    order_key = F.struct(F.col("line_no"), F.col("position"), catalog_line_key().alias("cl"))
    payload = F.struct("line_no", "position", catalog_line_key().alias("cl"), "item_name",
                       F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
                       F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))
    firsts = (rows.groupBy("item_id").agg(F.min_by(payload, order_key).alias("r"))
              .select("item_id", "r.*"))
    ranked = exact_rank(firsts, [F.col("line_no"), F.col("position"), F.col("cl")],
                        F.shiftright(F.col("line_no"), 10), "first_seen")
    return ranked.select("item_id", "item_name", "genres", "tags",
                         (F.col("first_seen") - 1).alias("first_seen"))


def item_vocabulary(items: DataFrame) -> DataFrame:
    """One index per distinct game name, 0..n-1 in first-seen order."""
    named = items.filter(F.col("item_name").isNotNull())
    payload = F.struct("first_seen", "item_id", "genres", "tags")
    firsts = (named.groupBy("item_name").agg(F.min_by(payload, F.col("first_seen")).alias("r"))
              .select("item_name", "r.*"))
    ranked = exact_rank(firsts, [F.col("first_seen")], F.shiftright(F.col("first_seen"), 10), "_r")
    return ranked.select((F.col("_r") - 1).cast("int").alias("item_idx"), "item_name", "item_id",
                         "genres", "tags")
