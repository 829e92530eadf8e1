"""Checks and updates at a release: a new catalog delivery, and neighbor lists of a new model version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludus.operators.catalog import WEB_CATALOG_COLUMNS
from ludus.operators.ranking import best_products
from ludus.plans.catalog import web_catalog
from ludus.plans.records import web_catalog_from_lines
from ludus.session import new_run_dir
from ludus.sources.keyed import KeyedTable

COMPARED = sorted(set(WEB_CATALOG_COLUMNS) - {"line_no", "id"})


# --- Catalog -------------------------------------------------------------------------------

def last_records(catalog: DataFrame) -> DataFrame:
    """The record with the greatest line number of each id."""
    last = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("line_no")))
    return catalog.withColumn("_last", last).filter("_last = 1").select(WEB_CATALOG_COLUMNS)


def catalog_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """(id, change, changed_fields) for every id of two catalogs with one record an id."""
    side = lambda df, name: df.select("id", F.struct(*COMPARED).alias(name))
    both = side(stored, "old").join(side(delivered, "new"), "id", "full_outer")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    fields = F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), differ).otherwise(F.array().cast("array<string>"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.size("changed_fields") > 0, "changed").otherwise("unchanged"))
    return both.withColumn("changed_fields", fields).select("id", change.alias("change"), "changed_fields")


def apply_delivery(catalog: KeyedTable, delivered: DataFrame, report: str) -> DataFrame:
    """Bring the stored catalog to the state of a full delivery; the changes are written to ``report`` first.

    Only buckets with a changed, new or removed game are written again.
    """
    spark = delivered.sparkSession
    catalog_changes(catalog.read(), delivered).write.parquet(report)
    changes = spark.read.parquet(report)
    catalog.merge(delivered.join(changes.filter("change in ('added', 'changed')"), "id", "left_semi"))
    catalog.erase(changes.filter("change = 'removed'").select("id"))
    return changes


def catalog_update(spark: SparkSession, root: str) -> DataFrame:
    """Apply the catalog delivered as JSON lines to the stored catalog: what changed for each game."""
    folder = new_run_dir(spark, "catalog-update")
    stored, delivered = last_records(web_catalog(spark, root)), last_records(web_catalog_from_lines(spark, root))
    table = KeyedTable(spark, f"{folder}/catalog", stored.schema, "id")
    table.write(stored)
    return apply_delivery(table, delivered, f"{folder}/changes")


# --- Neighbor lists ------------------------------------------------------------------------

def neighbor_changes(spark: SparkSession, root: str, old_version: str | None = None, new_version: str | None = None, n: int = 10) -> DataFrame:
    """How many of each item's ``n`` most similar items stay the same from one model version to the next.

    The lists are exact; each version has a space of its own and is compared with itself only.
    """
    vectors = spark.read.parquet(f"{root}/store_vectors.parquet").dropDuplicates(["item_id", "model_version"])
    ends = vectors.agg(F.min("model_version").alias("old"), F.max("model_version").alias("new")).first()
    version = lambda v: vectors.filter((F.col("model_version") == v) & F.col("embedding").isNotNull()).select(
        F.col("item_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
    old, new = version(old_version or ends.old), version(new_version or ends.new)
    lists = []
    for own, other in ((old, new), (new, old)):
        items = own.join(other, "id", "left_semi")
        lists.append(best_products(items.withColumn("taken", F.array("id")), items, n).select(F.col("left_id").alias("item_id"), "right_id"))
    kept = lists[0].join(lists[1].withColumn("kept", F.lit(1)), ["item_id", "right_id"], "left").groupBy("item_id").agg(
        F.count("*").cast("int").alias("n"), F.count("kept").cast("int").alias("kept"))
    alone = old.join(new, "id", "left_semi").select(F.col("id").alias("item_id"))
    return alone.join(kept, "item_id", "left").select("item_id", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("kept", F.lit(0)).alias("kept"))
