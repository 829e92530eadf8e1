"""Web catalog build and browse operators: projection, price rules, facets, paging, lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludus.functions.text import ensure_list, file_safe_name, normalized_price, null_if_empty, price_display

WEB_CATALOG_COLUMNS = ["line_no", "id", "app_name", "genres", "tags", "specs", "price_amount", "price_label",
                       "release_date", "sentiment", "developer", "publisher", "image_filename"]


def build_web_catalog(catalog: DataFrame) -> DataFrame:
    """Browse records: rows with an id and a name (app_name, else title), normalized fields."""
    name = F.coalesce(null_if_empty("app_name"), null_if_empty("title"))
    kept = catalog.filter(F.col("id").isNotNull() & (F.col("id") != "") & name.isNotNull())
    amount, label = normalized_price("price")
    return kept.select(
        "line_no", "id", name.alias("app_name"),
        ensure_list("genres").alias("genres"), ensure_list("tags").alias("tags"), ensure_list("specs").alias("specs"),
        amount.alias("price_amount"), label.alias("price_label"),
        null_if_empty("release_date").alias("release_date"), null_if_empty("sentiment").alias("sentiment"),
        null_if_empty("developer").alias("developer"), null_if_empty("publisher").alias("publisher"),
        file_safe_name(name).alias("image_filename"))


def catalog_build_counts(catalog: DataFrame, web: DataFrame) -> DataFrame:
    """Lines read, records written and lines skipped by the catalog build."""
    read = catalog.agg(F.count(F.lit(1)).alias("n")).scalar()
    written = web.agg(F.count(F.lit(1)).alias("n")).scalar()
    spark = catalog.sparkSession
    return spark.range(1).select(read.alias("lines_read"), written.alias("records_written"),
                                 (read - written).alias("lines_skipped"))


def name_order() -> list:
    """Catalog display order: root Unicode collation of the name, then line number."""
    return [F.collate(F.col("app_name"), "UNICODE").asc(), F.col("line_no").asc()]


def genre_facets(web: DataFrame) -> DataFrame:
    """Occurrences of each genre value over all records (repeats in a record count)."""
    return (web.select(F.explode("genres").alias("genre")).filter(F.col("genre").isNotNull())
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n")))


def catalog_page(web: DataFrame, genre: str = "action", q: str = " the ", page: int = 2, size: int = 10) -> DataFrame:
    """One page of the filtered, name-sorted catalog with the filtered total and a has-more flag."""
    rows = web
    if genre:
        rows = rows.filter(F.exists("genres", lambda g: F.lower(g) == F.lit(genre.lower())))
    if q.strip():
        rows = rows.filter(F.lower("app_name").contains(q.strip().lower()))
    total = rows.agg(F.count(F.lit(1))).scalar()
    first = (page - 1) * size
    head = rows.orderBy(*name_order()).limit(page * size)
    numbered = head.withColumn("pos", F.row_number().over(Window.orderBy(*name_order())).cast("int"))
    return (numbered.filter(F.col("pos") > first)
            .select("pos", "line_no", "app_name", total.alias("total"),
                    (F.lit(first + size) < total).alias("has_more")))


def title_lookup(queries: DataFrame, web: DataFrame) -> DataFrame:
    """Record of each queried name by exact name; the smallest line number wins."""
    firsts = (web.groupBy("app_name")
              .agg(F.min_by(F.struct("line_no", "id", "price_amount", "price_label"), F.col("line_no")).alias("r"))
              .select(F.col("app_name").alias("query"), "r.*"))
    return queries.select("query").distinct().join(firsts, "query", "left")


def price_labels(web: DataFrame) -> DataFrame:
    return web.select("line_no", price_display("price_amount", "price_label").alias("label"))


def last_record_by_name(web: DataFrame) -> DataFrame:
    """One record per name: the largest line number wins."""
    return (web.groupBy("app_name")
            .agg(F.max_by(F.struct("line_no", "id", "price_amount", "price_label", "genres", "developer"),
                          F.col("line_no")).alias("r"))
            .select("app_name", "r.*"))


def price_text(amount, label):
    """Price of a record as text: the number when there is one, else the label."""
    return F.coalesce(F.regexp_replace(F.format_number(F.col(amount), 2), ",", ""), F.col(label))


def enrich(recs: DataFrame, web: DataFrame) -> DataFrame:
    """Recommendation rows with their catalog record; rows without a record are dropped."""
    records = last_record_by_name(web).withColumnRenamed("app_name", "item_name")
    return (recs.join(records, "item_name")
            .select("user_id", "rank", "item_name", "id", price_text("price_amount", "price_label").alias("price"),
                    "genres", "developer"))
