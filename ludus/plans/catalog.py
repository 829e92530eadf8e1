"""Catalog browse queries over the raw catalog, and lenient list parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.functions.parse import safe_parse
from ludus.functions.text import list_to_text
from ludus.operators import catalog as cat
from ludus.sources.tables import read_table


def web_catalog(spark: SparkSession, root: str) -> DataFrame:
    return cat.build_web_catalog(read_table(spark, root, "game_catalog"))


def build_web_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Browse records with required name and id, normalized price and lists."""
    return web_catalog(spark, root)


def genre_facets(spark: SparkSession, root: str) -> DataFrame:
    """Genre counts across the web catalog, most frequent first."""
    return cat.genre_facets(web_catalog(spark, root)).orderBy(F.desc("n"), F.asc("genre"))


def catalog_page(spark: SparkSession, root: str, genre: str = "action", q: str = " the ", page: int = 2,
                 size: int = 10) -> DataFrame:
    """One page of the filtered, name-sorted catalog."""
    return cat.catalog_page(web_catalog(spark, root), genre, q, page, size)


def title_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Catalog record of each game name seen in the event stream, by exact name."""
    queries = read_table(spark, root, "game_events").select(F.col("item_name").alias("query"))
    return cat.title_lookup(queries, web_catalog(spark, root))


def price_label(spark: SparkSession, root: str) -> DataFrame:
    """Display label of each catalog price."""
    return cat.price_labels(web_catalog(spark, root))


def safe_parse_lists(spark: SparkSession, root: str) -> DataFrame:
    """Catalog genre and tag lists rendered as text, then parsed back with the lenient rules."""
    catalog = read_table(spark, root, "game_catalog")
    rendered = catalog.select("line_no", F.explode(F.array(
        F.struct(F.lit("genres").alias("field"), F.when(F.col("genres").isNotNull(), list_to_text("genres")).alias("text")),
        F.struct(F.lit("tags").alias("field"), F.when(F.col("tags").isNotNull(), list_to_text("tags")).alias("text")),
    )).alias("r"))
    return rendered.select("line_no", "r.field", safe_parse("r.text").alias("parsed"))


WEB_CATALOG_CTE_SQL = r"""
WITH base AS (
  SELECT *, coalesce(nullif(app_name, ''), nullif(title, '')) AS name,
         lower(trim(price)) AS s,
         regexp_extract(replace(replace(lower(trim(price)), '$', ''), ',', ''),
                        '^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS lead
  FROM game_catalog
),
web AS (
  SELECT line_no, id, name AS app_name, coalesce(genres, []) AS genres, coalesce(tags, []) AS tags,
         coalesce(specs, []) AS specs,
         CASE WHEN price IS NULL OR price = '' OR s IN ('free to play', 'free', 'free demo', 'play for free') THEN NULL
              WHEN lead <> '' THEN TRY_CAST(lead AS DOUBLE) END AS price_amount,
         CASE WHEN price IS NULL OR price = '' OR s IN ('free to play', 'free', 'free demo', 'play for free') THEN 'Free'
              WHEN lead <> '' THEN NULL ELSE s END AS price_label,
         nullif(release_date, '') AS release_date, nullif(sentiment, '') AS sentiment,
         nullif(developer, '') AS developer, nullif(publisher, '') AS publisher,
         trim(regexp_replace(name, '[\\/*?:"<>|''%]', '', 'g')) AS image_filename
  FROM base WHERE id IS NOT NULL AND id <> '' AND name IS NOT NULL
)
"""

BUILD_WEB_CATALOG_SQL = WEB_CATALOG_CTE_SQL + "SELECT * FROM web"

GENRE_FACETS_SQL = WEB_CATALOG_CTE_SQL + """
SELECT genre, count(*) AS n FROM (SELECT unnest(genres) AS genre FROM web) WHERE genre IS NOT NULL GROUP BY genre
"""

TITLE_LOOKUP_SQL = WEB_CATALOG_CTE_SQL + """
SELECT q.query, w.line_no, w.id, w.price_amount, w.price_label
FROM (SELECT DISTINCT item_name AS query FROM game_events) q
LEFT JOIN (SELECT * FROM web QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY line_no) = 1) w
  ON w.app_name = q.query
"""

PRICE_LABEL_SQL = WEB_CATALOG_CTE_SQL + """
SELECT line_no,
       CASE WHEN price_amount IS NOT NULL THEN '$' || printf('%.2f', round(price_amount, 2))
            WHEN lower(price_label) LIKE '%free%' THEN 'Free' ELSE price_label END AS label
FROM web
"""


def catalog_build_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines read, records written and lines skipped by the web catalog build."""
    raw = read_table(spark, root, "game_catalog")
    return cat.catalog_build_counts(raw, cat.build_web_catalog(raw))


CATALOG_BUILD_COUNTS_SQL = WEB_CATALOG_CTE_SQL + """
SELECT (SELECT count(*) FROM game_catalog) AS lines_read, (SELECT count(*) FROM web) AS records_written,
       (SELECT count(*) FROM game_catalog) - (SELECT count(*) FROM web) AS lines_skipped
"""
