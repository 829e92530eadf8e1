"""Training-side queries: cleaning, feature engineering, vocabularies and profiles.

Every function takes (spark, root) where ``root`` is the folder holding the
store's Parquet tables, and returns a lazy DataFrame with the documented
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import cleaning, features
from ludus.plans.stages import Stages

TRANSFORMED_COLUMNS = ["line_no", "position", "catalog_line_no", "user_id", "item_id", "item_name",
                       "playtime", "rating", "genres_text", "tags_text"]


def ingest_user_libraries(spark: SparkSession, root: str) -> DataFrame:
    """Raw user records flattened to one row per owned game, in source order."""
    return Stages(spark, root).flat


def library_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records that could not be read completely, with the reason."""
    return Stages(spark, root).quarantine


def ingest_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Catalog lines as the training side reads them (id as item_id, lists, title)."""
    return Stages(spark, root).catalog


def merge_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Library rows left-joined to catalog metadata by item id."""
    return Stages(spark, root).merged


def transform_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Implicit rating, lists as text, each user's latest 20 merged rows."""
    return Stages(spark, root).transformed.select(*TRANSFORMED_COLUMNS)


def train_test_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded disjoint 80/20 split of the transformed rows."""
    rows = Stages(spark, root).transformed.select(*cleaning.ROW_KEY)
    return cleaning.split_train_test(rows, seed).select(*cleaning.ROW_KEY, "split")


def sample_fraction(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Seeded sample of exactly round(fraction * n) transformed rows."""
    rows = Stages(spark, root).transformed.select(*cleaning.ROW_KEY, "user_id", "item_id")
    return cleaning.sample_rows(rows, fraction, seed)


def normalized_interactions(spark: SparkSession, root: str) -> DataFrame:
    """First row per (user, game) with interaction scaled to 0..5 by the user's maximum."""
    return Stages(spark, root).normalized


def item_table(spark: SparkSession, root: str) -> DataFrame:
    """First row per game id with name, genre and tag lists and first-seen rank."""
    return Stages(spark, root).items


def item_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """One dense index per distinct game name in first-seen order."""
    return Stages(spark, root).vocab


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the stage-one tables: items, interaction rows, distinct users."""
    st = Stages(spark, root)
    n_items = st.items.agg(F.count(F.lit(1)).alias("n_items"))
    inter = st.normalized.agg(F.count(F.lit(1)).alias("n_interactions"),
                              F.count_distinct("user_id").alias("n_users"))
    return _one_row(n_items, inter)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Side-by-side combination of one-row aggregates (each a scalar subquery)."""
    spark = frames[0].sparkSession
    cols = []
    for f in frames:
        for name in f.columns:
            cols.append(f.select(name).scalar().alias(name))
    return spark.range(1).select(*cols)


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after each stage of the cleaning and feature jobs."""
    st = Stages(spark, root)
    split = cleaning.split_train_test(st.transformed.select(*cleaning.ROW_KEY))
    stages = [
        ("records", st.libraries),
        ("flattened", st.flat),
        ("quarantined", st.quarantine),
        ("merged", st.merged),
        ("after_tail", st.transformed),
        ("train", split.filter(F.col("split") == "train")),
        ("test", split.filter(F.col("split") == "test")),
    ]
    out = None
    for name, df in stages:
        row = df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows")
        out = row if out is None else out.unionByName(row)
    return out


def feature_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 genres and top 300 tags over the item vocabulary."""
    return Stages(spark, root).feature_vocab


def content_features(spark: SparkSession, root: str) -> DataFrame:
    """Multi-hot content features in long form."""
    return Stages(spark, root).content


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """322-value interaction-weighted user vectors."""
    return Stages(spark, root).profiles


def content_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Mean content of each active user's distinct played items."""
    return Stages(spark, root).centroid


def played_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct played game names per user."""
    return Stages(spark, root).played


def item_meta(spark: SparkSession, root: str) -> DataFrame:
    """Serving metadata per item."""
    return features.item_meta(Stages(spark, root).vocab)


def content_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length multi-hot content vector per item."""
    st = Stages(spark, root)
    return features.content_embeddings(st.vocab, st.content)


def popularity_top50(spark: SparkSession, root: str) -> DataFrame:
    """The 50 games with the largest summed interaction: the cold-start list."""
    return Stages(spark, root).popular


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the training-side queries return.  The common stages are CTEs.
STAGE_CTES_SQL = """
flat AS (
  SELECT line_no, CAST(pos - 1 AS INTEGER) AS position, user_id, item.item_id AS item_id,
         item.item_name AS item_name, item.playtime_forever AS playtime
  FROM (SELECT line_no, user_id, unnest(items) AS item, generate_subscripts(items, 1) AS pos,
               list_position(list_transform(items, lambda x: x.item_id IS NULL), true) AS bad
        FROM user_libraries)
  WHERE bad IS NULL OR pos < bad
),
merged AS (
  SELECT f.line_no, f.position, c.line_no AS catalog_line_no, f.user_id, f.item_id, f.playtime,
         f.item_name, c.genres, c.tags, c.title
  FROM flat f LEFT JOIN game_catalog c ON f.item_id = c.id
),
transformed AS (
  SELECT line_no, position, catalog_line_no, user_id, item_id, item_name, playtime0 AS playtime,
         ln(1 + playtime0::DOUBLE) AS rating,
         coalesce(array_to_string(list_transform(genres, lambda x: replace(x, '&amp;', '&')), ', '), '') AS genres_text,
         coalesce(array_to_string(list_transform(tags, lambda x: replace(x, '&amp;', '&')), ', '), '') AS tags_text,
         genres, tags
  FROM (SELECT *, coalesce(playtime, 0) AS playtime0,
               row_number() OVER (PARTITION BY user_id
                                  ORDER BY line_no DESC, position DESC, catalog_line_no DESC NULLS LAST) AS rn
        FROM merged) m
  WHERE rn <= 20
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY line_no, position, catalog_line_no NULLS FIRST) AS rn1
    FROM transformed) WHERE rn1 = 1
),
user_max AS (SELECT user_id, max(ln(1 + playtime::DOUBLE)) AS m FROM firsts GROUP BY user_id),
normalized AS (
  SELECT f.line_no, f.position, f.catalog_line_no, f.user_id, f.item_id, f.item_name,
         ln(1 + f.playtime::DOUBLE) / u.m * 5 AS interaction
  FROM firsts f JOIN user_max u USING (user_id)
  WHERE u.m > 0 AND f.item_name IS NOT NULL AND f.user_id IS NOT NULL
),
item_firsts AS (
  SELECT item_id, item_name, coalesce(genres, []) AS genres, coalesce(tags, []) AS tags,
         line_no, position, catalog_line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY item_id
                                     ORDER BY line_no, position, catalog_line_no NULLS FIRST) AS rn2
        FROM transformed WHERE item_id IS NOT NULL) WHERE rn2 = 1
),
items AS (
  SELECT item_id, item_name, genres, tags,
         row_number() OVER (ORDER BY line_no, position, catalog_line_no NULLS FIRST) - 1 AS first_seen
  FROM item_firsts
),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY first_seen) - 1 AS INTEGER) AS item_idx, item_name, item_id, genres, tags
  FROM (SELECT *, row_number() OVER (PARTITION BY item_name ORDER BY first_seen) AS rn3
        FROM items WHERE item_name IS NOT NULL) WHERE rn3 = 1
),
genre_values AS (
  SELECT item_idx, unnest(genres) AS value, generate_subscripts(genres, 1) AS pos FROM vocab
),
tag_values AS (
  SELECT item_idx, unnest(tags) AS value, generate_subscripts(tags, 1) AS pos FROM vocab
),
feature_vocab AS (
  SELECT 'genre' AS kind, CAST(row_number() OVER (ORDER BY n DESC, fi, fp) - 1 AS INTEGER) AS idx, value, n
  FROM (SELECT value, count(*) AS n, min(item_idx) AS fi, arg_min(pos, (item_idx, pos)) AS fp
        FROM genre_values WHERE value IS NOT NULL GROUP BY value)
  QUALIFY idx < 20
  UNION ALL
  SELECT 'tag' AS kind, CAST(row_number() OVER (ORDER BY n DESC, fi, fp) - 1 AS INTEGER) AS idx, value, n
  FROM (SELECT value, count(*) AS n, min(item_idx) AS fi, arg_min(pos, (item_idx, pos)) AS fp
        FROM tag_values WHERE value IS NOT NULL GROUP BY value)
  QUALIFY idx < 300
),
content AS (
  SELECT DISTINCT g.item_idx, fv.idx AS feature_idx, 1.0::DOUBLE AS value
  FROM genre_values g JOIN feature_vocab fv ON fv.kind = 'genre' AND fv.value = g.value
  UNION
  SELECT DISTINCT t.item_idx, 20 + fv.idx AS feature_idx, 1.0::DOUBLE AS value
  FROM tag_values t JOIN feature_vocab fv ON fv.kind = 'tag' AND fv.value = t.value
)
"""

NORMALIZED_INTERACTIONS_SQL = "WITH " + STAGE_CTES_SQL + "SELECT * FROM normalized"

TRANSFORM_INTERACTIONS_SQL = "WITH " + STAGE_CTES_SQL + """
SELECT line_no, position, catalog_line_no, user_id, item_id, item_name, playtime,
       rating, genres_text, tags_text FROM transformed
"""

MERGE_INTERACTIONS_SQL = "WITH " + STAGE_CTES_SQL + "SELECT * FROM merged"

INGEST_USER_LIBRARIES_SQL = "WITH " + STAGE_CTES_SQL + "SELECT * FROM flat"

INGEST_CATALOG_SQL = "SELECT line_no, id AS item_id, genres, tags, title FROM game_catalog"

ITEM_TABLE_SQL = "WITH " + STAGE_CTES_SQL + "SELECT * FROM items"

ITEM_VOCABULARY_SQL = "WITH " + STAGE_CTES_SQL + "SELECT * FROM vocab"

FEATURE_VOCABULARIES_SQL = "WITH " + STAGE_CTES_SQL + "SELECT * FROM feature_vocab"

CONTENT_FEATURES_SQL = "WITH " + STAGE_CTES_SQL + "SELECT * FROM content"

TABLE_PROFILE_SQL = "WITH " + STAGE_CTES_SQL + """
SELECT (SELECT count(*) FROM items) AS n_items, count(*) AS n_interactions,
       count(DISTINCT user_id) AS n_users FROM normalized
"""

POPULARITY_TOP50_SQL = "WITH " + STAGE_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, item_name) AS INTEGER) AS rank, item_name, score,
       'popularity' AS source
FROM (SELECT item_name, sum(interaction) AS score FROM normalized GROUP BY item_name)
QUALIFY rank <= 50
"""

PLAYED_SETS_SQL = "WITH " + STAGE_CTES_SQL + """
SELECT user_id, list_sort(list(DISTINCT item_name)) AS played,
       CAST(count(DISTINCT item_name) AS INTEGER) AS n_played
FROM normalized GROUP BY user_id
"""

ITEM_META_SQL = "WITH " + STAGE_CTES_SQL + """
SELECT item_name, genres, tags[1:20] AS tags, true AS in_stock FROM vocab
"""

CONTENT_CENTROID_SQL = "WITH " + STAGE_CTES_SQL + """,
active AS (SELECT DISTINCT user_id FROM normalized WHERE interaction > 0.01),
played AS (SELECT DISTINCT n.user_id, v.item_idx FROM normalized n JOIN vocab v USING (item_name)
           WHERE n.user_id IN (SELECT user_id FROM active)),
np AS (SELECT user_id, count(*) AS n_played FROM played GROUP BY user_id)
SELECT p.user_id, CAST(c.feature_idx AS INTEGER) AS feature_idx, count(*) / any_value(np.n_played) AS value
FROM played p JOIN content c USING (item_idx) JOIN np USING (user_id)
GROUP BY p.user_id, c.feature_idx
"""

USER_PROFILES_SQL = "WITH " + STAGE_CTES_SQL + """,
valid AS (SELECT n.user_id, v.item_idx, n.interaction FROM normalized n JOIN vocab v USING (item_name)
          WHERE n.interaction > 0),
totals AS (SELECT user_id, sum(interaction) AS raw_total, count(*) AS raw_count FROM valid GROUP BY user_id),
slots AS (SELECT v.user_id, c.feature_idx, sum(v.interaction) AS s FROM valid v JOIN content c USING (item_idx)
          GROUP BY v.user_id, c.feature_idx),
users AS (SELECT DISTINCT user_id FROM normalized),
dense AS (SELECT u.user_id, r.j, coalesce(s.s, 0) AS s
          FROM users u CROSS JOIN range(320) r(j)
          LEFT JOIN slots s ON s.user_id = u.user_id AND s.feature_idx = r.j),
prof AS (SELECT user_id, list(s ORDER BY j) AS sl FROM dense GROUP BY user_id),
mx AS (SELECT max(raw_total) AS mt, max(raw_count) AS mc FROM totals)
SELECT u.user_id,
       CAST(list_concat(list_transform(p.sl, lambda x: x / (coalesce(t.raw_total, 0) + 1e-9)),
         [coalesce(t.raw_total, 0) / ((SELECT mt FROM mx) + 1e-9),
          coalesce(t.raw_count, 0) / ((SELECT mc FROM mx) + 1e-9)]) AS FLOAT[]) AS features,
       coalesce(t.raw_total, 0) AS raw_total, coalesce(t.raw_count, 0) AS raw_count
FROM users u LEFT JOIN totals t USING (user_id) JOIN prof p USING (user_id)
"""

LIBRARY_QUARANTINE_SQL = """
SELECT line_no, user_id,
       CASE WHEN items IS NULL THEN 'null item list' ELSE 'null item_id' END AS reason,
       CAST(list_position(list_transform(items, lambda x: x.item_id IS NULL), true) - 1 AS INTEGER) AS at_position
FROM user_libraries
WHERE items IS NULL OR list_position(list_transform(items, lambda x: x.item_id IS NULL), true) IS NOT NULL
"""
