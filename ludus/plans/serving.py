"""Serving-side queries: current vectors, similar items, candidates, re-rank,
recommendations for every user, name resolution, search and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import catalog as cat
from ludus.operators import features
from ludus.operators import retrieval as rt
from ludus.plans.stages import Stages
from ludus.plans.training import STAGE_CTES_SQL


class Serving(Stages):
    """Stage tables plus the vectors of one model version (default: the greatest)."""

    def __init__(self, spark: SparkSession, root: str, version: str | None = None, count: int = 20,
                 context: str = "homepage"):
        super().__init__(spark, root)
        self.count = count
        self.context = context
        self._version = version

    @property
    def item_embeddings(self) -> DataFrame:
        return self.table("item_embeddings")

    @property
    def version(self):
        return F.lit(self._version) if self._version else rt.greatest_version(self.item_embeddings)

    @property
    def latest(self) -> DataFrame:
        return rt.latest_user_vectors(self.table("user_embeddings"))

    @property
    def items_v(self) -> DataFrame:
        return rt.version_items(self.item_embeddings, self.version)

    @property
    def users_v(self) -> DataFrame:
        return rt.version_users(self.latest, self.item_embeddings, self.version)

    def similar(self) -> DataFrame:
        """Similarity table of the version (a stage table, built once per inputs and version)."""
        return self._cut(rt.similar_items(self.items_v, 10), f"similar_items@{self._version or ''}")

    def candidates(self) -> DataFrame:
        """Candidate lists of the version (a stage table, built once per inputs, version and count)."""
        return self._cut(rt.candidates(self.users_v, self.items_v, 3 * self.count),
                         f"candidates@{self._version or ''}@{self.count}")

    def reranked(self, cands: DataFrame | None = None) -> DataFrame:
        cands = cands if cands is not None else self.candidates()
        played = self.normalized.select("user_id", "item_name").distinct()
        return rt.rerank(cands, played, features.item_meta(self.vocab), self.count, self.context)

    def recommendations(self) -> DataFrame:
        cands = self.candidates()
        reranked = self.reranked(cands)
        return rt.recommend_all(self.library_users(), reranked, cands.select("user_id").distinct(),
                                self.popular, self.version, self.count)

    def folded(self) -> DataFrame:
        stored = self.latest.filter(F.col("model_version") == self.version)
        return rt.fold_in_vectors(self.normalized, self.items_v, stored)

    def resolved(self) -> DataFrame:
        return rt.resolve_names(self.event_item_names(), self.vocab)


def latest_user_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Current user vector per (user, version): the latest write wins."""
    return Serving(spark, root).latest


def similar_items(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Top 10 most similar other games per game by inner product."""
    return Serving(spark, root, version).similar()


def similar_items_approx(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Approximate top 10 neighbors from an inverted-file (k-means) index."""
    return rt.similar_items_approx(Serving(spark, root, version).items_v, 10)


def candidate_retrieval(spark: SparkSession, root: str, version: str | None = None, count: int = 20) -> DataFrame:
    """The 3 x count best games per user with a vector."""
    return Serving(spark, root, version, count).candidates()


def rerank_candidates(spark: SparkSession, root: str, version: str | None = None, count: int = 20,
                      context: str = "homepage") -> DataFrame:
    """Candidates after the business rules: no played games, genre cap, boost, cut."""
    return Serving(spark, root, version, count, context).reranked()


def recommend_all_users(spark: SparkSession, root: str, version: str | None = None, count: int = 20) -> DataFrame:
    """Recommendations for every library user, with popularity fallback."""
    return Serving(spark, root, version, count).recommendations()


def resolve_names(spark: SparkSession, root: str) -> DataFrame:
    """Event game names resolved to vocabulary names in three tiers."""
    return Serving(spark, root).resolved()


def item_recommendations(spark: SparkSession, root: str, version: str | None = None, count: int = 20) -> DataFrame:
    """Similar games for each resolvable game name seen in the event stream."""
    sv = Serving(spark, root, version, count)
    resolved = sv.resolved().filter(F.col("resolved").isNotNull())
    sim = sv.similar().filter(F.col("rank") <= count)
    out = resolved.join(sim.withColumnRenamed("item_name", "resolved"), "resolved")
    return out.select("query", "rank", F.col("neighbor").alias("item_name"), "score",
                      F.concat(F.lit("similar_to_"), F.replace(F.col("query"), F.lit(" "), F.lit("_"))).alias("reason"),
                      F.lit("item_similarity").alias("source"))


def item_search(spark: SparkSession, root: str, q: str = "forge", limit: int = 10) -> DataFrame:
    """Case-insensitive substring search over vocabulary names."""
    return rt.item_search(Stages(spark, root).vocab, q, limit)


def enrich_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Recommendations with their catalog records attached, misses dropped."""
    sv = Serving(spark, root)
    return cat.enrich(sv.recommendations(), cat.build_web_catalog(sv.catalog_raw))


def fold_in_user_vectors(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Vectors for users without a stored one, folded in from their item vectors."""
    sv = Serving(spark, root, version)
    return sv.folded().select("user_id", sv.version.alias("model_version"), "embedding")


def user_vector_tiers(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Which vector each library user is served with: cached, folded or none (cold)."""
    sv = Serving(spark, root, version)
    cached = sv.users_v.select("user_id", F.col("embedding").alias("cached"))
    folded = sv.folded().select("user_id", F.col("embedding").alias("folded"))
    users = sv.library_users().join(cached, "user_id", "left").join(folded, "user_id", "left")
    tier = (F.when(F.col("cached").isNotNull(), F.lit("cached"))
            .when(F.col("folded").isNotNull(), F.lit("folded")).otherwise(F.lit("cold")))
    return users.select("user_id", tier.alias("tier"), F.coalesce("cached", "folded").alias("embedding"))


# Reference SQL (DuckDB) for the serving queries; the training stages come from
# the training plan's CTEs.

VECTOR_CTES_SQL = """
mv AS (SELECT max(model_version) AS v FROM item_embeddings),
items_v AS (SELECT DISTINCT item_name, embedding::DOUBLE[] AS e FROM item_embeddings
            WHERE model_version = (SELECT v FROM mv) AND embedding IS NOT NULL),
latest AS (SELECT user_id, model_version, arg_max(embedding, updated_at) AS embedding, max(updated_at) AS updated_at
           FROM user_embeddings GROUP BY user_id, model_version),
users_v AS (SELECT user_id, embedding::DOUBLE[] AS e FROM latest
            WHERE model_version = (SELECT v FROM mv) AND embedding IS NOT NULL),
cands AS (
  SELECT u.user_id, CAST(row_number() OVER (PARTITION BY u.user_id
                         ORDER BY list_dot_product(u.e, i.e) DESC, i.item_name) AS INTEGER) AS rank,
         i.item_name, list_dot_product(u.e, i.e) AS score
  FROM users_v u, items_v i
  QUALIFY rank <= 60
),
similar_v AS (
  SELECT a.item_name, CAST(row_number() OVER (PARTITION BY a.item_name
                           ORDER BY list_dot_product(a.e, b.e) DESC, b.item_name) AS INTEGER) AS rank,
         b.item_name AS neighbor, list_dot_product(a.e, b.e) AS score
  FROM items_v a JOIN items_v b ON a.item_name <> b.item_name
  QUALIFY rank <= 10
)
"""

LATEST_USER_VECTORS_SQL = "WITH " + VECTOR_CTES_SQL + "SELECT * FROM latest"

SIMILAR_ITEMS_SQL = "WITH " + VECTOR_CTES_SQL + "SELECT * FROM similar_v"

CANDIDATE_RETRIEVAL_SQL = "WITH " + VECTOR_CTES_SQL + "SELECT * FROM cands"

RERANK_CTES_SQL = STAGE_CTES_SQL + "," + VECTOR_CTES_SQL + """,
played AS (SELECT DISTINCT user_id, item_name FROM normalized),
unplayed AS (SELECT c.* FROM cands c ANTI JOIN played p ON p.user_id = c.user_id AND p.item_name = c.item_name),
with_genre AS (SELECT u.*, coalesce(v.genres[1], 'Unknown') AS primary_genre
               FROM unplayed u LEFT JOIN vocab v USING (item_name)),
capped AS (SELECT * FROM with_genre
           QUALIFY row_number() OVER (PARTITION BY user_id, primary_genre ORDER BY rank) <= 3),
reranked AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rank) AS INTEGER) AS new_rank,
         item_name, score, primary_genre, false AS boosted
  FROM capped QUALIFY new_rank <= 20
),
popular AS (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, item_name) AS INTEGER) AS rank, item_name, score
  FROM (SELECT item_name, sum(interaction) AS score FROM normalized GROUP BY item_name)
  QUALIFY rank <= 50
)
"""

RERANK_CANDIDATES_SQL = "WITH " + RERANK_CTES_SQL + """
SELECT user_id, new_rank AS rank, item_name, score, primary_genre, boosted FROM reranked
"""

RECOMMEND_ALL_USERS_SQL = "WITH " + RERANK_CTES_SQL + """
SELECT user_id, new_rank AS rank, item_name, score, NULL AS reason, boosted, 'model' AS source,
       (SELECT v FROM mv) AS model_version FROM reranked
WHERE user_id IN (SELECT user_id FROM user_libraries)
UNION ALL
SELECT u.user_id, p.rank, p.item_name, p.score, 'popular', false, 'popularity_fallback', (SELECT v FROM mv)
FROM (SELECT DISTINCT user_id FROM user_libraries
      WHERE user_id NOT IN (SELECT user_id FROM cands)) u, popular p
WHERE p.rank <= 20
"""

RESOLVE_CTES_SQL = STAGE_CTES_SQL + r""",
q AS (SELECT DISTINCT item_name AS query, lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) AS qk
      FROM game_events),
names AS (SELECT item_name, item_idx, lower(regexp_replace(item_name, '^\s+|\s+$', '', 'g')) AS nk FROM vocab),
keys AS (SELECT nk, arg_max(item_name, item_idx) AS key_name, min(item_idx) AS first_idx FROM names GROUP BY nk),
t1 AS (SELECT query, query AS resolved, 1 AS tier FROM q WHERE query IN (SELECT item_name FROM vocab)),
t2 AS (SELECT q.query, k.key_name AS resolved, 2 AS tier FROM q JOIN keys k ON q.qk = k.nk
       WHERE q.query NOT IN (SELECT query FROM t1)),
rest AS (SELECT * FROM q WHERE query NOT IN (SELECT query FROM t1) AND query NOT IN (SELECT query FROM t2)),
t3 AS (SELECT r.query, arg_min(k.key_name, k.first_idx) AS resolved, 3 AS tier
       FROM rest r JOIN keys k ON contains(k.nk, r.qk) OR contains(r.qk, k.nk) GROUP BY r.query),
resolved AS (
  SELECT * FROM t1 UNION ALL SELECT * FROM t2 UNION ALL SELECT * FROM t3
  UNION ALL SELECT query, NULL, NULL FROM rest WHERE query NOT IN (SELECT query FROM t3)
)
"""

RESOLVE_NAMES_SQL = "WITH " + RESOLVE_CTES_SQL + "SELECT query, resolved, CAST(tier AS INTEGER) AS tier FROM resolved"

ITEM_RECOMMENDATIONS_SQL = "WITH " + RESOLVE_CTES_SQL + "," + VECTOR_CTES_SQL + """
SELECT r.query, s.rank, s.neighbor AS item_name, s.score, 'similar_to_' || replace(r.query, ' ', '_') AS reason,
       'item_similarity' AS source
FROM resolved r JOIN similar_v s ON s.item_name = r.resolved
"""

ITEM_SEARCH_SQL = "WITH " + STAGE_CTES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY item_idx) AS INTEGER) AS rank, item_name
FROM vocab WHERE contains(lower(item_name), 'forge') QUALIFY rank <= 10
"""

FOLD_IN_CTES_SQL = STAGE_CTES_SQL + "," + VECTOR_CTES_SQL + """,
fold_rows AS (
  SELECT n.user_id, n.interaction, i.e FROM normalized n JOIN items_v i USING (item_name)
  WHERE n.user_id NOT IN (SELECT user_id FROM latest WHERE model_version = (SELECT v FROM mv))
),
fold_dims AS (
  SELECT user_id, d, sum(interaction * e[d]) AS s
  FROM (SELECT user_id, interaction, e, unnest(range(1, len(e) + 1)) AS d FROM fold_rows)
  GROUP BY user_id, d
),
fold_sum AS (SELECT user_id, list(s ORDER BY d) AS v, sqrt(sum(s * s)) AS nrm FROM fold_dims GROUP BY user_id),
folded AS (SELECT user_id, CAST(list_transform(v, lambda x: x / nrm) AS FLOAT[]) AS embedding
           FROM fold_sum WHERE nrm > 0)
"""

FOLD_IN_USER_VECTORS_SQL = "WITH " + FOLD_IN_CTES_SQL + """
SELECT user_id, (SELECT v FROM mv) AS model_version, embedding FROM folded
"""

USER_VECTOR_TIERS_SQL = "WITH " + FOLD_IN_CTES_SQL + """
SELECT u.user_id,
       CASE WHEN c.embedding IS NOT NULL THEN 'cached' WHEN f.embedding IS NOT NULL THEN 'folded' ELSE 'cold' END AS tier,
       coalesce(c.embedding, f.embedding) AS embedding
FROM (SELECT DISTINCT user_id FROM user_libraries) u
LEFT JOIN (SELECT user_id, embedding FROM latest
           WHERE model_version = (SELECT v FROM mv) AND embedding IS NOT NULL) c USING (user_id)
LEFT JOIN folded f USING (user_id)
"""
