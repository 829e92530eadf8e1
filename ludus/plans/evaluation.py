"""Offline evaluation queries and the evaluation job (metrics manifest and gate)."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import evaluation as ev
from ludus.operators.ranking import blocked_top_n
from ludus.operators.retrieval import latest_user_vectors
from ludus.plans.serving import VECTOR_CTES_SQL, Serving
from ludus.plans.training import STAGE_CTES_SQL
from ludus.session import new_run_dir


class Evaluation(Serving):
    """Held-out users, their positives and the model's and the baseline's top 100."""

    def _keep(self, df: DataFrame, name: str | None = None) -> DataFrame:
        return self._cut(df, name)

    @cached_property
    def holdout(self) -> DataFrame:
        # users of the profile table: exactly the users of the normalized interactions
        return ev.holdout_users(self.normalized.select("user_id"))

    @cached_property
    def positives(self) -> DataFrame:
        return self._keep(ev.eval_positives(self.holdout, self.normalized, self.vocab), "eval_positives")

    @cached_property
    def eval_users(self) -> DataFrame:
        return self.positives.select("user_id").distinct().join(self.users_v.select("user_id"), "user_id")

    @cached_property
    def ranked(self) -> DataFrame:
        users = self.users_v.join(self.eval_users, "user_id", "left_semi")
        left = users.select(F.col("user_id").alias("key"), F.col("embedding").alias("vec"))
        right = self.items_v.select(F.col("item_name").alias("key"), F.col("embedding").alias("vec"))
        top = blocked_top_n(left, right, n=max(ev.RECALL_KS))
        return self._keep(top.select(F.col("lkey").alias("user_id"), F.col("rkey").alias("item_name"), "rank"),
                          f"eval_ranked@{self._version or ''}")

    @cached_property
    def popular_ranked(self) -> DataFrame:
        return ev.popularity_ranked_for(self.eval_users, ev.popularity_ranking(self.normalized, max(ev.RECALL_KS)))

    def recall(self) -> DataFrame:
        return ev.recall_at_k(self.positives, self.ranked, self.eval_users)

    def base_recall(self) -> DataFrame:
        return ev.recall_at_k(self.positives, self.popular_ranked, self.eval_users)

    def ndcg(self) -> DataFrame:
        return ev.ndcg_at_k(self.positives, self.ranked, self.eval_users)

    def lift(self) -> DataFrame:
        return ev.recall_lift(self.recall(), self.base_recall())

    def metrics(self) -> DataFrame:
        """All offline metrics of the evaluated version as (metric, value) rows."""
        recall = self.recall().select(F.concat(F.lit("recall_"), F.col("k")).alias("metric"),
                                      F.col("recall").alias("value"))
        base = self.base_recall().select(F.concat(F.lit("baseline_recall_"), F.col("k")).alias("metric"),
                                         F.col("recall").alias("value"))
        lift = self.lift()
        lifts = lift.select(F.concat(F.lit("lift_"), F.col("k")).alias("metric"), F.col("lift_pct").alias("value"))
        gate = lift.agg(F.max(F.col("all_passed").cast("double")).alias("value")).select(
            F.lit("baseline_gate_passed").alias("metric"), F.coalesce("value", F.lit(0.0)).alias("value"))
        ndcg = self.ndcg().select(F.concat(F.lit("ndcg_"), F.col("k")).alias("metric"), F.col("ndcg").alias("value"))
        jac = ev.tag_jaccard(self.similar(), self.vocab).select(
            F.lit("tag_jaccard").alias("metric"), F.col("mean_jaccard").alias("value"))
        cop = ev.coplay_rate(self.similar(), self.normalized).select(
            F.lit("coplay_rate").alias("metric"), F.col("mean_rate").alias("value"))
        dead = (ev.dead_dimensions(self.item_embeddings).filter(F.col("model_version") == self.version)
                .select(F.lit("dead_dims").alias("metric"), F.col("dead").cast("double").alias("value")))
        off_items = (ev.off_norm_vectors(self.item_embeddings, self.latest.limit(0))
                     .filter(F.col("model_version") == self.version))
        norms = off_items.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("all_norms_ok").alias("metric"), F.when(F.col("n") == 0, 1.0).otherwise(0.0).alias("value"))
        n_users = self.eval_users.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("n_test_users").alias("metric"), "value")
        out = recall
        for part in (base, lifts, gate, ndcg, jac, cop, dead, norms, n_users):
            out = out.unionByName(part)
        return out


def user_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Ten percent of users, chosen by a seeded SHA-256 order, held out for evaluation."""
    return Evaluation(spark, root).holdout


def eval_positives(spark: SparkSession, root: str) -> DataFrame:
    """Liked games of held-out users with at least five of them."""
    return Evaluation(spark, root).positives


def recall_at_k(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Model Recall@K for K of 10, 20, 50, 100."""
    return Evaluation(spark, root, version).recall()


def popularity_recall_at_k(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Recall@K of the global popularity list on the same users."""
    return Evaluation(spark, root, version).base_recall()


def ndcg_at_k(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Model NDCG@K for K of 10, 20, 50."""
    return Evaluation(spark, root, version).ndcg()


def recall_lift(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Lift of model recall over popularity per K and the baseline pass flag."""
    return Evaluation(spark, root, version).lift()


def evaluate_model(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """All offline metrics of one model version."""
    return Evaluation(spark, root, version).metrics()


def deploy_gate(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Publication decision from the evaluation metrics."""
    return ev.deploy_gate(evaluate_model(spark, root, version))


def tag_jaccard(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Mean tag-set Jaccard between each game and its similar games."""
    sv = Serving(spark, root, version)
    return ev.tag_jaccard(sv.similar(), sv.vocab)


def coplay_rate(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Share of similar games that some user also played with the game."""
    sv = Serving(spark, root, version)
    return ev.coplay_rate(sv.similar(), sv.normalized)


def dead_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Embedding dimensions with almost no variance, per version."""
    return ev.dead_dimensions(Serving(spark, root).item_embeddings)


def norm_check(spark: SparkSession, root: str) -> DataFrame:
    """Published item and user vectors that are not unit length."""
    sv = Serving(spark, root)
    return ev.off_norm_vectors(sv.item_embeddings, sv.latest)


def cluster_coherence(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Mean pairwise similarity of games within each genre group."""
    sv = Serving(spark, root, version)
    return ev.cluster_coherence(sv.feature_vocab, sv.vocab, sv.items_v)


def artifact_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per version: one vector per vocabulary item, unit norms."""
    sv = Serving(spark, root)
    return ev.artifact_consistency(sv.item_embeddings, sv.vocab)


def run_evaluation(spark: SparkSession, root: str, version: str | None = None, out_dir: str | None = None) -> dict:
    """Evaluation job: compute the metrics once (inputs checkpointed), write the
    metrics manifest with version and timestamp, and return the gate decision."""
    job = Evaluation(spark, root, version)
    metrics = job._cut(job.metrics())
    base = out_dir or new_run_dir(spark, "evaluation")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (metrics.withColumn("model_version", job.version).withColumn("evaluated_at", F.lit(stamp))
     .coalesce(1).write.json(f"{base}/metrics"))
    gate = ev.deploy_gate(metrics).first()
    return {"metrics_path": f"{base}/metrics", "passed": bool(gate["passed"]), "reason": gate["reason"],
            "recall_20": gate["recall_20"], "ndcg_20": gate["ndcg_20"]}


# Reference SQL (DuckDB) for the evaluation queries.
EVAL_CTES_SQL = STAGE_CTES_SQL + "," + VECTOR_CTES_SQL + """,
holdout AS (
  SELECT user_id FROM (
    SELECT user_id, row_number() OVER (ORDER BY sha256('42:' || user_id), user_id) AS r, count(*) OVER () AS n
    FROM (SELECT DISTINCT user_id FROM normalized))
  WHERE r <= floor(0.1 * n)
),
pos_all AS (SELECT DISTINCT user_id, item_name FROM normalized
            WHERE interaction > 0.5 AND user_id IN (SELECT user_id FROM holdout)
              AND item_name IN (SELECT item_name FROM vocab)),
pos AS (SELECT * FROM pos_all WHERE user_id IN (SELECT user_id FROM pos_all GROUP BY user_id HAVING count(*) >= 5)),
eu AS (SELECT DISTINCT user_id FROM pos WHERE user_id IN (SELECT user_id FROM users_v)),
npos AS (SELECT user_id, count(*) AS n FROM pos WHERE user_id IN (SELECT user_id FROM eu) GROUP BY user_id),
topk AS (SELECT u.user_id, i.item_name,
                row_number() OVER (PARTITION BY u.user_id ORDER BY list_dot_product(u.e, i.e) DESC, i.item_name) AS rank
         FROM users_v u JOIN eu USING (user_id), items_v i QUALIFY rank <= 100),
pop AS (SELECT item_name, row_number() OVER (ORDER BY s DESC, item_name) AS rank
        FROM (SELECT item_name, sum(interaction) AS s FROM normalized GROUP BY item_name) QUALIFY rank <= 100),
ks AS (SELECT unnest([10, 20, 50, 100]) AS k),
hits AS (SELECT t.user_id, t.rank FROM topk t JOIN pos p USING (user_id, item_name)),
pop_hits AS (SELECT p.user_id, o.rank FROM pos p JOIN pop o USING (item_name) WHERE p.user_id IN (SELECT user_id FROM eu)),
rec_u AS (SELECT ks.k, np.user_id,
                 (SELECT count(*) FROM hits h WHERE h.user_id = np.user_id AND h.rank <= ks.k) / np.n AS r,
                 (SELECT count(*) FROM pop_hits h WHERE h.user_id = np.user_id AND h.rank <= ks.k) / np.n AS b,
                 coalesce((SELECT sum(1 / log2(h.rank + 1)) FROM hits h WHERE h.user_id = np.user_id AND h.rank <= ks.k), 0)
                 / list_sum(list_transform(range(1, least(np.n, ks.k) + 1), lambda i: 1 / log2(i + 1))) AS g
          FROM npos np, ks),
rec AS (SELECT CAST(ks.k AS INTEGER) AS k, coalesce(avg(r), 0) AS recall, coalesce(avg(b), 0) AS base,
               coalesce(avg(g), 0) AS ndcg, count(r) AS n_users
        FROM ks LEFT JOIN rec_u USING (k) GROUP BY ks.k),
lift AS (SELECT k, recall AS model_recall, base AS base_recall,
                (recall - base) / greatest(base, 1e-9) * 100 AS lift_pct,
                (recall - base) / greatest(base, 1e-9) * 100 > 0 AS passed FROM rec),
tag_sets AS (SELECT item_name, list_distinct(tags) AS t FROM vocab),
jac AS (SELECT coalesce(avg(len(list_intersect(a.t, b.t)) / len(list_distinct(list_concat(a.t, b.t)))), 0) AS mean_jaccard,
               count(*) AS n_pairs
        FROM similar_v s JOIN tag_sets a ON a.item_name = s.item_name JOIN tag_sets b ON b.item_name = s.neighbor
        WHERE len(a.t) > 0 AND len(b.t) > 0),
hist AS (SELECT DISTINCT user_id, item_name FROM normalized WHERE interaction > 0.01),
cop AS (SELECT DISTINCT a.item_name AS item, b.item_name AS other
        FROM hist a JOIN hist b ON a.user_id = b.user_id AND a.item_name <> b.item_name),
nb AS (SELECT DISTINCT item_name, neighbor FROM similar_v),
cop_items AS (SELECT nb.item_name,
                     count(DISTINCT CASE WHEN c.other IS NOT NULL THEN nb.neighbor END) / count(DISTINCT nb.neighbor) AS rate
              FROM nb LEFT JOIN cop c ON c.item = nb.item_name AND c.other = nb.neighbor
              WHERE nb.item_name IN (SELECT item FROM cop) GROUP BY nb.item_name),
coplay AS (SELECT coalesce(avg(rate), 0) AS mean_rate, count(*) AS n_items FROM cop_items),
dims AS (SELECT model_version, d, var_pop(x::DOUBLE) AS v
         FROM (SELECT model_version, unnest(embedding) AS x, generate_subscripts(embedding, 1) AS d
               FROM (SELECT DISTINCT ON (item_name, model_version) * FROM item_embeddings WHERE embedding IS NOT NULL))
         GROUP BY model_version, d),
dead AS (SELECT model_version, CAST(count(*) AS INTEGER) AS dims,
                CAST(count(*) FILTER (WHERE v < 1e-4) AS INTEGER) AS dead FROM dims GROUP BY model_version),
off_norm AS (
  SELECT 'item' AS kind, item_name AS name, model_version,
         sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
  FROM (SELECT DISTINCT ON (item_name, model_version) * FROM item_embeddings)
  WHERE norm IS NULL OR abs(norm - 1) > 2e-5
  UNION ALL
  SELECT 'user', user_id, model_version, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)))
  FROM latest
  WHERE sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) IS NULL
     OR abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) - 1) > 2e-5
)
"""

USER_HOLDOUT_SQL = "WITH " + EVAL_CTES_SQL + "SELECT * FROM holdout"

EVAL_POSITIVES_SQL = "WITH " + EVAL_CTES_SQL + "SELECT * FROM pos"

RECALL_AT_K_SQL = "WITH " + EVAL_CTES_SQL + "SELECT k, recall, n_users FROM rec"

POPULARITY_RECALL_AT_K_SQL = "WITH " + EVAL_CTES_SQL + "SELECT k, base AS recall, n_users FROM rec"

NDCG_AT_K_SQL = "WITH " + EVAL_CTES_SQL + "SELECT k, ndcg FROM rec WHERE k <= 50"

RECALL_LIFT_SQL = "WITH " + EVAL_CTES_SQL + """
SELECT k, model_recall, base_recall, lift_pct, passed, (SELECT bool_and(passed) FROM lift) AS all_passed FROM lift
"""

TAG_JACCARD_SQL = "WITH " + EVAL_CTES_SQL + "SELECT mean_jaccard, n_pairs, mean_jaccard > 0.3 AS passed FROM jac"

COPLAY_RATE_SQL = "WITH " + EVAL_CTES_SQL + "SELECT mean_rate, n_items, mean_rate > 0.4 AS passed FROM coplay"

DEAD_DIMENSIONS_SQL = "WITH " + EVAL_CTES_SQL + "SELECT model_version, dims, dead, dead < 10 AS passed FROM dead"

NORM_CHECK_SQL = "WITH " + EVAL_CTES_SQL + "SELECT * FROM off_norm"

CLUSTER_COHERENCE_SQL = "WITH " + EVAL_CTES_SQL + """,
genre_groups AS (
  SELECT DISTINCT t.genre, v.item_name FROM vocab v CROSS JOIN unnest(v.genres) AS t(genre)
  WHERE t.genre IN (SELECT value FROM feature_vocab WHERE kind = 'genre')
),
members AS (SELECT g.genre, g.item_name, i.e FROM genre_groups g JOIN items_v i USING (item_name))
SELECT a.genre, (SELECT count(*) FROM members c WHERE c.genre = a.genre) AS n_items,
       avg(list_dot_product(a.e, b.e)) AS mean_sim, avg(list_dot_product(a.e, b.e)) > 0.3 AS passed
FROM members a JOIN members b ON a.genre = b.genre AND a.item_name <> b.item_name
GROUP BY a.genre
"""

ARTIFACT_CONSISTENCY_SQL = "WITH " + EVAL_CTES_SQL + """,
per_version AS (
  SELECT model_version,
         count(*) FILTER (WHERE embedding IS NOT NULL AND item_name IN (SELECT item_name FROM vocab)) AS n_vectors,
         coalesce(bool_and(abs(sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) - 1) <= 1e-4)
                  FILTER (WHERE embedding IS NOT NULL), true) AS all_unit
  FROM (SELECT DISTINCT ON (item_name, model_version) * FROM item_embeddings) GROUP BY model_version
)
SELECT model_version, (SELECT count(*) FROM vocab) AS n_vocab, n_vectors,
       n_vectors = (SELECT count(*) FROM vocab) AS counts_match, all_unit,
       n_vectors = (SELECT count(*) FROM vocab) AND all_unit AS ok
FROM per_version
"""

EVALUATE_MODEL_CTES_SQL = EVAL_CTES_SQL + """,
metrics AS (
  SELECT 'recall_' || k AS metric, recall AS value FROM rec
  UNION ALL SELECT 'baseline_recall_' || k, base FROM rec
  UNION ALL SELECT 'lift_' || k, lift_pct FROM lift
  UNION ALL SELECT 'baseline_gate_passed', CASE WHEN (SELECT bool_and(passed) FROM lift) THEN 1.0 ELSE 0.0 END
  UNION ALL SELECT 'ndcg_' || k, ndcg FROM rec WHERE k <= 50
  UNION ALL SELECT 'tag_jaccard', mean_jaccard FROM jac
  UNION ALL SELECT 'coplay_rate', mean_rate FROM coplay
  UNION ALL SELECT 'dead_dims', dead FROM dead WHERE model_version = (SELECT v FROM mv)
  UNION ALL SELECT 'all_norms_ok', CASE WHEN (SELECT count(*) FROM off_norm WHERE kind = 'item'
                                              AND model_version = (SELECT v FROM mv)) = 0 THEN 1.0 ELSE 0.0 END
  UNION ALL SELECT 'n_test_users', (SELECT count(*) FROM eu)
)
"""

EVALUATE_MODEL_SQL = "WITH " + EVALUATE_MODEL_CTES_SQL + "SELECT metric, CAST(value AS DOUBLE) AS value FROM metrics"

DEPLOY_GATE_SQL = "WITH " + EVALUATE_MODEL_CTES_SQL + """,
m AS (SELECT coalesce(max(value) FILTER (WHERE metric = 'baseline_gate_passed'), 0) AS b,
             coalesce(max(value) FILTER (WHERE metric = 'recall_20'), 0) AS recall_20,
             coalesce(max(value) FILTER (WHERE metric = 'ndcg_20'), 0) AS ndcg_20 FROM metrics)
SELECT reason IS NULL AS passed, reason, recall_20, ndcg_20
FROM (SELECT *, CASE WHEN b <> 1 THEN 'baseline' WHEN recall_20 < 0.15 THEN 'recall_20'
                     WHEN ndcg_20 < 0.05 THEN 'ndcg_20' END AS reason FROM m)
"""
