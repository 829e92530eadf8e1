"""Training-pair and embedding-learning queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ludus.operators import learning as lr
from ludus.operators import pairs as pr
from ludus.operators import towers
from ludus.plans.serving import Serving
from ludus.plans.training import STAGE_CTES_SQL
from ludus.session import new_run_dir


class PairStages(Serving):
    """Serving stages plus the training pairs built from them (checkpointed)."""

    @cached_property
    def positives(self) -> DataFrame:
        return pr.positive_pairs(self.normalized, self.vocab)

    @cached_property
    def hard(self) -> DataFrame:
        return self._cut(pr.hard_negatives(self.normalized, self.vocab, self.content, self.centroid), "hard_negatives")

    @cached_property
    def random(self) -> DataFrame:
        return self._cut(pr.random_negatives(self.normalized, self.vocab), "random_negatives")

    @cached_property
    def pairs(self) -> DataFrame:
        return self._cut(pr.training_pairs(self.positives, self.hard, self.random), "training_pairs")


def positive_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Label-1 pairs with interaction as weight."""
    return PairStages(spark, root).positives


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Seeded draw of unplayed games close to each user's content centroid."""
    return PairStages(spark, root).hard


def random_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Seeded uniform draw of unplayed games, two per positive."""
    return PairStages(spark, root).random


def training_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Union of positives, hard and random negatives."""
    return PairStages(spark, root).pairs


def training_sample_cap(spark: SparkSession, root: str, cap: int = 500_000, seed: int = 42) -> DataFrame:
    """The first ``cap`` pairs of a seeded shuffle."""
    return pr.cap_pairs(PairStages(spark, root).pairs, cap, seed)


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of positive, negative and all training pairs."""
    return pr.pair_counts(PairStages(spark, root).pairs)


def pair_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs per training pair."""
    st = PairStages(spark, root)
    return pr.pair_features(st.pairs, st.profiles, st.vocab, st.content)


def learn_embeddings(spark: SparkSession, root: str, rank: int = towers.DIM, max_iter: int = lr.EPOCHS) -> DataFrame:
    """Unit-length user and item vectors in one space, learned from the positive pairs.

    ``rank`` is the number of learned components, ``max_iter`` that of the epochs.
    """
    st = PairStages(spark, root)
    return lr.Training(st.positives, st.vocab, new_run_dir(spark, "embeddings"), max_iter, dim=rank).vectors()


def training_history(spark: SparkSession, root: str, epochs: int = 5) -> DataFrame:
    """Loss and mean pair scores after each epoch of one training."""
    st = PairStages(spark, root)
    return lr.history(lr.Training(st.positives, st.vocab, new_run_dir(spark, "embeddings"), epochs), st.pairs)


def contrastive_loss(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """In-batch softmax loss (temperature 0.1) of the published vectors over the positive pairs."""
    st = PairStages(spark, root, version)
    return lr.contrastive_loss(st.positives, st.users_v, st.items_v)


def score_probe(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Mean published-vector score of positive and of negative training pairs."""
    st = PairStages(spark, root, version)
    return lr.score_probe(st.pairs, st.users_v, st.items_v)


# Reference SQL (DuckDB) for the deterministic pair tables.

PAIR_CTES_SQL = STAGE_CTES_SQL + """,
pos AS (SELECT line_no, position, catalog_line_no, user_id, item_name, 1 AS label, interaction AS weight
        FROM normalized WHERE interaction > 0.01 AND item_name IN (SELECT item_name FROM vocab)),
active AS (SELECT user_id, count(*) AS p FROM normalized WHERE interaction > 0.01 GROUP BY user_id),
played_idx AS (SELECT user_id, count(DISTINCT v.item_idx) AS np FROM normalized n JOIN vocab v USING (item_name)
               GROUP BY user_id),
played_names AS (SELECT user_id, count(DISTINCT item_name) AS nn FROM normalized
                 WHERE item_name IN (SELECT item_name FROM vocab) GROUP BY user_id),
nv AS (SELECT count(*) AS n FROM vocab),
hard_n AS (SELECT a.user_id,
                  CASE WHEN coalesce(p.np, 0) = 0 THEN 2 * a.p
                       ELSE least(2 * a.p, least((SELECT n FROM nv) - p.np, greatest(50, 2 * a.p))) END AS h
           FROM active a LEFT JOIN played_idx p USING (user_id)),
random_n AS (SELECT a.user_id, least(2 * a.p, (SELECT n FROM nv) - coalesce(q.nn, 0)) AS r
             FROM active a LEFT JOIN played_names q USING (user_id))
"""

POSITIVE_PAIRS_SQL = "WITH " + PAIR_CTES_SQL + "SELECT * FROM pos"

PAIR_COUNTS_SQL = "WITH " + PAIR_CTES_SQL + """
SELECT (SELECT count(*) FROM pos) AS n_pos,
       CAST((SELECT sum(h) FROM hard_n) + (SELECT sum(r) FROM random_n) AS BIGINT) AS n_neg,
       CAST((SELECT count(*) FROM pos) + (SELECT sum(h) FROM hard_n) + (SELECT sum(r) FROM random_n) AS BIGINT) AS n_total
"""
