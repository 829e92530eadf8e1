"""Lazily built stage tables of the training side, shared by the query plans.

Each attribute is a DataFrame defined from the raw tables under ``root``;
nothing runs until a query result is written or collected.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import cleaning, features
from ludus.session import list_files, new_run_dir, path_exists
from ludus.sources.tables import read_table


# Stage tables written in this process: (application, root, stage, parameters, inputs) -> path
_WRITTEN: dict[tuple, str] = {}


class Stages:
    """Stage tables of one run.

    Tables that many later stages reuse (transformed rows, normalized
    interactions, the vocabularies and content features) are written as
    Parquet into a fresh folder under the session's checkpoint folder and
    read back: later plans start from the written table instead of
    re-deriving it, which keeps plans small, avoids recomputation and gives
    the optimizer real table sizes for its broadcast decisions.

    Within one application a written stage table is reused by later jobs
    on the same inputs: the key is the stage name, its parameters and a
    fingerprint of the input files (path, size, modification time), so any
    change of the inputs builds the stage again.  ``materialize=False``
    keeps everything lazy; ``reuse=False`` always rebuilds.
    """

    def __init__(self, spark: SparkSession, root: str, tail: int = 20, materialize: bool = True,
                 reuse: bool = True):
        self.spark = spark
        self.root = root
        self.tail = tail
        self.materialize = materialize
        self.reuse = reuse
        self._run_dir: str | None = None
        self._n_cut = 0
        self._fingerprint: str | None = None

    def stage_params(self) -> tuple:
        """Parameters that change the stage tables (extended by subclasses)."""
        return (self.tail,)

    def _inputs_fingerprint(self) -> str:
        if self._fingerprint is None:
            stamp = sorted(list_files(self.spark, self.root, with_mtime=True))
            self._fingerprint = hashlib.sha256(repr(stamp).encode()).hexdigest()
        return self._fingerprint

    def _cut(self, df: DataFrame, name: str | None = None) -> DataFrame:
        if not self.materialize:
            return df
        key = None
        if self.reuse and name:
            key = (self.spark.sparkContext.applicationId, self.root, name, self.stage_params(),
                   self._inputs_fingerprint())
            known = _WRITTEN.get(key)
            if known and path_exists(self.spark, f"{known}/_SUCCESS"):
                return self.spark.read.parquet(known)
        if self._run_dir is None:
            self._run_dir = new_run_dir(self.spark, "stages")
        self._n_cut += 1
        path = f"{self._run_dir}/t{self._n_cut}"
        df.write.parquet(path)
        if key is not None:
            _WRITTEN[key] = path
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def libraries(self) -> DataFrame:
        return self.table("user_libraries")

    @cached_property
    def catalog_raw(self) -> DataFrame:
        return self.table("game_catalog")

    @cached_property
    def _flat(self) -> tuple[DataFrame, DataFrame]:
        return cleaning.flatten_libraries(self.libraries)

    @property
    def flat(self) -> DataFrame:
        return self._flat[0]

    @property
    def quarantine(self) -> DataFrame:
        return self._flat[1]

    @cached_property
    def catalog(self) -> DataFrame:
        return cleaning.catalog_rows(self.catalog_raw)

    @cached_property
    def merged(self) -> DataFrame:
        return cleaning.merge_with_catalog(self.flat, self.catalog)

    @cached_property
    def transformed(self) -> DataFrame:
        # Every library row gives a merged one at least, so only a user's last rows need the catalog.
        last = cleaning.latest_rows(self.flat, self.tail)
        return self._cut(cleaning.transform_rows(cleaning.merge_with_catalog(last, self.catalog), self.tail), "transformed")

    @cached_property
    def normalized(self) -> DataFrame:
        return self._cut(cleaning.normalize_interactions(self.transformed), "normalized")

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.first_items(self.transformed)

    @cached_property
    def vocab(self) -> DataFrame:
        return self._cut(cleaning.item_vocabulary(self.items), "vocab")

    @cached_property
    def feature_vocab(self) -> DataFrame:
        return self._cut(features.feature_vocabularies(self.vocab), "feature_vocab")

    @cached_property
    def content(self) -> DataFrame:
        return self._cut(features.content_features(self.vocab, self.feature_vocab), "content")

    @cached_property
    def profiles(self) -> DataFrame:
        return features.user_profiles(self.normalized, self.vocab, self.content)

    @cached_property
    def centroid(self) -> DataFrame:
        return features.content_centroid(self.normalized, self.vocab, self.content)

    @cached_property
    def played(self) -> DataFrame:
        return features.played_sets(self.normalized)

    @cached_property
    def popular(self) -> DataFrame:
        return features.popularity(self.normalized, 50)

    def library_users(self) -> DataFrame:
        return self.libraries.select("user_id").distinct()

    def event_item_names(self) -> DataFrame:
        return self.table("game_events").select(F.col("item_name").alias("query")).distinct()
