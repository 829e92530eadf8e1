"""Deletion job: users who asked for it are erased from all stored data."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import retention as rn
from ludus.plans.events import game_events
from ludus.plans.stages import Stages
from ludus.session import new_run_dir
from ludus.sources.keyed import KeyedTable
from ludus.sources.tables import read_table

STORES = ["user_libraries", "game_events", "user_embeddings", "experiment_metrics", "archive"]


class RemainingStages(Stages):
    """Stage tables built from the libraries of the users who are left."""

    def __init__(self, spark: SparkSession, root: str, libraries: DataFrame):
        super().__init__(spark, root, reuse=False)
        self._left = libraries

    @property
    def libraries(self) -> DataFrame:
        return self._left


def copy_stores(spark: SparkSession, root: str, folder: str) -> dict[str, KeyedTable]:
    """The stores that hold rows of users, copied to tables keyed by user below ``folder``."""
    stores = {}
    for name in STORES:
        rows = rn.archive_rows(game_events(spark, root)) if name == "archive" else read_table(spark, root, name)
        stores[name] = KeyedTable(spark, f"{folder}/{name}", rows.schema, "user_id")
        stores[name].write(rows)
    return stores


def erase_users(stores: dict[str, KeyedTable], users: DataFrame) -> DataFrame:
    """Erase ``users`` (distinct user_id) from every store: (store, n_users, n_before, n_erased, n_left)."""
    out = []
    for name, table in stores.items():
        before = table.read().groupBy("user_id").count().join(users.withColumn("gone", F.lit(True)), "user_id", "left").agg(
            F.count_if("gone").alias("n_users"), F.coalesce(F.sum("count"), F.lit(0)).alias("n_before"),
            F.coalesce(F.sum(F.when(F.col("gone"), F.col("count"))), F.lit(0)).alias("n_erased")).first()
        table.erase(users)
        out.append((name, *before, table.read().count()))
    return users.sparkSession.createDataFrame(out, "store string, n_users long, n_before long, n_erased long, n_left long")


def forget_users(spark: SparkSession, root: str) -> DataFrame:
    """Erase the users who asked for it from copies of all stores, and rebuild played sets,
    profiles and the popular list from what is left."""
    folder = new_run_dir(spark, "forget-users")
    stores = copy_stores(spark, root, folder)
    users = spark.read.parquet(f"{root}/erasure_requests.parquet").select("user_id").distinct()
    report = erase_users(stores, users)
    left = RemainingStages(spark, root, stores["user_libraries"].read())
    for name, table in (("played_sets", left.played), ("user_profiles", left.profiles), ("popular", left.popular)):
        table.write.parquet(f"{folder}/derived/{name}")
    return report


# Reference SQL (DuckDB).

_COUNTED = [f"""SELECT '{name}' AS store, count(DISTINCT user_id) FILTER (user_id IN (SELECT user_id FROM erasure_requests)) AS n_users, count(*) AS n_before,
       count(*) FILTER (user_id IN (SELECT user_id FROM erasure_requests)) AS n_erased FROM {rows}"""
            for name, rows in [(n, n) for n in STORES[:-1]] + [("archive", "(SELECT DISTINCT msg_id, user_id FROM game_events)")]]

FORGET_USERS_SQL = functools.reduce("{}\nUNION ALL\n{}".format, _COUNTED)
FORGET_USERS_SQL = f"SELECT *, n_before - n_erased AS n_left FROM ({FORGET_USERS_SQL})"
