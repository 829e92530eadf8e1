"""Multi-stage jobs: feature-store publish, gated version publish, the weekly
retrain chain and the artifact inventory.

Each job writes its tables and a JSON manifest into a fresh folder under the
session's checkpoint folder (or a new folder the caller names: tables that are
already there stop the job and are never replaced) and returns a small
DataFrame describing what it did.  Stages hand over through the written
tables and manifests, so each stage can be rerun on its own.
"""

from __future__ import annotations

import datetime as dt
import functools
import json
import re
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import catalog as cat
from ludus.operators import cleaning
from ludus.operators import evaluation as ev
from ludus.operators import experiments as ex
from ludus.operators import features
from ludus.operators import learning as lr
from ludus.operators import pairs as pr
from ludus.operators import retention as rn
from ludus.plans import events as event_plans
from ludus.plans.evaluation import Evaluation, run_evaluation
from ludus.plans.pairs import PairStages
from ludus.plans.serving import Serving
from ludus.plans.stages import Stages
from ludus.plans.training import TRANSFORMED_COLUMNS, stage_row_counts
from ludus.functions.text import utc_timestamp
from ludus.session import fresh_dir, last_written, list_files, new_run_dir, note_written
from ludus.sources.tables import read_table

CURRENT_RECORD = "model_version string, tables string, published_at string"
FAMILIES = ["item_embedding", "item_meta", "similar", "user_vector", "played", "popular"]


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write one JSON document (a manifest) as a one-row JSON dataset."""
    spark.createDataFrame([(json.dumps(record, default=str),)], "doc string") \
        .coalesce(1).write.text(path)


def read_json_record(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def family_tables(sv: Serving) -> dict[str, DataFrame]:
    """The serving tables of one version, keyed by family."""
    similar = (sv.similar().groupBy("item_name")
               .agg(F.array_sort(F.collect_list(F.struct("rank", "neighbor", "score"))).alias("neighbors")))
    popular = sv.popular.agg(F.array_sort(F.collect_list(F.struct("rank", "item_name", "score"))).alias("items")) \
                        .select(F.lit("popular").alias("key"), "items").filter(F.size("items") > 0)
    return {
        "item_embedding": sv.items_v.select("item_name", "embedding"),
        "item_meta": features.item_meta(sv.vocab),
        "similar": similar,
        "user_vector": sv.profiles.select("user_id", "features"),
        "played": sv.played.select("user_id", "played"),
        "popular": popular,
    }


def publish_store(sv: Serving, store_dir: str, version: str) -> DataFrame:
    """Write every family table to ``store_dir``, a new folder, and last the record that it is complete."""
    spark = sv.spark
    counts = []
    for family, df in family_tables(sv).items():
        path = f"{store_dir}/{family}"
        df.withColumn("model_version", F.lit(version)).write.parquet(path)
        counts.append((family, spark.read.parquet(path).count()))
    write_json_record(spark, {"model_version": version, "published_at": _now(), "ready": True,
                              "families": dict(counts)}, f"{store_dir}/_ready")
    return spark.createDataFrame(counts, "family string, n_keys bigint")


def _version_text(sv: Serving) -> str:
    return sv._version or sv.item_embeddings.agg(F.max("model_version")).first()[0]


def publish_feature_store(spark: SparkSession, root: str, version: str | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Load the serving tables of one version; one row per family with the keys written."""
    sv = Serving(spark, root, version)
    store = out_dir or new_run_dir(spark, "store")
    return publish_store(sv, store, _version_text(sv))


def publish_current(sv: Serving, store_dir: str, version: str) -> int:
    """Write the tables of one version to a folder of their own, then make it the current one.
    Returns the number of tables.

    The record is one row appended to ``current``; a publication that stops before leaves the
    row of the version before as the latest.
    """
    tables = f"{store_dir}/versions/{version}-{uuid.uuid4().hex[:12]}"
    families = publish_store(sv, tables, version).count()
    at = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    sv.spark.createDataFrame([(version, tables, at)], CURRENT_RECORD).coalesce(1).write.mode("append").json(f"{store_dir}/current")
    return families


def current_record(spark: SparkSession, store_dir: str) -> tuple[str, str]:
    """Version and table folder that the latest publication left."""
    row = spark.read.schema(CURRENT_RECORD).json(f"{store_dir}/current").orderBy(F.desc("published_at")).first()
    return row.model_version, row.tables


def current_version(spark: SparkSession, root: str, versions: list[str] | None = None,
                    store_dir: str | None = None) -> DataFrame:
    """Publish versions in turn (default: all, in text order) and count the keys of the current
    one's serving tables, which are found through its record."""
    names = Stages(spark, root).table("item_embeddings").select("model_version").distinct().orderBy("model_version")
    store = store_dir or new_run_dir(spark, "store")
    for version in versions or [r.model_version for r in names.collect()]:
        publish_current(Serving(spark, root, version), store, version)
    version, tables = current_record(spark, store)
    counts = [spark.read.parquet(f"{tables}/{family}").agg(F.count(F.lit(1)).alias("n_keys")).select(
        F.lit(family).alias("family"), F.lit(version).alias("model_version"), "n_keys") for family in FAMILIES]
    return functools.reduce(DataFrame.unionByName, counts)


def publish_version(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Evaluate a version, and publish its tables and readiness record only if the gate passes."""
    sv = Serving(spark, root, version)
    text = _version_text(sv)
    base = new_run_dir(spark, "publish")
    gate = run_evaluation(spark, root, text, f"{base}/evaluation")
    published = 0
    if gate["passed"]:
        published = publish_current(sv, f"{base}/store", text)
    return spark.createDataFrame(
        [(text, gate["passed"], gate["reason"], float(gate["recall_20"]), float(gate["ndcg_20"]),
          published > 0, published)],
        "model_version string, gate_passed boolean, reason string, recall_20 double, ndcg_20 double, "
        "published boolean, n_families int")


class RetrainedEvaluation(Evaluation):
    """Evaluation of freshly learned vectors instead of the published ones."""

    def __init__(self, spark: SparkSession, root: str, vectors: DataFrame, version: str):
        super().__init__(spark, root, version)
        self._vectors = vectors
        # version-level tables come from the fresh vectors, never from an earlier run
        self.reuse = False

    @property
    def item_embeddings(self) -> DataFrame:
        return (self._vectors.filter(F.col("kind") == "item")
                .select(F.col("name").alias("item_name"), F.lit(self._version).alias("model_version"), "embedding"))

    @property
    def latest(self) -> DataFrame:
        return (self._vectors.filter(F.col("kind") == "user")
                .select(F.col("name").alias("user_id"), F.lit(self._version).alias("model_version"), "embedding",
                        F.current_timestamp().alias("updated_at")))


def retrain_schedule(spark: SparkSession, root: str, new_version: str = "v20260501_020000",
                     now: str = "2026-05-01 00:00:00") -> DataFrame:
    """Weekly chain: retention, validation, retrain, evaluate, gate and publish, rotation.

    Each step writes a manifest that the next step reads; the run stops at
    the first failing step.  One row per step: step, status, detail, manifest.
    """
    base = new_run_dir(spark, "retrain")
    steps = []

    def record(step: str, status: str, detail: dict) -> str:
        path = f"{base}/manifests/{step}"
        write_json_record(spark, {"step": step, "status": status, "at": _now(), **detail}, path)
        steps.append((step, status, json.dumps(detail, default=str), path))
        return path

    # 1. retention: archive the stream by day, then purge old partitions
    archive_path, manifest_path = event_plans.run_archive(spark, root, f"{base}/archive")
    parts = rn.read_manifest(spark, manifest_path).withColumnRenamed("expected", "n_rows")
    as_of = read_table(spark, root, "game_events").agg(F.max(rn.utc_date("received_at"))).scalar()
    plan = rn.retention_plan(parts, as_of, 90)
    purged = rn.purge_partitions(spark, archive_path, plan)
    retention = record("retention", "ok", {"archive": archive_path, "days": parts.count(), "purged": len(purged)})

    # 2. validation: reconcile the kept days with the manifest
    previous = read_json_record(spark, retention)
    kept = plan.filter("kept").select("dt", F.col("n_rows").alias("expected"))
    checks = rn.reconcile(spark, kept, previous["archive"])
    bad = checks.filter(F.col("status") != "valid").count()
    validation = record("validation", "ok" if bad == 0 else "failed", {"days_checked": checks.count(), "days_failed": bad})
    if read_json_record(spark, validation)["days_failed"]:
        return spark.createDataFrame(steps, "step string, status string, detail string, manifest string")

    # 3. retrain: stage tables, training pairs, embeddings
    st = PairStages(spark, root)
    counts = st.pairs.groupBy("label").count().collect()
    vectors_path = f"{base}/model/vectors"
    lr.Training(st.positives, st.vocab, f"{base}/model").vectors().write.parquet(vectors_path)
    retrained = record("retrain", "ok", {"vectors": vectors_path, "version": new_version,
                             "pairs": {str(r["label"]): r["count"] for r in counts}})

    # 4. evaluate the new vectors
    previous = read_json_record(spark, retrained)
    job = RetrainedEvaluation(spark, root, spark.read.parquet(previous["vectors"]), previous["version"])
    metrics = job._cut(job.metrics())
    metrics.coalesce(1).write.json(f"{base}/metrics")
    gate = ev.deploy_gate(metrics).first()
    evaluated = record("evaluate", "ok", {"metrics": f"{base}/metrics", "version": previous["version"], "passed": gate["passed"],
                                          "reason": gate["reason"], "recall_20": gate["recall_20"], "ndcg_20": gate["ndcg_20"]})

    # 5. gate and publish
    previous = read_json_record(spark, evaluated)
    if not previous["passed"]:
        record("gate", "failed", {"reason": previous["reason"]})
        return spark.createDataFrame(steps, "step string, status string, detail string, manifest string")
    publish_current(job, f"{base}/store", previous["version"])
    published = record("publish", "ok", {"store": f"{base}/store", "version": previous["version"]})

    # 6. rotate the running experiment
    current, _ = current_record(spark, read_json_record(spark, published)["store"])
    docs = ex.rotate(ex.registry(read_table(spark, root, "experiment_log")), current, now)
    docs.write.mode("append").parquet(f"{base}/experiment_log")
    record("rotate", "ok", {"documents": docs.count()})
    return spark.createDataFrame(steps, "step string, status string, detail string, manifest string")


def artifact_inventory(spark: SparkSession, root: str, artifact_dir: str | None = None) -> DataFrame:
    """Every artifact file with its size and MD5 checksum.

    The file list comes from the file system's listing (so empty marker files
    count too); checksums of the contents are computed in parallel by the
    binary-file reader.  Without ``artifact_dir`` the feature-store tables
    are published into a fresh folder first and that folder is listed.
    """
    folder = artifact_dir
    if folder is None:
        folder = new_run_dir(spark, "artifacts")
        publish_feature_store(spark, root, out_dir=folder)
    listing = spark.createDataFrame(list_files(spark, folder), "path string, size_bytes long")
    sums = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path", F.md5("content").alias("md5")))
    files = listing.join(sums, "path", "left")
    empty_md5 = F.md5(F.lit("").cast("binary"))
    # path relative to the listed folder: everything after the folder's own name
    relative = F.regexp_extract("path", "/" + re.escape(_last_dir(folder)) + "/(.*)$", 1)
    return files.select(relative.alias("file"), "size_bytes", F.coalesce("md5", empty_md5).alias("md5"))


def _last_dir(folder: str) -> str:
    return folder.rstrip("/").rsplit("/", 1)[-1]


def run_cleaning(spark: SparkSession, root: str, out_dir: str, seed: int = 42) -> dict:
    """Cleaning and feature jobs: quarantine, merged table, transformed table, 80/20 split
    tables and the stage row counts manifest.

    Each run writes to a folder of its own under ``out_dir``, named in the result; the merged
    table of an earlier run is used again if it is complete.
    """
    st = Stages(spark, root, materialize=False)
    folder = fresh_dir(out_dir, "cleaning")
    st.quarantine.write.parquet(f"{folder}/quarantine")
    merged_path = last_written(spark, f"{out_dir}/merged_tables")
    reused = merged_path is not None
    if not reused:
        merged_path = f"{folder}/merged"
        st.merged.write.parquet(merged_path)
        note_written(spark, f"{out_dir}/merged_tables", merged_path)
    merged = spark.read.parquet(merged_path)
    transformed = cleaning.transform_rows(merged, st.tail)
    transformed.write.parquet(f"{folder}/transformed")
    transformed = spark.read.parquet(f"{folder}/transformed")
    split = cleaning.split_train_test(transformed, seed)
    for part in ("train", "test"):
        (split.filter(F.col("split") == part).select(*TRANSFORMED_COLUMNS)
         .write.parquet(f"{folder}/{part}"))
    counts = {r["stage"]: r["n_rows"] for r in stage_row_counts(spark, root).collect()}
    write_json_record(spark, {"stage_row_counts": counts, "merged_reused": reused, "at": _now()},
                      f"{folder}/manifest")
    return {"folder": folder, "merged_reused": reused, **counts}


def run_features(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Stage one to three tables: items, vocabularies, content features, user vectors."""
    st = Serving(spark, root)
    tables = {"items": st.items, "item_vocabulary": st.vocab, "feature_vocabularies": st.feature_vocab,
              "content_features": st.content, "user_profiles": st.profiles, "played_sets": st.played}
    for name, df in tables.items():
        df.write.parquet(f"{out_dir}/{name}")
    return {name: spark.read.parquet(f"{out_dir}/{name}").count() for name in tables}


def run_pairs(spark: SparkSession, root: str, out_dir: str, seed: int = 42) -> dict:
    """Stage four: the training pair table written in a seeded shuffle order, with label counts logged."""
    st = PairStages(spark, root)
    st.pairs.withColumn("_order", pr.shuffle_key(seed)).orderBy("_order").drop("_order") \
        .write.parquet(f"{out_dir}/training_pairs")
    counts = pr.pair_counts(spark.read.parquet(f"{out_dir}/training_pairs")).first().asDict()
    write_json_record(spark, {"pair_counts": counts, "at": _now()}, f"{out_dir}/pairs_manifest")
    return counts


def run_serving_tables(spark: SparkSession, root: str, out_dir: str, version: str | None = None) -> dict:
    """Similarity and recommendation tables of one version, under ``version=<tag>`` folders."""
    sv = Serving(spark, root, version)
    tag = _version_text(sv)
    sv.similar().write.parquet(f"{out_dir}/similar_items/version={tag}")
    sv.recommendations().write.parquet(f"{out_dir}/recommendations/version={tag}")
    return {"version": tag,
            "similar_rows": spark.read.parquet(f"{out_dir}/similar_items/version={tag}").count(),
            "recommendation_rows": spark.read.parquet(f"{out_dir}/recommendations/version={tag}").count()}


def run_web_catalog(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Catalog build job: records sorted by name (root Unicode collation, then line), with counts."""
    raw = read_table(spark, root, "game_catalog")
    web = cat.build_web_catalog(raw)
    web.orderBy(*cat.name_order()).write.parquet(f"{out_dir}/web_catalog")
    counts = cat.catalog_build_counts(raw, spark.read.parquet(f"{out_dir}/web_catalog")).first().asDict()
    write_json_record(spark, {**counts, "at": _now()}, f"{out_dir}/catalog_manifest")
    return counts


def run_popular_refresh(spark: SparkSession, root: str, out_dir: str, now: str | None = None,
                        ttl_minutes: int = 60) -> DataFrame:
    """Recompute the popular list and add it to the stored ones with its expiry (valid for ``ttl_minutes``)."""
    st = Stages(spark, root)
    written_at = utc_timestamp(now) if now else F.current_timestamp()
    (st.popular.withColumn("written_at", written_at)
     .withColumn("expires_at", written_at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(ttl_minutes)))
     .coalesce(1).write.mode("append").parquet(f"{out_dir}/popular"))
    return latest_popular(spark, out_dir)


def latest_popular(spark: SparkSession, out_dir: str) -> DataFrame:
    """The popular list stored last; a refresh repeated for the same time counts once."""
    stored = spark.read.parquet(f"{out_dir}/popular")
    return stored.filter(F.col("written_at") == stored.agg(F.max("written_at")).scalar()).dropDuplicates(["rank"])


def live_popular(spark: SparkSession, out_dir: str, as_of: str | None = None, k: int = 50) -> DataFrame:
    """The latest popular list while it is valid at ``as_of`` (empty once expired), first ``k``."""
    at = utc_timestamp(as_of) if as_of else F.current_timestamp()
    return (latest_popular(spark, out_dir).filter((F.col("expires_at") > at) & (F.col("rank") <= k))
            .select("rank", "item_name", "score", "source"))
