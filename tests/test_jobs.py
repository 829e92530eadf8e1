"""The write-side jobs: outputs exist, counts agree, reruns replace or reuse as specified."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from ludus.plans import jobs, training


def test_cleaning_job_reuses_existing_merged_table(spark, small, tmp_path):
    out = str(tmp_path / "clean")
    first = jobs.run_cleaning(spark, small, out)
    assert first["merged_reused"] is False
    second = jobs.run_cleaning(spark, small, out)
    assert second["merged_reused"] is True
    assert first["folder"] != second["folder"]
    for folder in (first["folder"], second["folder"]):
        train = spark.read.parquet(f"{folder}/train").count()
        test = spark.read.parquet(f"{folder}/test").count()
        assert train + test == first["after_tail"] == spark.read.parquet(f"{folder}/transformed").count()
        assert spark.read.parquet(f"{folder}/quarantine").count() == first["quarantined"]


def test_feature_and_pair_jobs(spark, small, tmp_path):
    out = str(tmp_path / "features")
    counts = jobs.run_features(spark, small, out)
    assert counts["item_vocabulary"] == training.item_vocabulary(spark, small).count()
    pairs = jobs.run_pairs(spark, small, out)
    assert pairs["n_total"] == pairs["n_pos"] + pairs["n_neg"] > 0


def test_serving_tables_and_catalog(spark, small, tmp_path):
    out = str(tmp_path / "serving")
    info = jobs.run_serving_tables(spark, small, out)
    assert info["similar_rows"] > 0 and info["recommendation_rows"] > 0
    counts = jobs.run_web_catalog(spark, small, out)
    names = [r["app_name"] for r in spark.read.parquet(f"{out}/web_catalog").select("app_name").collect()]
    assert counts["records_written"] == len(names)
    assert jobs.run_web_catalog(spark, small, f"{out}/again") == counts
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):     # nothing is replaced
        jobs.run_web_catalog(spark, small, out)


def test_retention_purge_deletes_only_old_partitions(spark, small):
    from ludus.plans import events
    plan = {str(r["dt"]): r["kept"] for r in events.retention_purge(spark, small, retention_days=20).collect()}
    assert any(plan.values()) and not all(plan.values())
    newest = max(plan)
    assert plan[newest]


def test_popular_refresh_expires_after_an_hour(spark, small, tmp_path):
    out = str(tmp_path / "popular")
    written = jobs.run_popular_refresh(spark, small, out, now="2026-04-30 10:00:00")
    assert written.count() == training.popularity_top50(spark, small).count()
    assert jobs.live_popular(spark, out, as_of="2026-04-30 10:59:59", k=6).count() == min(6, written.count())
    assert jobs.live_popular(spark, out, as_of="2026-04-30 11:00:00").count() == 0
    again = jobs.run_popular_refresh(spark, small, out, now="2026-04-30 11:00:00")
    assert again.count() == written.count() == jobs.live_popular(spark, out, as_of="2026-04-30 11:00:00").count()


def test_the_record_leads_to_the_last_complete_version(spark, small):
    from ludus.plans import jobs
    from ludus.plans.serving import Serving
    from ludus.session import new_run_dir

    store = new_run_dir(spark, "store-test")
    versions = sorted(r[0] for r in spark.read.parquet(f"{small}/item_embeddings.parquet").select("model_version").distinct().collect())
    rows = jobs.current_version(spark, small, store_dir=store).collect()
    assert {r.model_version for r in rows} == {versions[-1]} and {r.family for r in rows} == set(jobs.FAMILIES)
    expected = {r.family: r.n_keys for r in jobs.publish_feature_store(spark, small, versions[-1]).collect()}
    assert {r.family: r.n_keys for r in rows} == expected
    # Tables written without the record, as by a publication that stopped halfway, change nothing.
    before = jobs.current_record(spark, store)
    jobs.publish_store(Serving(spark, small, versions[0]), f"{store}/versions/half", versions[0])
    assert jobs.current_record(spark, store) == before
