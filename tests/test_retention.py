"""Retention runs that follow each other, and entries restored from the archive."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludus.plans import events, retention
from ludus.sources.tables import SCHEMAS, read_table


def test_later_runs_add_new_entries_once(spark, odd, tmp_path):
    out = str(tmp_path / "retention")
    stream, vectors = events.game_events(spark, odd), read_table(spark, odd, "user_embeddings")
    ids = stream.select("msg_id").distinct().count()
    first = {r.dt: r for r in retention.run_retention(spark, stream, vectors, out, 1, keep=50).collect()}
    assert sum(r.archived for r in first.values()) == ids and sum(r.left_in_stream for r in first.values()) == 50

    trimmed = spark.read.schema(SCHEMAS["game_events"]).parquet(f"{out}/stream/run=1")
    one = stream.limit(1).withColumn("msg_id", F.lit("9999999999999-0"))        # made up: arrives after the first run
    second = retention.run_retention(spark, trimmed.unionByName(one), vectors, out, 2, keep=50, retention_days=5)
    rows = {r.dt: r for r in second.collect()}
    assert sum(r.archived for r in rows.values()) == sum(r.read_back for r in rows.values()) == ids + 1
    assert not all(r.kept for r in rows.values())
    kept = retention.read_archive(spark, out)
    assert kept.count() == kept.select("msg_id").distinct().count() == sum(r.archived for r in rows.values() if r.kept)


def test_invalid_day_leaves_the_stream_whole(spark, odd, tmp_path):
    out = str(tmp_path / "retention")
    stream, vectors = events.game_events(spark, odd), read_table(spark, odd, "user_embeddings")
    retention.run_retention(spark, stream, vectors, out, 1)
    day = retention.live_days(spark, out, "events").orderBy("dt").first()
    more = spark.createDataFrame([(day.dt, day.expected + 1)], "dt date, expected long")       # as if an entry was lost
    retention._note(more, out, "events", 1, False)
    retention._note(more, out, "events", 2, False)
    with pytest.raises(retention.InvalidArchive, match=str(day.dt)):
        retention.run_retention(spark, stream, vectors, out, 3)
    assert not (tmp_path / "retention" / "stream" / "run=3").exists()


def test_replaying_again_adds_nothing(spark, odd, tmp_path):
    archive_path, _ = events.run_archive(spark, odd, str(tmp_path / "archive"))
    archive, stream = spark.read.parquet(archive_path), str(tmp_path / "stream")
    days = [str(r.dt) for r in archive.select("dt").distinct().orderBy("dt").collect()]
    some = retention.replay(spark, archive, stream, days[0], days[1]).count()
    everything = retention.replay(spark, archive, stream).count()
    assert 0 < some < everything == retention.replay(spark, archive, stream).count()


def test_snapshots_of_a_day_replace_each_other_and_old_days_retire(spark, odd, tmp_path):
    out, vectors = str(tmp_path / "snapshots"), read_table(spark, odd, "user_embeddings")
    retention.take_snapshot(vectors, out, 1, as_of="2026-03-20")
    retention.take_snapshot(vectors, out, 2, retention_days=90)
    assert retention.read_snapshots(spark, out).select("dt").distinct().count() == 2
    for run in (3, 4):
        retention.take_snapshot(vectors, out, run, retention_days=20)
        kept = retention.read_snapshots(spark, out)
        expected = events.snapshot_user_vectors(spark, odd)
        assert kept.count() == expected.count() == kept.select("user_id", "model_version").distinct().count()
        assert kept.select("dt").distinct().collect() == expected.select("dt").distinct().collect()
    assert (tmp_path / "snapshots" / "snapshots" / "run=1").exists()       # earlier files are left alone
