"""Daily retention of the event stream and its way back from the archive.

A retention run adds the stream's entries to the archive, checks every day, and only then trims
the stream.  Days past the retention period are retired: readers skip them from then on.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import events as ev
from ludus.operators import retention as rn
from ludus.operators.retrieval import latest_user_vectors
from ludus.plans.events import EVENT_CTES_SQL, game_events, run_archive
from ludus.session import delete_path, new_run_dir, path_exists
from ludus.sources.tables import SCHEMAS, read_table

LEDGER = "dt date, expected long, retired boolean, run long"
ARCHIVED = "msg_id string, user_id string, item_name string, event_type string, playtime double, metadata string, dt date"
SNAPSHOTS = "user_id string, model_version string, embedding array<float>, dt date"


class InvalidArchive(RuntimeError):
    """Days of the archive don't hold what they should; the stream was left whole."""


def _read(spark: SparkSession, schema: str, path: str, kind: str = "parquet") -> DataFrame:
    """The table at ``path``, empty if it was never written."""
    return spark.read.schema(schema).format(kind).load(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def live_days(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Days of ``table`` that are not retired, with the rows they should hold and the run that said so: the last note on each day."""
    notes = _read(spark, LEDGER, f"{out_dir}/{table}_manifest", "json")
    last = notes.groupBy("dt").agg(F.max_by(F.struct("expected", "retired", "run"), F.struct("run", "retired")).alias("n"))
    return last.filter("not n.retired").select("dt", "n.expected", "n.run")


def read_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """Archived events of all days within the retention period."""
    return _read(spark, ARCHIVED, f"{out_dir}/events").join(live_days(spark, out_dir, "events"), "dt", "left_semi")


def _note(days: DataFrame, out_dir: str, table: str, run: int, retired: bool) -> None:
    (days.select("dt", "expected", F.lit(retired).alias("retired"), F.lit(run).alias("run"))
     .coalesce(1).write.mode("append").json(f"{out_dir}/{table}_manifest"))


def _retire(spark: SparkSession, out_dir: str, table: str, run: int, days: list, made: set) -> None:
    """Retire days, and delete the folders of those that this run itself made.  Files of earlier
    runs are left to the storage's own expiry rule."""
    if days:
        _note(spark.createDataFrame([(d, 0) for d in days], "dt date, expected long"), out_dir, table, run, True)
    for day in days:
        if day in made:
            delete_path(spark, f"{out_dir}/{table}/dt={day}")


def _missing_folders(spark: SparkSession, out_dir: str, table: str, days: list) -> set:
    return {day for day in days if not path_exists(spark, f"{out_dir}/{table}/dt={day}")}


def run_retention(spark: SparkSession, stream: DataFrame, user_vectors: DataFrame, out_dir: str, run: int = 1,
                  as_of: str | None = None, retention_days: int = 90, keep: int = 10_000) -> DataFrame:
    """One retention run; ``run`` numbers grow with every attempt.  Returns a row for each archived day.

    Entries already archived are not added again, so that a failed run may be followed by
    another, with the next number.  The trimmed stream is written to ``stream/run=<run>``.  Raises InvalidArchive, before any trimming, if a
    day doesn't read back as expected; ``validation/run=<run>`` names the days.
    """
    rows = rn.archive_rows(stream)
    day = F.lit(as_of).cast("date") if as_of else stream.agg(F.max(rn.utc_date("received_at"))).scalar()
    old = F.col("dt") < F.date_sub(day, retention_days)

    # 1. archive: what each day should hold is noted before anything is written
    archived = _read(spark, ARCHIVED, f"{out_dir}/events").select("dt", "msg_id")      # with retired days
    added = rows.join(archived, ["dt", "msg_id"], "left_anti")
    before = archived.join(rows.select("dt").distinct(), "dt", "left_semi")
    counted = before.unionByName(added.select("dt", "msg_id")).groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    expected = (counted.join(live_days(spark, out_dir, "events"), "dt", "full_outer")
                .select("dt", F.greatest("n", "expected").alias("expected")))
    expected = spark.createDataFrame(expected.collect(), "dt date, expected long")      # one row for each day
    days = [r.dt for r in expected.select("dt").collect()]
    made = _missing_folders(spark, out_dir, "events", days)
    path = new_run_dir(spark, "archive-rows")       # fixed before the archive that it is compared with grows
    added.write.parquet(path)
    _note(expected, out_dir, "events", run, False)
    spark.read.parquet(path).write.mode("append").partitionBy("dt").parquet(f"{out_dir}/events")

    # 2. validation
    checks = rn.reconcile(spark, expected, f"{out_dir}/events")
    checks.coalesce(1).write.json(f"{out_dir}/validation/run={run}")
    checks = spark.read.schema("dt date, expected long, actual long, status string").json(f"{out_dir}/validation/run={run}")
    bad = [str(r.dt) for r in checks.filter("status <> 'valid'").select("dt").collect()]
    if bad:
        raise InvalidArchive(f"archive days not valid: {', '.join(sorted(bad))}; the stream was not trimmed")

    # 3. trim
    ev.newest_entries(stream, keep).write.parquet(f"{out_dir}/stream/run={run}")
    left = (spark.read.schema(SCHEMAS["game_events"]).parquet(f"{out_dir}/stream/run={run}")
            .groupBy(rn.utc_date("received_at").alias("dt")).agg(F.count(F.lit(1)).alias("left_in_stream")))
    report = (checks.join(left, "dt", "left")
              .select("dt", F.col("expected").alias("archived"), F.col("actual").alias("read_back"),
                      (F.col("status") == "valid").alias("valid"),
                      F.coalesce("left_in_stream", F.lit(0)).alias("left_in_stream"), (~old).alias("kept")))
    report.coalesce(1).write.parquet(f"{out_dir}/report/run={run}")
    report = spark.read.parquet(f"{out_dir}/report/run={run}")

    # 4. snapshot of the user vectors, then old days of both tables go
    _retire(spark, out_dir, "events", run, [r.dt for r in report.filter("not kept").select("dt").collect()], made)
    take_snapshot(user_vectors, out_dir, run, as_of, retention_days)
    return report


def take_snapshot(user_vectors: DataFrame, out_dir: str, run: int = 1, as_of: str | None = None,
                  retention_days: int = 90) -> None:
    """Write the current user vectors as the snapshot of their day and retire older days.

    A later run's snapshot of the same day takes the place of the one before, whose files stay.
    """
    spark, path = user_vectors.sparkSession, f"{out_dir}/snapshots/run={run}"
    rn.snapshot_rows(latest_user_vectors(user_vectors), as_of).write.parquet(path)
    taken = spark.read.schema(SNAPSHOTS).parquet(path).groupBy("dt").agg(F.count(F.lit(1)).alias("expected"))
    _note(taken, out_dir, "snapshots", run, False)
    live = live_days(spark, out_dir, "snapshots")
    past = live.filter(F.col("dt") < F.date_sub(taken.agg(F.max("dt")).scalar(), retention_days)).select("dt").collect()
    _retire(spark, out_dir, "snapshots", run, [r.dt for r in past], set())


def read_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest snapshot of every day within the retention period."""
    stored = _read(spark, f"{SNAPSHOTS}, run long", f"{out_dir}/snapshots")
    return stored.join(live_days(spark, out_dir, "snapshots"), ["dt", "run"], "left_semi").drop("run")


def daily_retention(spark: SparkSession, root: str, as_of: str | None = None, retention_days: int = 90,
                    keep: int = 10_000) -> DataFrame:
    """Archive the stream, check the archive, trim the stream and retire old days; one row per day."""
    return run_retention(spark, game_events(spark, root), read_table(spark, root, "user_embeddings"),
                         new_run_dir(spark, "retention"), 1, as_of, retention_days, keep)


def replay(spark: SparkSession, archive: DataFrame, stream_path: str, from_dt: str | None = None,
           to_dt: str | None = None) -> DataFrame:
    """Write archived events of the days ``from_dt`` to ``to_dt`` back as stream entries.

    Events with a malformed user, type or metadata stay out, as do entries that the stream at
    ``stream_path`` already has.  The archive doesn't keep callers: they are null.
    """
    limits = [F.col("dt") >= F.lit(from_dt).cast("date") if from_dt else None,
              F.col("dt") <= F.lit(to_dt).cast("date") if to_dt else None]
    days = archive.filter(functools.reduce(lambda a, b: a & b, [c for c in limits if c is not None], F.lit(True)))
    fit = days.filter(ev.validation_reason(playtime=F.lit("")).isNull())
    entries = fit.dropDuplicates(["msg_id"]).select(
        "msg_id", F.timestamp_millis(ev.msg_order()[0]).alias("received_at"), F.lit(None).cast("string").alias("caller"),
        "user_id", "item_name", "event_type", F.coalesce("playtime", F.lit(0.0)).cast("string").alias("playtime"),
        F.when(F.col("metadata") == "", F.lit("{}")).otherwise(F.col("metadata")).alias("metadata"))
    if path_exists(spark, stream_path):
        there = spark.read.schema(SCHEMAS["game_events"]).parquet(stream_path)
        entries = entries.join(there.select("msg_id"), "msg_id", "left_anti")
    entries.write.mode("append").parquet(stream_path)
    return spark.read.schema(SCHEMAS["game_events"]).parquet(stream_path)


def replay_archive(spark: SparkSession, root: str, from_dt: str | None = None, to_dt: str | None = None) -> DataFrame:
    """Stream entries restored from the archive alone, read back with their playtime as a number."""
    archive_path, _ = run_archive(spark, root)
    entries = replay(spark, spark.read.parquet(archive_path), f"{new_run_dir(spark, 'replay')}/stream", from_dt, to_dt)
    return entries.select("msg_id", "user_id", "item_name", "event_type", ev.playtime_value().alias("playtime"), "metadata")


# Reference SQL (DuckDB).

DAILY_RETENTION_SQL = "WITH " + EVENT_CTES_SQL + """,
entries AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS dt,
                   row_number() OVER (ORDER BY CAST(split_part(msg_id, '-', 1) AS BIGINT) DESC,
                                               CAST(split_part(msg_id, '-', 2) AS BIGINT) DESC) <= 10000 AS newest FROM ev)
SELECT dt, count(*) AS archived, count(*) AS read_back, true AS valid, count(*) FILTER (newest) AS left_in_stream,
       dt >= (SELECT max(dt) FROM entries) - INTERVAL 90 DAY AS kept
FROM entries GROUP BY dt
"""

REPLAY_ARCHIVE_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT msg_id, user_id, item_name, event_type, CASE WHEN playtime = '' THEN 0 ELSE coalesce(playtime_value, 0) END AS playtime,
       CASE WHEN metadata = '' THEN '{}' ELSE metadata END AS metadata
FROM checked WHERE coalesce(reason, '') NOT IN ('user_id', 'event_type', 'metadata')
  AND (metadata = '' OR coalesce(try(json_type(metadata)) = 'OBJECT', false))
"""
