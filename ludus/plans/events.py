"""Event-stream queries in batch form: validation, dead letters, metadata,
rate flags, id-ordered reads, archive, reconciliation and retention.

The streaming jobs in ``ludus.streaming`` produce the same tables
incrementally; these batch forms define their final results.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import events as ev
from ludus.operators import retention as rn
from ludus.operators.retrieval import latest_user_vectors as latest_vectors
from ludus.session import fresh_dir, new_run_dir
from ludus.sources.tables import read_table


def game_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_events")


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    """Schema check of each distinct delivered event."""
    return ev.validate(game_events(spark, root))


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    """Valid distinct events as the ingest job appends them."""
    return ev.valid_events(ev.distinct_events(game_events(spark, root)))


def dead_letter_events(spark: SparkSession, root: str) -> DataFrame:
    """Invalid distinct events with the first failing check."""
    return ev.dead_letters(ev.distinct_events(game_events(spark, root)))


def event_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Decoded metadata context and client time, and arrival lag."""
    return ev.decode_metadata(game_events(spark, root))


def rate_flag_window(spark: SparkSession, root: str, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Events whose caller sent more than ``limit`` events in the trailing window."""
    return ev.rate_flags(game_events(spark, root), limit, window_seconds)


def oldest_events(spark: SparkSession, root: str, n: int = 100_000) -> DataFrame:
    """The oldest ``n`` distinct entries in stream id order."""
    return ev.oldest(game_events(spark, root), n)


def trim_stream(spark: SparkSession, root: str, keep: int = 10_000) -> DataFrame:
    """Entries kept after trimming the stream to the newest ``keep``."""
    return ev.newest(game_events(spark, root), keep)


def run_archive(spark: SparkSession, root: str, out_dir: str | None = None) -> tuple[str, str]:
    """Archive job: write every distinct entry by UTC day, then the manifest. Returns (archive, manifest) paths.

    Every run writes to a folder of its own below ``out_dir`` and then notes there which days it
    holds; the last run of a day is the valid one (see `read_archived`).
    """
    home = out_dir or new_run_dir(spark, "archive")
    base = fresh_dir(home, "run")
    archive_path, manifest_path = f"{base}/events", f"{base}/manifest"
    manifest = rn.write_archive(rn.archive_rows(game_events(spark, root)), archive_path)
    rn.write_manifest(manifest, manifest_path)
    (rn.read_manifest(spark, manifest_path).select("dt", F.lit(archive_path).alias("path"), F.current_timestamp().alias("at"))
     .coalesce(1).write.mode("append").json(f"{home}/days"))
    return archive_path, manifest_path


def read_archived(spark: SparkSession, folder: str) -> DataFrame:
    """The archived entries of all runs into ``folder``, each day from the last run that wrote it."""
    days = spark.read.schema("dt date, path string, at timestamp").json(f"{folder}/days").groupBy("dt").agg(F.max_by("path", "at").alias("path")).collect()
    parts = [spark.read.parquet(path).filter(F.col("dt").isin([r.dt for r in days if r.path == path])) for path in sorted({r.path for r in days})]
    rows = functools.reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], rn.ARCHIVE_SCHEMA)
    return rows.select(*rn.ARCHIVE_COLUMNS)


def archive_events(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Runs the archive job and reads the archive back."""
    folder = folder or new_run_dir(spark, "archive")
    run_archive(spark, root, folder)
    return read_archived(spark, folder)


def archive_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Runs the archive job, then validates each day against its manifest count."""
    archive_path, manifest_path = run_archive(spark, root)
    return rn.reconcile(spark, rn.read_manifest(spark, manifest_path), archive_path)


def retention_purge(spark: SparkSession, root: str, as_of: str | None = None, retention_days: int = 90) -> DataFrame:
    """Per archived day: row count and whether it survives the retention period.

    Runs the archive job, then deletes the purged ``dt`` partitions of that
    archive (folders this run wrote).
    """
    archive_path, manifest_path = run_archive(spark, root)
    parts = rn.read_manifest(spark, manifest_path).withColumnRenamed("expected", "n_rows")
    day = (F.lit(as_of).cast("date") if as_of else
           game_events(spark, root).agg(F.max(ev.utc_date("received_at"))).scalar())
    plan = rn.retention_plan(parts, day, retention_days)
    rn.purge_partitions(spark, archive_path, plan)
    return plan


def snapshot_user_vectors(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Current user vectors as of a day, as written to that day's snapshot partition."""
    return rn.snapshot_rows(latest_vectors(read_table(spark, root, "user_embeddings")), as_of)


def ttl_expiry(spark: SparkSession, root: str, as_of: str = "2026-04-30 00:00:00", ttl_days: int = 7) -> DataFrame:
    """Stored user vectors still live under the time to live."""
    return rn.ttl_live(latest_vectors(read_table(spark, root, "user_embeddings")), as_of, ttl_days)


# Reference SQL (DuckDB) for the batch event queries.
EVENT_CTES_SQL = r"""
ev AS (SELECT DISTINCT ON (msg_id) * FROM game_events),
checked AS (
  SELECT *,
    CASE WHEN NOT regexp_full_match(user_id, '[A-Za-z0-9_-]{1,128}') THEN 'user_id'
         WHEN event_type NOT IN ('click', 'purchase', 'add_to_cart', 'impression', 'playtime') THEN 'event_type'
         WHEN NOT (playtime = '' OR (regexp_full_match(playtime, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(playtime AS DOUBLE)))) THEN 'playtime'
         WHEN NOT (metadata = '' OR coalesce(try(json_type(metadata)) = 'OBJECT', false)) THEN 'metadata'
    END AS reason,
    CASE WHEN playtime = '' THEN 0.0
         WHEN regexp_full_match(playtime, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(playtime AS DOUBLE)) THEN TRY_CAST(playtime AS DOUBLE) END AS playtime_value
  FROM ev
)
"""

VALIDATE_EVENTS_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT msg_id, reason IS NULL AS valid, reason, playtime_value FROM checked
"""

DEAD_LETTER_EVENTS_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT msg_id, received_at, caller, user_id, event_type, playtime, metadata, reason FROM checked
WHERE reason IS NOT NULL
"""

EVENT_METADATA_SQL = "WITH " + EVENT_CTES_SQL + """,
m AS (SELECT msg_id, received_at, CASE WHEN metadata = '' THEN '{}' ELSE metadata END AS md FROM ev),
j AS (SELECT *, coalesce(try(json_type(md)) = 'OBJECT', false) AS ok FROM m)
SELECT msg_id, ok,
       CASE WHEN ok AND try(json_type(md, '$.context')) = 'VARCHAR' THEN try(json_extract_string(md, '$.context')) END AS context,
       CASE WHEN ok AND try(json_type(md, '$.client_ts')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN TRY_CAST(try(json_extract(md, '$.client_ts')) AS DOUBLE) END AS client_ts,
       epoch_us(received_at) / 1e6 - (CASE WHEN ok AND try(json_type(md, '$.client_ts')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN TRY_CAST(try(json_extract(md, '$.client_ts')) AS DOUBLE) END) AS lag_seconds
FROM j
"""

RATE_FLAG_WINDOW_SQL = "WITH " + EVENT_CTES_SQL + """,
w AS (SELECT msg_id, caller, received_at,
             count(*) OVER (PARTITION BY caller ORDER BY epoch_us(received_at)
                            RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS n_window
      FROM ev)
SELECT msg_id, caller, received_at, n_window FROM w WHERE n_window > 100
"""

OLDEST_EVENTS_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT row_number() OVER (ORDER BY CAST(split_part(msg_id, '-', 1) AS BIGINT),
                                   CAST(split_part(msg_id, '-', 2) AS BIGINT)) AS rank,
       msg_id, user_id, event_type, CASE WHEN metadata = '' THEN '{}' ELSE metadata END AS metadata
FROM ev QUALIFY rank <= 100000
"""

TRIM_STREAM_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT msg_id, received_at FROM ev
QUALIFY row_number() OVER (ORDER BY CAST(split_part(msg_id, '-', 1) AS BIGINT) DESC,
                                    CAST(split_part(msg_id, '-', 2) AS BIGINT) DESC) <= 10000
"""

ARCHIVE_EVENTS_SQL = "WITH " + EVENT_CTES_SQL + r"""
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS dt, msg_id, user_id, item_name, event_type,
       CASE WHEN regexp_full_match(playtime, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(playtime AS DOUBLE)) THEN TRY_CAST(playtime AS DOUBLE) END AS playtime,
       metadata
FROM ev
"""

ARCHIVE_RECONCILE_SQL = "WITH " + EVENT_CTES_SQL + """
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS expected, count(*) AS actual,
       'valid' AS status
FROM ev GROUP BY 1
"""

RETENTION_PURGE_SQL = "WITH " + EVENT_CTES_SQL + """,
days AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS dt, count(*) AS n_rows FROM ev GROUP BY 1)
SELECT dt, n_rows, dt >= (SELECT max(dt) FROM days) - INTERVAL 90 DAY AS kept FROM days
"""

LATEST_VECTORS_CTE_SQL = """
latest AS (SELECT user_id, model_version, arg_max(embedding, updated_at) AS embedding, max(updated_at) AS updated_at
           FROM user_embeddings GROUP BY user_id, model_version)
"""

SNAPSHOT_USER_VECTORS_SQL = "WITH " + LATEST_VECTORS_CTE_SQL + """,
d AS (SELECT max(CAST(updated_at AT TIME ZONE 'UTC' AS DATE)) AS day FROM latest)
SELECT (SELECT day FROM d) AS dt, user_id, model_version, embedding FROM latest
WHERE CAST(updated_at AT TIME ZONE 'UTC' AS DATE) <= (SELECT day FROM d)
"""

TTL_EXPIRY_SQL = "WITH " + LATEST_VECTORS_CTE_SQL + """
SELECT user_id, model_version, updated_at + INTERVAL 7 DAY AS expires_at FROM latest
WHERE updated_at > TIMESTAMPTZ '2026-04-30 00:00:00+00' - INTERVAL 7 DAY
  AND updated_at <= TIMESTAMPTZ '2026-04-30 00:00:00+00'
"""
