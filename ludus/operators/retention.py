"""Archive, validation and retention of the event stream and user-vector snapshots.

The archive is Parquet partitioned by arrival day (``dt``), so that age-based
purges drop whole partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.functions.text import parse_decimal, utc_timestamp
from ludus.operators.events import distinct_events, utc_date
from ludus.session import delete_path, path_exists

ARCHIVE_SCHEMA = "dt date, msg_id string, user_id string, item_name string, event_type string, playtime double, metadata string"
ARCHIVE_COLUMNS = ["dt", "msg_id", "user_id", "item_name", "event_type", "playtime", "metadata"]


def archive_rows(events: DataFrame) -> DataFrame:
    """Every distinct stream entry once, valid or not, with its UTC arrival day."""
    return distinct_events(events).select(
        utc_date("received_at").alias("dt"), "msg_id", "user_id", "item_name", "event_type",
        parse_decimal("playtime").alias("playtime"), "metadata")


def write_archive(rows: DataFrame, path: str) -> DataFrame:
    """Write rows partitioned by ``dt`` to a new folder; return the manifest."""
    rows.write.partitionBy("dt").parquet(path)
    return rows.groupBy("dt").agg(F.count(F.lit(1)).alias("expected"))


def write_manifest(manifest: DataFrame, path: str) -> None:
    manifest.coalesce(1).write.json(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("dt date, expected long").json(path)


def reconcile(spark: SparkSession, manifest: DataFrame, archive_path: str) -> DataFrame:
    """Read each manifest day back and compare row counts.

    status: 'valid' when the count matches (or 0 rows were expected),
    'missing' when the day's partition is absent, 'unreadable' when it holds
    files that cannot be read, else 'mismatch'.
    """
    if path_exists(spark, archive_path):
        files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                 .option("recursiveFileLookup", "false").load(f"{archive_path}/dt=*")
                 .select("path", "length"))
        files = files.withColumn("dt", F.regexp_extract("path", r"dt=([0-9-]+)", 1).cast("date"))
        present = files.groupBy("dt").agg(F.count(F.lit(1)).alias("n_files"))
        readable = (spark.read.option("ignoreCorruptFiles", "true").parquet(archive_path)
                    .withColumn("path", F.input_file_name())
                    .groupBy("dt", "path").agg(F.count(F.lit(1)).alias("n")))
        per_day = readable.groupBy("dt").agg(F.sum("n").alias("actual"), F.count(F.lit(1)).alias("n_read"))
        state = present.join(per_day, "dt", "left")
    else:
        state = spark.createDataFrame([], "dt date, n_files long, actual long, n_read long")
    joined = manifest.join(state, "dt", "left")
    files_ok = F.coalesce(F.col("n_read"), F.lit(0)) >= F.col("n_files")
    status = (F.when(F.col("expected") == 0, F.lit("valid"))
              .when(F.col("n_files").isNull(), F.lit("missing"))
              .when(~files_ok & (F.coalesce("actual", F.lit(0)) != F.col("expected")), F.lit("unreadable"))
              .when(F.coalesce("actual", F.lit(0)) == F.col("expected"), F.lit("valid"))
              .otherwise(F.lit("mismatch")))
    actual = F.when(F.col("n_files").isNotNull() & (status != "unreadable"), F.coalesce("actual", F.lit(0)))
    return joined.select("dt", F.col("expected").cast("long"), actual.cast("long").alias("actual"),
                         status.alias("status"))


def retention_plan(partitions: DataFrame, as_of, retention_days: int = 90) -> DataFrame:
    """Per archived day: row count and whether it is kept (dt >= as_of - retention_days)."""
    cutoff = F.date_sub(as_column_date(as_of), retention_days)
    return partitions.select("dt", "n_rows", (F.col("dt") >= cutoff).alias("kept"))


def as_column_date(value) -> Column:
    if isinstance(value, (dt.date, str)):
        return F.lit(str(value)).cast("date")
    return value


def purge_partitions(spark: SparkSession, base_path: str, plan: DataFrame) -> list[str]:
    """Delete the ``dt=`` folders the plan does not keep from an archive that this run wrote;
    returns the deleted paths.

    Only the partition list (one row per day) reaches the driver.
    """
    deleted = []
    for row in plan.filter(~F.col("kept")).select("dt").collect():
        target = f"{base_path.rstrip('/')}/dt={row['dt']}"
        if path_exists(spark, target) and delete_path(spark, target):
            deleted.append(target)
    return deleted


def snapshot_rows(latest: DataFrame, as_of=None) -> DataFrame:
    """Current user vectors written on or before the end of day ``as_of`` (default: latest day)."""
    day = as_column_date(as_of) if as_of is not None else latest.agg(F.max(utc_date("updated_at"))).scalar()
    return (latest.filter(utc_date("updated_at") <= day)
            .select(day.alias("dt"), "user_id", "model_version", "embedding"))


def ttl_live(latest: DataFrame, as_of="2026-04-30 00:00:00", ttl_days: int = 7) -> DataFrame:
    """Stored vectors still live at ``as_of`` under a time to live of ``ttl_days``."""
    now = utc_timestamp(as_of) if isinstance(as_of, str) else as_of
    ttl = F.make_dt_interval(F.lit(ttl_days))
    live = latest.filter((F.col("updated_at") > now - ttl) & (F.col("updated_at") <= now))
    return live.select("user_id", "model_version", (F.col("updated_at") + ttl).alias("expires_at"))
