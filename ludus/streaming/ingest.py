"""Streaming ingest of the event stream.

Each micro-batch is validated; valid events go to the events table and
invalid ones, with their first failing check, to the dead-letter table.
Redeliveries are dropped inside the batch and against what earlier batches
already wrote: an anti-join on msg_id that reads only the batch's arrival
days (both tables are partitioned by ``dt`` and ``batch_id``), so no
unbounded dedupe state is kept and the lookup does not grow with history.
Batch output lands in partitions named by the batch id and is overwritten if
the batch is replayed after a failure: a restart from the checkpoint neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.operators import events as ev
from ludus.session import path_exists
from ludus.sources.tables import read_stream_table


# The sinks are read with these, since a sink without rows has no file to take a schema from.
VALID_SCHEMA = ("msg_id string, received_at timestamp, user_id string, item_name string, event_type string, "
                "playtime double, metadata string, played boolean")
DEAD_SCHEMA = ("msg_id string, received_at timestamp, caller string, user_id string, event_type string, "
               "playtime string, metadata string, reason string")
PARTITIONS = ", dt date, batch_id long"


def _existing_ids(spark: SparkSession, path: str, batch_id: int, days: list) -> DataFrame | None:
    """msg_ids earlier batches wrote on the given days (partition pruning on ``dt``)."""
    if not path_exists(spark, path) or not days:
        return None
    return (spark.read.schema("msg_id string" + PARTITIONS).parquet(path).filter(F.col("dt").isin(days) & (F.col("batch_id") != batch_id))
            .select("msg_id"))


def write_batch(batch: DataFrame, batch_id: int, valid_path: str, dead_path: str) -> None:
    spark = batch.sparkSession
    fresh = ev.distinct_events(batch).withColumn("dt", ev.utc_date("received_at")).persist()
    try:
        # the arrival days of one micro-batch: a short list
        days = [r["dt"] for r in fresh.select("dt").distinct().collect()]
        kept = fresh
        for path in (valid_path, dead_path):
            seen = _existing_ids(spark, path, batch_id, days)
            if seen is not None:
                kept = kept.join(seen, "msg_id", "left_anti")
        valid = ev.valid_events(kept).withColumn("dt", ev.utc_date("received_at"))
        dead = ev.dead_letters(kept).withColumn("dt", ev.utc_date("received_at"))
        for df, path in ((valid, valid_path), (dead, dead_path)):
            (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch_id").parquet(path))
    finally:
        fresh.unpersist()


def run_ingest(spark: SparkSession, source_root: str, out_dir: str, max_files_per_trigger: int | None = None,
               available_now: bool = True, processing_time: str = "5 seconds"):
    """Start the ingest stream from ``source_root`` into ``out_dir``/{events,dead_letter}.

    With ``available_now`` the call processes everything available and
    returns when done; otherwise it returns the running query.
    """
    valid_path, dead_path = f"{out_dir}/events", f"{out_dir}/dead_letter"
    stream = read_stream_table(spark, source_root, "game_events", max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda df, bid: write_batch(df, bid, valid_path, dead_path))
              .option("checkpointLocation", f"{out_dir}/checkpoints/ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_valid(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(VALID_SCHEMA + PARTITIONS).parquet(f"{out_dir}/events").drop("dt", "batch_id")


def read_dead_letters(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(DEAD_SCHEMA + PARTITIONS).parquet(f"{out_dir}/dead_letter").drop("dt", "batch_id")
