"""Nearline profile refresh: played-set state feeding user feature vectors.

One streaming query reads the event stream, keeps valid events, updates the
per-user played-set state, and in ``foreachBatch`` (1) upserts the updated
played sets and (2) recomputes the profile vector of every updated user from
the games of its set that are in the item vocabulary: unit weights, mean
content in slots 0-319, the raw game count in slots 320 and 321.  Each batch
writes into a folder named by its batch id (overwritten on replay), and the
source offsets are committed only after ``foreachBatch`` returns, so a failed
write is retried rather than skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.functions.vectors import dense_from_entries
from ludus.operators import events as ev
from ludus.operators.features import EPS, N_CONTENT
from ludus.sources.tables import read_stream_table
from ludus.streaming.state import played_sets


def profile_rows(updates: DataFrame, vocab: DataFrame, content: DataFrame) -> DataFrame:
    """Unit-weight profile vectors of users from their played-set rows."""
    members = (updates.select("user_id", "last_at_us", F.explode("items").alias("item_name"))
               .join(vocab.select("item_name", "item_idx"), "item_name").dropDuplicates(["user_id", "item_name"]))
    n = members.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("last_at_us").alias("last_at_us"))
    slots = (members.join(content.select("item_idx", "feature_idx"), "item_idx")
             .groupBy("user_id", "feature_idx").agg(F.count(F.lit(1)).alias("k")))
    dense = (slots.join(n.select("user_id", "n"), "user_id")
             .withColumn("value", F.col("k") / (F.col("n") + F.lit(EPS)))
             .groupBy("user_id").agg(F.collect_list(F.struct("feature_idx", "value")).alias("e")))
    # A user whose set holds no vocabulary game any more gets a row with n = 0, which ends an older profile.
    n = (updates.select("user_id", F.col("last_at_us").alias("_last")).join(n.drop("last_at_us"), "user_id", "left")
         .select("user_id", F.coalesce("n", F.lit(0)).alias("n"), F.col("_last").alias("last_at_us")))
    out = n.join(dense, "user_id", "left")
    zeros = F.array_repeat(F.lit(0.0), N_CONTENT)
    features = F.concat(F.coalesce(dense_from_entries("e", N_CONTENT), zeros),
                        F.array(F.col("n").cast("double"), F.col("n").cast("double")))
    return out.select("user_id", features.cast("array<float>").alias("features"), F.col("n").cast("int"),
                      F.timestamp_micros("last_at_us").alias("refreshed_at"))


def _write(df: DataFrame, batch_id: int, path: str) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_refresh(spark: SparkSession, source_root: str, out_dir: str, vocab: DataFrame | None = None,
                content: DataFrame | None = None,
                max_files_per_trigger: int | None = None, available_now: bool = True,
                processing_time: str = "5 seconds"):
    """Run the played-set (and, given vocab and content, profile refresh) stream into
    ``out_dir``/{played_sets,profiles}."""
    events = read_stream_table(spark, source_root, "game_events", max_files_per_trigger)
    valid = ev.valid_events(events)
    updates = played_sets(valid)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _write(batch, batch_id, f"{out_dir}/played_sets")
            if vocab is not None and content is not None:
                _write(profile_rows(batch, vocab, content), batch_id, f"{out_dir}/profiles")
        finally:
            batch.unpersist()

    writer = (updates.writeStream.outputMode("update").foreachBatch(per_batch)
              .option("checkpointLocation", f"{out_dir}/checkpoints/refresh"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_by_key(df: DataFrame, key: str) -> DataFrame:
    """The row of the latest batch per key (an upsert read)."""
    cols = [c for c in df.columns if c not in (key, "batch_id")]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
    return latest.select(key, "r.*")
