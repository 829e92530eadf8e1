"""Event-stream operators: validation, dead letters, metadata decoding, id order,
trailing-window rate flags.

Redelivered entries repeat a row exactly, so one row per ``msg_id`` is taken
with ``dropDuplicates`` (any copy is the same).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludus.functions.text import as_column, is_json_object, parse_decimal

# Accepted event types, in the event schema's order.
EVENT_TYPES = ["click", "purchase", "add_to_cart", "impression", "playtime"]
# Event types that mark a game as played (impression does not).
PLAYED_TYPES = ["purchase", "playtime", "click", "add_to_cart"]
# A valid user id: 1 to 128 ASCII letters, digits, underscores or hyphens.
USER_ID_PATTERN = r"^[A-Za-z0-9_-]{1,128}\z"
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per msg_id (copies of a redelivered entry are identical)."""
    return events.dropDuplicates(["msg_id"])


def msg_order() -> list[Column]:
    """Stream id order: milliseconds, then sequence number."""
    return [F.substring_index("msg_id", "-", 1).cast("long"), F.substring_index("msg_id", "-", -1).cast("long")]


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_column(ts)) / F.lit(86_400_000_000)).cast("int"))


def validation_reason(user_id="user_id", event_type="event_type", playtime="playtime", metadata="metadata") -> Column:
    """First failing check of the event schema, or null when the event is valid."""
    pt = as_column(playtime)
    md = as_column(metadata)
    return (F.when(~F.coalesce(as_column(user_id).rlike(USER_ID_PATTERN), F.lit(False)), F.lit("user_id"))
            .when(~F.coalesce(as_column(event_type).isin(EVENT_TYPES), F.lit(False)), F.lit("event_type"))
            .when(~((pt == F.lit("")) | parse_decimal(pt).isNotNull()), F.lit("playtime"))
            .when(~((md == F.lit("")) | is_json_object(md)), F.lit("metadata")))


def playtime_value(playtime="playtime") -> Column:
    pt = as_column(playtime)
    return F.when(pt == F.lit(""), F.lit(0.0)).otherwise(parse_decimal(pt))


def validate(events: DataFrame) -> DataFrame:
    """Validation result per distinct msg_id: valid flag, first failing check, parsed playtime."""
    return (distinct_events(events)
            .withColumn("reason", validation_reason())
            .select("msg_id", F.col("reason").isNull().alias("valid"), "reason",
                    playtime_value().alias("playtime_value")))


def valid_events(events: DataFrame) -> DataFrame:
    """Valid events as appended by ingest: parsed playtime, '{}' for empty metadata, played flag."""
    checked = events.withColumn("reason", validation_reason())
    return (checked.filter(F.col("reason").isNull())
            .select("msg_id", "received_at", "user_id", "item_name", "event_type",
                    playtime_value().alias("playtime"),
                    F.when(F.col("metadata") == "", F.lit("{}")).otherwise(F.col("metadata")).alias("metadata"),
                    F.col("event_type").isin(PLAYED_TYPES).alias("played")))


def dead_letters(events: DataFrame) -> DataFrame:
    """Invalid events as delivered, with the first failing check."""
    checked = events.withColumn("reason", validation_reason())
    return (checked.filter(F.col("reason").isNotNull())
            .select("msg_id", "received_at", "caller", "user_id", "event_type", "playtime", "metadata", "reason"))


def decode_metadata(events: DataFrame) -> DataFrame:
    """Context and client time from the metadata JSON, and the arrival lag in seconds."""
    md = F.when(F.col("metadata") == "", F.lit("{}")).otherwise(F.col("metadata"))
    v = F.try_parse_json(md)
    ok = is_json_object(md)
    ctx = F.variant_get(v, "$.context", "variant")
    cts = F.variant_get(v, "$.client_ts", "variant")
    context = F.when(ok & (F.schema_of_variant(ctx) == F.lit("STRING")), F.variant_get(v, "$.context", "string"))
    client_ts = F.when(ok & F.schema_of_variant(cts).rlike(NUMERIC_VARIANT), F.variant_get(v, "$.client_ts", "double"))
    return (distinct_events(events)
            .select("msg_id", "received_at", ok.alias("ok"), context.alias("context"), client_ts.alias("client_ts"))
            .select("msg_id", "ok", "context", "client_ts",
                    (F.unix_micros("received_at") / F.lit(1e6) - F.col("client_ts")).alias("lag_seconds")))


def trailing_window_counts(events: DataFrame, key: str = "caller", ts: str = "received_at",
                           window_seconds: int = 60) -> DataFrame:
    """Events of the same key in the trailing window (t - w, t] of each event, ties included.

    n(t) = C(t) - C(t - w) with C(x) = events of the key at or before x.  C
    is evaluated for every event time and every probe time t - w by splitting
    the key's timeline into w-wide buckets: a running count inside the bucket
    plus the count of all earlier buckets from a per-(key, bucket) table.  A
    key with a dense burst is therefore spread over many buckets instead of
    landing in one task.
    """
    w = window_seconds * 1_000_000
    e = events.select("msg_id", key, ts, F.unix_micros(ts).alias("_t"))
    rows = (e.select("msg_id", key, "_t", F.lit(0).alias("_probe"))
            .unionByName(e.select("msg_id", key, (F.col("_t") - F.lit(w)).alias("_t"), F.lit(1).alias("_probe")))
            .withColumn("_b", F.floor(F.col("_t") / F.lit(w))))
    in_bucket = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_le", F.sum(1 - F.col("_probe")).over(in_bucket))
    buckets = (rows.groupBy(key, "_b").agg(F.sum(1 - F.col("_probe")).alias("_n")))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    counted = rows.join(buckets.select(key, "_b", "_before"), [key, "_b"]) \
                  .withColumn("_c", F.col("_before") + F.col("_le"))
    n = (counted.groupBy("msg_id")
         .agg(F.sum(F.when(F.col("_probe") == 0, F.col("_c"))).alias("_at"),
              F.sum(F.when(F.col("_probe") == 1, F.col("_c"))).alias("_below")))
    return (e.drop("_t").join(n, "msg_id")
            .select("msg_id", key, ts, (F.col("_at") - F.col("_below")).cast("long").alias("n_window")))


def rate_flags(events: DataFrame, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """Events whose caller sent more than ``limit`` events in the trailing window."""
    counts = trailing_window_counts(distinct_events(events), "caller", "received_at", window_seconds)
    return counts.filter(F.col("n_window") > limit)


def oldest(events: DataFrame, n: int = 100_000) -> DataFrame:
    """The first ``n`` distinct entries in stream id order, with stream defaults."""
    ms, seq = msg_order()
    head = (distinct_events(events).withColumn("_ms", ms).withColumn("_seq", seq)
            .orderBy("_ms", "_seq").limit(n))
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy("_ms", "_seq")).cast("long"))
    return ranked.select("rank", "msg_id", F.coalesce("user_id", F.lit("")).alias("user_id"),
                         F.coalesce("event_type", F.lit("")).alias("event_type"),
                         F.when(F.coalesce(F.col("metadata"), F.lit("")) == "", F.lit("{}"))
                         .otherwise(F.col("metadata")).alias("metadata"))


def newest_entries(events: DataFrame, keep: int = 10_000) -> DataFrame:
    """The ``keep`` greatest distinct entries in stream id order (all when fewer)."""
    return distinct_events(events).orderBy(*[part.desc() for part in msg_order()]).limit(keep)


def newest(events: DataFrame, keep: int = 10_000) -> DataFrame:
    """Ids and arrival times of the ``keep`` newest entries."""
    return newest_entries(events.select("msg_id", "received_at"), keep)
