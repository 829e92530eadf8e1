"""Declared schemas of the store's tables and a reader that applies them.

Reading with a declared schema keeps types stable across files, skips schema
inference and lets Catalyst prune columns and push filters into the Parquet
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LIBRARY_ITEM = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("playtime_forever", T.IntegerType()),
    T.StructField("playtime_2weeks", T.IntegerType()),
])

# a text input: one row per line
RAW_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("text", T.StringType())])

SCHEMAS: dict[str, T.StructType] = {
    "raw_user_lines": RAW_LINES,
    "raw_catalog_lines": RAW_LINES,
    "raw_catalog_jsonl": RAW_LINES,
    # raw user records, one per input line; items in source order
    "user_libraries": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("platform_id", T.StringType()),
        T.StructField("user_url", T.StringType()),
        T.StructField("items_count", T.IntegerType()),
        T.StructField("items", T.ArrayType(LIBRARY_ITEM)),
    ]),
    # raw catalog records
    "game_catalog": T.StructType([
        T.StructField("line_no", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("specs", T.ArrayType(T.StringType())),
        T.StructField("price", T.StringType()),
        T.StructField("discount_price", T.DoubleType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("developer", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("early_access", T.BooleanType()),
    ]),
    # API event stream as delivered (redeliveries repeat a row)
    "game_events": T.StructType([
        T.StructField("msg_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("caller", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("playtime", T.StringType()),
        T.StructField("metadata", T.StringType()),
    ]),
    # published item vectors per model version
    "item_embeddings": T.StructType([
        T.StructField("item_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
    # user vector writes; the latest write per (user, version) is current
    "user_embeddings": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    # experiment document writes; the latest write per name is current
    "experiment_log": T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("control_model", T.StringType()),
        T.StructField("treatment_model", T.StringType()),
        T.StructField("traffic_fraction", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("winner", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]),
    # recorded experiment metric values
    "experiment_metrics": T.StructType([
        T.StructField("experiment", T.StringType()),
        T.StructField("group_name", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
}


# Most files of one micro-batch, unless a job sets its own bound.
FILES_PER_TRIGGER = 64


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the store from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None):
    """Read table ``name`` under ``root`` as a file stream with its declared schema.

    The table may be one file, several files named like it (``<name>*.parquet``) or a folder
    of part files; files that land later are picked up by later micro-batches, each of at
    most ``max_files_per_trigger`` files.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
            .parquet(f"{root.rstrip('/')}/{name}*.parquet"))
