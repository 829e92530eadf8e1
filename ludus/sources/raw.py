"""Readers for raw text inputs and a CSV exchange format.

* user records, one per line, as JSON or as a Python literal dict (single
  quotes, ``u'...'`` strings): JSON lines are parsed natively with
  ``from_json``; only lines that are not valid JSON go through an
  Arrow-batched pandas UDF using ``ast.literal_eval``.  Lines that neither
  parser can read are quarantined with their line number.
* catalog records as JSON lines: blank lines are skipped, unparsable lines are
  counted as corrupt.
* CSV export and import of flat tables, lists rendered as ', '-joined text.

Line numbers follow file order (files by path, then position): rows are
ranked by (file path, split start, ``monotonically_increasing_id``) inside
their split, and a per-split count table (one row per split) supplies the
offsets, so numbering never moves the data through one task.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ludus.functions.text import is_json_object, list_to_text
from ludus.operators.ranking import exact_rank
from ludus.session import ship_by_value
from ludus.sources.tables import LIBRARY_ITEM, SCHEMAS

ship_by_value(__name__)

RECORD_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("items", T.ArrayType(LIBRARY_ITEM)),
])
CATALOG_RECORD_SCHEMA = T.StructType([f for f in SCHEMAS["game_catalog"].fields if f.name != "line_no"])


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, text) of text files under ``path``, numbered 1.. in file order."""
    raw = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"))
    ranked = exact_rank(raw, [F.col("_file"), F.col("_start"), F.col("_mid")], F.struct("_file", "_start"), "line_no")
    return ranked.select("line_no", F.col("value").alias("text"))


def _as_text(v):
    return None if v is None else str(v)


def _as_int(v):
    if v is None or isinstance(v, bool):
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def parse_literal_record(text: str):
    """A Python-literal user record as (user_id, items) or None when unreadable."""
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, dict) or "user_id" not in value:
        return None
    items = value.get("items")
    if items is not None and not isinstance(items, (list, tuple)):
        return None
    parsed = None
    if items is not None:
        parsed = []
        for it in items:
            if not isinstance(it, dict):
                return None
            parsed.append({"item_id": _as_text(it.get("item_id")), "item_name": _as_text(it.get("item_name")),
                           "playtime_forever": _as_int(it.get("playtime_forever")),
                           "playtime_2weeks": _as_int(it.get("playtime_2weeks"))})
    return {"user_id": _as_text(value["user_id"]), "items": parsed}


@pandas_udf(RECORD_SCHEMA)
def _parse_literal_records(texts: pd.Series) -> pd.DataFrame:
    rows = [parse_literal_record(t) if t is not None else None for t in texts]
    return pd.DataFrame({"user_id": [r["user_id"] if r else None for r in rows],
                         "items": [r["items"] if r else None for r in rows]})


def read_user_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Raw user record lines -> (records like the ``user_libraries`` table, quarantine).

    A record whose items list is missing keeps a null list (flattening
    quarantines it later); a line that is neither JSON nor a Python literal
    dict with a user_id is quarantined here.
    """
    lines = numbered_lines(spark, path).filter(F.trim("text") != "")
    is_json = is_json_object("text")
    flagged = lines.withColumn("_is_json", is_json)
    # only lines that are not JSON objects reach the Python literal parser
    json_rows = flagged.filter("_is_json").withColumn("r", F.from_json("text", RECORD_SCHEMA))
    literal_rows = flagged.filter(~F.col("_is_json")).withColumn("r", _parse_literal_records("text"))
    parsed = json_rows.unionByName(literal_rows)
    readable = F.col("r").isNotNull() & F.col("r.user_id").isNotNull()
    records = (parsed.filter(readable)
               .select("line_no", F.col("r.user_id").alias("user_id"), F.lit(None).cast("string").alias("platform_id"),
                       F.lit(None).cast("string").alias("user_url"), F.size("r.items").cast("int").alias("items_count"),
                       F.col("r.items").alias("items")))
    quarantine = parsed.filter(~readable).select("line_no", F.lit("unreadable line").alias("reason"), "text")
    return records, quarantine


def read_catalog_jsonl(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Catalog JSON lines -> (records like the ``game_catalog`` table, corrupt lines).

    Blank lines are ignored; a line that is not a JSON object is corrupt.  A
    numeric price is kept as its text.
    """
    lines = numbered_lines(spark, path).filter(F.trim("text") != "")
    ok = is_json_object("text")
    parsed = lines.withColumn("_ok", ok).withColumn("r", F.from_json("text", CATALOG_RECORD_SCHEMA))
    records = parsed.filter("_ok").select("line_no", "r.*")
    corrupt = parsed.filter(~F.col("_ok")).select("line_no", "text")
    return records, corrupt


def write_csv(df: DataFrame, path: str) -> None:
    """Export a table as CSV with a header; list columns become ', '-joined text."""
    cols = [list_to_text(f.name).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
            for f in df.schema.fields]
    df.select(*cols).write.option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Import a CSV export with a declared schema (no inference)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
