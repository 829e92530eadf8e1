"""Records from text lines that hold either a Python literal dictionary or a JSON object.

A line is read only if it is exactly one such record, white space around it aside; the last of
repeated keys counts.
"""

from __future__ import annotations

import ast
import json
import warnings

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ludus.functions.text import ensure_list, is_json_object
from ludus.session import ship_by_value

ship_by_value(__name__)

MAX_INT = (1 << 31) - 1
USER_RECORD = ("readable boolean, reason string, at_position int, user_id string, "
               "items array<struct<item_id: string, item_name: string, playtime: int>>")
CATALOG_RECORD = "readable boolean, item_id string, genres array<string>, tags array<string>, title string"
ITEM_KEYS = ("item_id", "item_name", "playtime_forever")


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def parse_record(text: str | None) -> dict | None:
    """The dictionary that the line holds, or None if it holds anything else or more."""
    line = (text or "").strip()
    if not (line.startswith("{") and line.endswith("}")):
        return None
    try:
        value = json.loads(line, parse_constant=_refuse)
    except (ValueError, RecursionError):
        try:
            with warnings.catch_warnings():
                warnings.simplefilter("ignore")         # odd escapes in names
                node = ast.parse(line, mode="eval").body
            last_line = line.split("\n")[-1]
            if node.end_col_offset != len(last_line.encode()):      # a comment follows
                return None
            value = ast.literal_eval(node)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    return value if isinstance(value, dict) else None


def as_text(value) -> str | None:
    """The value as text that UTF-8 can hold: escaped surrogate pairs become one character."""
    if value is None:
        return None
    return str(value).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _as_int(value) -> int | None:
    try:
        number = int(value)
    except (TypeError, ValueError, OverflowError):
        return None
    return number if abs(number) <= MAX_INT else None


def _as_texts(value) -> list | None:
    return [as_text(v) for v in value] if isinstance(value, (list, tuple)) else None


def user_record(text: str | None) -> tuple:
    """The fields of USER_RECORD: items up to the first that lacks a key, and why a record is cut or gives nothing."""
    record = parse_record(text)
    if record is None:
        return False, "unreadable line", None, None, None
    if "user_id" not in record:
        return True, "no user_id", None, None, None
    user_id = as_text(record["user_id"])
    if not isinstance(record.get("items"), list):
        return True, "no item list", None, user_id, None
    items = []
    for item in record["items"]:
        if not (isinstance(item, dict) and all(key in item for key in ITEM_KEYS)):
            return True, "item lacks a key", len(items), user_id, items
        items.append({"item_id": as_text(item["item_id"]), "item_name": as_text(item["item_name"]),
                      "playtime": _as_int(item["playtime_forever"])})
    return True, None, None, user_id, items


def catalog_record(text: str | None) -> tuple:
    """The fields of CATALOG_RECORD; a missing key is null."""
    record = parse_record(text)
    if record is None:
        return False, None, None, None, None
    return (True, as_text(record.get("id")), _as_texts(record.get("genres")), _as_texts(record.get("tags")),
            as_text(record.get("title")))


def _user_records(texts: pd.Series) -> pd.DataFrame:
    names = ["readable", "reason", "at_position", "user_id", "items"]
    return pd.DataFrame([user_record(t) for t in texts], columns=names).astype({"at_position": "Int32"})


def _catalog_records(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([catalog_record(t) for t in texts], columns=["readable", "item_id", "genres", "tags", "title"])


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """(line_no, the fields of USER_RECORD) for each line."""
    parse = pandas_udf(_user_records, USER_RECORD)
    return lines.select("line_no", parse("text").alias("r")).select("line_no", "r.*")


def user_items(records: DataFrame) -> DataFrame:
    """One row per owned game in list order."""
    return (records.select("line_no", "user_id", F.posexplode("items").alias("position", "i"))
            .select("line_no", F.col("position").cast("int"), "user_id", "i.item_id", "i.item_name", "i.playtime"))


def quarantined(records: DataFrame) -> DataFrame:
    """Lines that gave no record, or only its first items, with the reason."""
    return records.filter("reason is not null").select("line_no", "user_id", "reason", "at_position")


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """(line_no, the fields of CATALOG_RECORD) for each line."""
    parse = pandas_udf(_catalog_records, CATALOG_RECORD)
    return lines.select("line_no", parse("text").alias("r")).select("line_no", "r.*")


# Fields of a web catalog line whose type varies are read as they come.
WEB_FIELDS = ("id variant, app_name string, title string, genres variant, tags variant, specs variant, price string, "
              "release_date string, sentiment string, developer string, publisher string")


def _text_or_list(name: str):
    """A list as it is; one text is split at commas, its parts trimmed and empty ones dropped."""
    value = F.col(name)
    parts = F.transform(F.split(F.try_variant_get(value, "$", "string"), ","), lambda part: F.trim(part))
    listed = F.try_variant_get(value, "$", "array<string>")
    return F.when(F.schema_of_variant(value) == "STRING", F.filter(parts, lambda p: p != "")).otherwise(listed)


def web_catalog_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Catalog JSON lines -> (records with text ids and lists, lines in error); blank lines are neither.

    The number 0 stands for a missing id.
    """
    text = F.regexp_replace("text", r"(?U)^\s+|\s+$", "")
    filled = lines.select("line_no", text.alias("text")).filter("text <> ''").withColumn("ok", is_json_object("text"))
    fields = filled.filter("ok").select("line_no", F.from_json("text", WEB_FIELDS).alias("r")).select("line_no", "r.*")
    is_text = F.schema_of_variant("id") == "STRING"
    zero = ~is_text & (F.try_variant_get("id", "$", "double") == 0)
    game_id = F.when(~F.coalesce(zero, F.lit(False)), F.try_variant_get("id", "$", "string"))
    lists = {name: ensure_list(_text_or_list(name)) for name in ("genres", "tags", "specs")}
    return fields.withColumns({"id": game_id, **lists}), filled.filter("not ok").select("line_no", "text")
