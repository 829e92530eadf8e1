"""Column rules on small literal frames: list parsing, prices, names, event checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ludus.functions.parse import parse_literal_text, safe_parse
from ludus.functions.text import file_safe_name, is_json_object, list_to_text, name_key, normalized_price, price_display
from ludus.operators import events as ev


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


# list texts made up for the test
SAFE_PARSE_CASES = [
    (None, []),
    ("\t \n", []),
    ("\tCo-op play\n", ["Co-op play"]),
    ("[u'Chess', 'Go &amp; Shogi']", ["Chess", "Go & Shogi"]),
    ("u'prefixed'", ["prefixed"]),
    ("(7, 'seven')", ["(7, 'seven')"]),
    ("1, 2", ["(1, 2)"]),
    ("3.140", ["3.14"]),
    ("Dice; cards", ["Dice; cards"]),
    ("[unclosed", ["[unclosed"]),
    ("It's a board game", ["It's a board game"]),
]


def test_safe_parse(spark):
    df = one_column(spark, [c[0] for c in SAFE_PARSE_CASES])
    got = [r[0] for r in df.select(safe_parse("v")).collect()]
    assert got == [c[1] for c in SAFE_PARSE_CASES]


def test_parse_literal_text_plain_python():
    assert parse_literal_text("True") == ["True"]
    assert parse_literal_text("[") == ["["]


def test_list_to_text(spark):
    df = spark.createDataFrame([(["A &amp; B", "C"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(list_to_text("v")).collect()] == ["A & B, C", "", ""]


PRICE_CASES = [
    (None, None, "Free"), ("", None, "Free"), ("Free To Play", None, "Free"), (" free demo ", None, "Free"),
    ("$1,299.99", 1299.99, None), (" 4.99 ", 4.99, None), ("3.5e1", 35.0, None), ("12abc", 12.0, None),
    ("TBD", None, "tbd"), ("-2", -2.0, None), (".5", 0.5, None), ("Play for Free", None, "Free"),
]


def test_normalized_price(spark):
    amount, label = normalized_price("v")
    rows = one_column(spark, [c[0] for c in PRICE_CASES]).select(amount, label).collect()
    assert [(r[0], r[1]) for r in rows] == [(c[1], c[2]) for c in PRICE_CASES]


def test_price_display(spark):
    df = spark.createDataFrame([(1299.99, None), (0.125, None), (None, "tbd"), (None, "Free"), (None, "Freebie"),
                                (35.0, None)], "a double, l string")
    got = [r[0] for r in df.select(price_display("a", "l")).collect()]
    assert got == ["$1299.99", "$0.13", "tbd", "Free", "Free", "$35.00"]


def test_file_safe_name(spark):
    df = one_column(spark, ['A/B: C?', ' "Quoted" ', "100% <Fun> | 'x', y", None])
    assert [r[0] for r in df.select(file_safe_name("v")).collect()] == ["AB C", "Quoted", "100 Fun  x, y", None]


def test_name_key(spark):
    df = one_column(spark, ["  The Game\t", "THE GAME", ""])
    assert [r[0] for r in df.select(name_key("v")).collect()] == ["the game", "the game", ""]


# user ids, types, playtimes and metadata made up for the test
VALIDATION_CASES = [
    ("guest_1-a", "click", "", "", None, 0.0),
    ("u" * 128, "purchase", "45", "{}", None, 45.0),
    ("u" * 129, "purchase", "45", "{}", "user_id", 45.0),
    ("has space", "click", "0", "{}", "user_id", 0.0),
    ("", "click", "0", "{}", "user_id", 0.0),
    ("ok", "Click", "0", "{}", "event_type", 0.0),
    ("ok", "purchase ", "0", "{}", "event_type", 0.0),
    ("ok", "playtime", "nan", "{}", "playtime", None),
    ("ok", "playtime", "abc", "{}", "playtime", None),
    ("ok", "playtime", "1e999", "{}", "playtime", None),
    ("ok", "playtime", "-5.0", "{}", None, -5.0),
    ("ok", "playtime", "1e3", "{bad", "metadata", 1000.0),
    ("ok", "impression", "0.0", "[1]", "metadata", 0.0),
    ("ok", "add_to_cart", "0.0", '{"context": "cart"}', None, 0.0),
]


def test_event_validation(spark):
    df = spark.createDataFrame([(f"{i}-0",) + c[:4] for i, c in enumerate(VALIDATION_CASES)],
                               "msg_id string, user_id string, event_type string, playtime string, metadata string")
    rows = df.select("msg_id", ev.validation_reason().alias("r"), ev.playtime_value().alias("p")).collect()
    got = sorted((int(r["msg_id"].split("-")[0]), r["r"], r["p"]) for r in rows)
    assert [(g[1], g[2]) for g in got] == [(c[4], c[5]) for c in VALIDATION_CASES]


def test_metadata_decoding(spark):
    rows = [("1-0", "2026-03-01 00:00:10", '{"context": "cart", "client_ts": 5.5}'),
            ("2-0", "2026-03-01 00:00:10", ""),
            ("3-0", "2026-03-01 00:00:10", "{bad json"),
            ("4-0", "2026-03-01 00:00:10", '{"context": 3, "client_ts": "7"}')]
    df = (spark.createDataFrame(rows, "msg_id string, t string, metadata string")
          .withColumn("received_at", F.to_timestamp("t")))
    out = {r["msg_id"]: r for r in ev.decode_metadata(df).collect()}
    assert out["1-0"]["context"] == "cart" and out["1-0"]["client_ts"] == 5.5
    assert out["2-0"]["ok"] is True and out["2-0"]["context"] is None
    assert out["3-0"]["ok"] is False and out["3-0"]["lag_seconds"] is None
    assert out["4-0"]["context"] is None and out["4-0"]["client_ts"] is None


@pytest.mark.parametrize("text,expected", [("1772323310185-0", (1772323310185, 0)), ("5-12", (5, 12))])
def test_msg_order(spark, text, expected):
    ms, seq = ev.msg_order()
    row = spark.createDataFrame([(text,)], "msg_id string").select(ms, seq).first()
    assert tuple(row) == expected


def test_json_objects_are_whole_texts(spark):
    cases = [("{}", True), (' {"a": [1, {"b": 2}]} ', True), ('{"a": 1, "a": 2}', True), ('{"a": 1} tail', False), ("[1]", False),
             ("{},0", False), ("{}],[0", False), ("", False), ("{", False), (None, False), ("1", False)]
    got = [r[0] for r in one_column(spark, [c[0] for c in cases]).select(is_json_object("v")).collect()]
    assert got == [c[1] for c in cases]


def test_a_line_break_at_the_end_is_no_part_of_an_id_or_number(spark):
    rows = spark.createDataFrame([("ok\n", "click", "1", "{}"), ("ok", "click", "1\n", "{}"), ("ok", "click", "1", "{}")],
                                 "user_id string, event_type string, playtime string, metadata string")
    assert [r[0] for r in rows.select(ev.validation_reason()).collect()] == ["user_id", "playtime", None]
