"""Records from raw text lines.  All lines are made up for the tests, broken ones on purpose."""

from __future__ import annotations

import json

from ludus.plans import records as jobs
from ludus.sources import records

GAME = "{'item_id': '7', 'item_name': 'Moss', 'playtime_forever': 3}"


def test_a_line_is_exactly_one_record():
    same = {"a": 1, "b": None}
    for line in ("{'a': 1, 'b': None}", '{"a": 1, "b": null}', "  {u'a': 0, u'a': 1, 'b': None}\t"):
        assert records.parse_record(line) == same
    for line in (None, "", "  ", "[1]", "7", "{'a': 1", "{'a': 1} {'b': 2}", "{'a': 1} # }", "{'a': f()}", "{'a', 'b'}",
                 '{"a": 1} tail', '{"a": NaN}'):
        assert records.parse_record(line) is None, line


def test_escaped_pairs_become_one_character():
    assert records.as_text(records.parse_record(r"{'a': u'🎮'}")["a"]) == "\U0001F3AE"
    assert records.as_text("\ud83c") == "�"


def test_cut_records_keep_their_first_items(spark):
    lines = spark.createDataFrame([
        (1, f"{{'user_id': 'u1', 'items': [{GAME}, {{'item_id': 620, 'item_name': None, 'playtime_forever': None}}]}}"),
        (2, f"{{'user_id': 'u2', 'items': [{GAME}, {{'item_id': '8'}}, {GAME}]}}"),
        (3, "{'user_id': 'u3', 'items': None}"), (4, "{'items': []}"), (5, "{'user_id': 'u5', 'items': []}"), (6, "")],
        "line_no long, text string")
    parsed = records.parse_user_lines(lines)
    rows = {tuple(r) for r in records.user_items(parsed).collect()}
    assert rows == {(1, 0, "u1", "7", "Moss", 3), (1, 1, "u1", "620", None, None), (2, 0, "u2", "7", "Moss", 3)}
    reasons = {(r.line_no, r.reason, r.at_position) for r in records.quarantined(parsed).collect()}
    assert reasons == {(2, "item lacks a key", 1), (3, "no item list", None), (4, "no user_id", None), (6, "unreadable line", None)}


def test_complete_merged_table_is_reused(spark, odd, tmp_path):
    out = str(tmp_path / "records")
    first = jobs.clean_raw_records(spark, odd, out)
    users = [records.user_record(r.text) for r in spark.read.parquet(f"{odd}/raw_user_lines.parquet").collect()]
    assert first.select("line_no", "position").distinct().count() <= sum(len(u[4] or []) for u in users) <= first.count()
    files = set(first.inputFiles())
    assert set(jobs.clean_raw_records(spark, odd, out).inputFiles()) == files
    next((tmp_path / "records").glob("*/merged/_SUCCESS")).unlink()
    assert set(jobs.clean_raw_records(spark, odd, out).inputFiles()) != files


def test_web_catalog_lines(spark):
    lines = spark.createDataFrame([
        (1, ' {"id": 620, "title": "Moss, the \'End\'", "genres": " A, ,B,", "tags": ["x, y", null], "price": 3.5} '),
        (2, '{"id": "0", "app_name": "Zero", "id": "1", "price": "Free"}'), (3, '{"id": 0, "title": "none"}'),
        (4, "  "), (5, "{'id': 5, 'title': 'quotes'}"), (6, '{"id": "6", "title": "t"} more')], "line_no long, text string")
    catalog, errors = records.web_catalog_lines(lines)
    from ludus.operators.catalog import build_web_catalog
    rows = {r.line_no: r for r in build_web_catalog(catalog).collect()}
    assert set(rows) == {1, 2} and {r.line_no for r in errors.collect()} == {5, 6}
    moss = rows[1]
    assert (moss.id, moss.genres, moss.tags, moss.specs, moss.price_amount) == ("620", ["A", "B"], ["x, y", None], [], 3.5)
    assert moss.image_filename == "Moss, the End" and rows[2].id == "1" and rows[2].price_label == "Free"


def test_web_catalog_equals_plain_json(spark, small):
    expected = {}
    for line in spark.read.parquet(f"{small}/raw_catalog_jsonl.parquet").collect():
        try:
            record = json.loads(line.text)
        except ValueError:
            continue
        name = isinstance(record, dict) and (record.get("app_name") or record.get("title"))
        if name and record.get("id"):
            listed = {k: record.get(k) or [] for k in ("genres", "tags", "specs")}
            texts = {k: [p.strip() for p in v.split(",") if p.strip()] if isinstance(v, str) else v for k, v in listed.items()}
            expected[line.line_no] = (str(record["id"]), name, texts["genres"], texts["tags"], texts["specs"])
    got = {r.line_no: (r.id, r.app_name, r.genres, r.tags, r.specs) for r in jobs.web_catalog_from_lines(spark, small).collect()}
    assert got == expected
