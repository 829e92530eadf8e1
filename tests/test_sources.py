"""Raw text readers and CSV exchange, on small files written by the test (all made up)."""

from __future__ import annotations

from pyspark.sql import types as T

from ludus.operators.cleaning import flatten_libraries
from ludus.sources import raw

# user record lines made up for the test: JSON, Python literal with u'' keys,
# a malformed line, a record without items, an empty list and a bad item after good ones
USER_LINES = [
    '{"user_id": "a", "items": [{"item_id": "1", "item_name": "One", "playtime_forever": 5}]}',
    "{u'user_id': u'b', u'items': [{u'item_id': u'2', u'item_name': u\"Bob's\", u'playtime_forever': 0}]}",
    "{'user_id': 'c', 'items': [ broken",
    "",
    "{'user_id': 'd'}",
    "{'user_id': 'e', 'items': []}",
    "{'user_id': 'f', 'items': [{'item_id': '3', 'item_name': 'Ok', 'playtime_forever': 1},"
    " {'item_name': 'no id', 'playtime_forever': 2}, {'item_id': '4', 'item_name': 'after'}]}",
]


def test_read_user_records(spark, tmp_path):
    path = tmp_path / "users.txt"
    path.write_text("\n".join(USER_LINES) + "\n")
    records, quarantine = raw.read_user_records(spark, str(path))
    recs = {r["user_id"]: r for r in records.collect()}
    assert set(recs) == {"a", "b", "d", "e", "f"}
    assert recs["b"]["items"][0]["item_name"] == "Bob's" and recs["b"]["line_no"] == 2
    assert recs["d"]["items"] is None
    assert [r["line_no"] for r in quarantine.collect()] == [3]
    rows, q2 = flatten_libraries(records)
    flat = sorted((r["user_id"], r["position"], r["item_id"]) for r in rows.collect())
    assert flat == [("a", 0, "1"), ("b", 0, "2"), ("f", 0, "3")]
    assert sorted(r["user_id"] for r in q2.collect()) == ["d", "f"]


def test_catalog_jsonl(spark, tmp_path):
    path = tmp_path / "catalog.jsonl"
    # catalog lines made up for the test, with a numeric price, a blank and a corrupt line
    path.write_text('{"id": "10", "app_name": "A", "price": 4.99, "genres": ["Action"]}\n\n'
                    '{"id": "11", "title": "B", "price": "Free"}\nnot json\n')
    records, corrupt = raw.read_catalog_jsonl(spark, str(path))
    recs = {r["id"]: r for r in records.collect()}
    assert recs["10"]["price"] == "4.99" and recs["10"]["genres"] == ["Action"] and recs["10"]["line_no"] == 1
    assert recs["11"]["title"] == "B" and recs["11"]["line_no"] == 3
    assert [r["line_no"] for r in corrupt.collect()] == [4]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "x", ["A &amp; B", "C"]), (2, None, None)], "k int, s string, l array<string>")
    raw.write_csv(df, str(tmp_path / "t"))
    back = raw.read_csv(spark, str(tmp_path / "t"), T.StructType([
        T.StructField("k", T.IntegerType()), T.StructField("s", T.StringType()), T.StructField("l", T.StringType())]))
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "x", "A & B, C"), (2, None, None)]


def test_line_numbers_follow_file_order(spark, tmp_path):
    path = tmp_path / "many.txt"
    path.write_text("\n".join(f"line {i}" for i in range(1, 2001)) + "\n")
    lines = raw.numbered_lines(spark, str(path)).orderBy("line_no").collect()
    assert [r["text"] for r in lines] == [f"line {i}" for i in range(1, 2001)]
    assert [r["line_no"] for r in lines] == list(range(1, 2001))


def test_line_numbers_across_files_and_splits(spark, tmp_path):
    folder = tmp_path / "parts"
    folder.mkdir()
    sizes = [5, 3000, 40]  # file sizes differ, so split packing order differs from name order
    k = 0
    for i, n in enumerate(sizes):
        (folder / f"part-{i:05d}.txt").write_text("\n".join(f"row {k + j}" for j in range(n)) + "\n")
        k += n
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = raw.numbered_lines(spark, str(folder)).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r["text"] for r in lines] == [f"row {i}" for i in range(sum(sizes))]
    assert [r["line_no"] for r in lines] == list(range(1, sum(sizes) + 1))
