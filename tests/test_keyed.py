"""Keyed tables, and the erasure of users from all stores."""

from __future__ import annotations

from ludus.plans import erasure
from ludus.session import list_files, new_run_dir
from ludus.sources.keyed import KeyedTable


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_changes_rewrite_only_the_buckets_they_touch(spark):
    rows = [(f"u{i % 40}", i) for i in range(200)] + [(None, -1), ("", -2)]
    frame = lambda data: spark.createDataFrame(data, "user_id string, n int")
    folder = new_run_dir(spark, "keyed-test")
    table = KeyedTable(spark, folder, frame(rows).schema, "user_id", buckets=16)
    table.write(frame(rows))
    assert rows_of(table.read()) == sorted(rows, key=str)
    places, files = table._places(), {f for f in list_files(spark, folder) if "/rows-" in f[0]}

    table.merge(frame([("u3", 1000), ("new", 1)]))
    rows = [r for r in rows if r[0] != "u3"] + [("u3", 1000), ("new", 1)]
    assert rows_of(table.read()) == sorted(rows, key=str)
    moved = {b for b, path in table._places().items() if places.get(b) != path}
    assert 1 <= len(moved) <= 2 and files <= set(list_files(spark, folder))      # the others stay where they were

    places = table._places()
    table.erase(frame([("unknown", 0), ("u5", 0)]))
    rows = [r for r in rows if r[0] != "u5"]
    assert rows_of(table.read()) == sorted(rows, key=str)
    assert sum(places[b] != path for b, path in table._places().items()) <= 1
    table.erase(frame(rows))
    assert rows_of(table.read()) == [(None, -1)]        # a null is no key


def test_an_erasure_leaves_other_rows_in_their_tasks(spark, capsys, monkeypatch):
    frame = spark.createDataFrame([(f"u{i % 40}", i) for i in range(200)], "user_id string, n int")
    table = KeyedTable(spark, new_run_dir(spark, "keyed-test"), frame.schema, "user_id", buckets=4)
    table.write(frame)
    monkeypatch.setattr(KeyedTable, "_store", lambda self, rows, buckets: rows.explain())
    table.erase(frame.limit(1))
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning(bucket_no" not in plan


def test_a_second_erasure_finds_nothing(spark, small):
    stores = erasure.copy_stores(spark, small, new_run_dir(spark, "erasure-test"))
    users = spark.read.parquet(f"{small}/erasure_requests.parquet").select("user_id").distinct()
    first, second = ({r.store: r for r in erasure.erase_users(stores, users).collect()} for _ in range(2))
    assert sum(r.n_erased for r in first.values()) > 0
    for name in erasure.STORES:
        assert first[name].n_before == first[name].n_erased + first[name].n_left
        assert (second[name].n_users, second[name].n_erased, second[name].n_before, second[name].n_left) == (0, 0, first[name].n_left, first[name].n_left)
        gone = stores[name].read().join(users, "user_id", "left_semi")
        assert gone.count() == 0
