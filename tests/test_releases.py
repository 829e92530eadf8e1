"""Catalog deliveries and neighbor lists of two model versions."""

from __future__ import annotations

import numpy as np

from ludus.plans import catalog, records, releases
from ludus.session import new_run_dir
from ludus.sources.keyed import KeyedTable


def test_changes_equal_a_comparison_by_hand_and_a_second_delivery_changes_nothing(spark, small):
    def last(df):
        return {r.id: r for r in df.orderBy("line_no").collect()}

    old, new = last(catalog.web_catalog(spark, small)), last(records.web_catalog_from_lines(spark, small))
    want = {}
    for i in old.keys() | new.keys():
        fields = [c for c in releases.COMPARED if i in old and i in new and old[i][c] != new[i][c]]
        want[i] = ("added" if i not in old else "removed" if i not in new else "changed" if fields else "unchanged", fields)
    got = releases.catalog_update(spark, small)
    assert {r.id: (r.change, r.changed_fields) for r in got.collect()} == want

    stored = releases.last_records(catalog.web_catalog(spark, small))
    delivered = releases.last_records(records.web_catalog_from_lines(spark, small))
    folder = new_run_dir(spark, "catalog-test")
    table = KeyedTable(spark, f"{folder}/catalog", stored.schema, "id")
    table.write(stored)
    releases.apply_delivery(table, delivered, f"{folder}/first")
    assert sorted(map(str, table.read().collect())) == sorted(map(str, delivered.collect()))
    again = releases.apply_delivery(table, delivered, f"{folder}/second").collect()
    assert {r.change for r in again} == {"unchanged"} and len(again) == len(new)


def test_neighbor_changes_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = [(i, v, None if i == 7 else draw.integers(-3, 4, 5).astype(float).tolist()) for i in range(60) for v in ("v1", "v2") if (i, v) != (9, "v2")]
    root = new_run_dir(spark, "neighbors-test")
    spark.createDataFrame(rows, "item_id long, model_version string, embedding array<float>").write.parquet(f"{root}/store_vectors.parquet")
    known = {v: {i: np.array(e) for i, w, e in rows if w == v and i not in (7, 9)} for v in ("v1", "v2")}
    near = {v: {i: set(sorted(set(e) - {i}, key=lambda j: (-float(e[i] @ e[j]), j))[:10]) for i in e} for v, e in known.items()}
    got = {r.item_id: (r.n, r.kept) for r in releases.neighbor_changes(spark, root).collect()}
    assert got == {i: (10, len(near["v1"][i] & near["v2"][i])) for i in known["v1"]}
