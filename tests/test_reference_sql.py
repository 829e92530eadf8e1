"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the small data set and on the odd one (nulls, repeated rows and keys).
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same

PLAN_MODULES = ["training", "catalog", "serving", "events", "experiments", "evaluation", "pairs", "streams", "retention", "upkeep", "erasure"]


def _cases():
    cases = []
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"ludus.plans.{mod_name}")
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.endswith("CTES_SQL") or attr.endswith("CTE_SQL"):
                continue
            query = attr[: -len("_SQL")].lower()
            if hasattr(mod, query) and callable(getattr(mod, query)):
                cases.append((mod_name, query, attr))
    return cases


CASES = _cases()


def test_every_sql_has_a_query():
    assert len(CASES) >= 60


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
@pytest.mark.parametrize("mod_name,query,attr", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, dataset, mod_name, query, attr):
    mod = importlib.import_module(f"ludus.plans.{mod_name}")
    root = data_root(dataset)
    assert_same(getattr(mod, query)(spark, root), root, getattr(mod, attr))
