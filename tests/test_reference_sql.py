"""Each query with a reference SQL statement gives the statement's rows.

The statements run in DuckDB over the same Parquet tables, so they check the
Spark plans independently, on a regular scale factor and on the copy with
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from profilesync.plans import reference_sql, reference_sql_names
from tests.conftest import assert_same_rows, data_dir, duck_for, rows_of_duck, rows_of_spark

MODULES = [
    importlib.import_module(f"profilesync.plans.{m}")
    for m in ("attribution", "courses", "profiles", "extract", "handoff", "delivery", "people", "sendlog", "quality")
    if importlib.util.find_spec(f"profilesync.plans.{m}") is not None
]


def query_function(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(data_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, folder, name):
    root = data_dir(folder)
    con = duck_for(root)
    cols, expected = rows_of_duck(con, reference_sql(name))
    df = query_function(name)(spark, root)
    assert df.columns == cols, f"{name}: columns {df.columns} vs {cols}"
    assert_same_rows(rows_of_spark(df), expected, f"{name} on {folder}")
