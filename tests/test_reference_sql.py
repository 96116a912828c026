"""Every report that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows, normalise, spark_rows
from flowforest.plans import catalog
from flowforest.plans.reference_sql import TABLES, available, reference_sql

SETS = ("sf0.001", "odd")


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, data_dir, table_set, name):
    tables = os.path.join(data_dir, table_set)
    df = getattr(catalog, name)(spark, tables)
    got = normalise(spark_rows(df))
    cols, rows = duckdb_rows(tables, reference_sql(name), TABLES)
    want = normalise(rows)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert got == want, diff(got, want)
