"""Each query with a SQL statement of its result matches DuckDB on the same raw tables."""

import pytest

from marketlens.plans import duckdb_sql, queries
from tests.compare import differences, duckdb_rows

PAIRS = sorted(
    (name.lower(), getattr(duckdb_sql, name))
    for name in dir(duckdb_sql)
    if name.isupper() and not name.startswith("_") and hasattr(queries, name.lower())
)


def test_every_statement_names_a_query():
    statements = {n for n in dir(duckdb_sql) if n.isupper() and not n.startswith("_") and n != "WAREHOUSE_CTES"}
    assert {n.lower() for n in statements} == {name for name, _ in PAIRS}
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_matches_sql(spark, data_dir, folder_name, name, sql):
    folder = f"{data_dir}/{folder_name}"
    df = getattr(queries, name)(spark, folder)
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns
    assert differences([tuple(r) for r in df.collect()], expected) == []
