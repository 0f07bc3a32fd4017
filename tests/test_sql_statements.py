"""Each query with a SQL statement of its result beside its code equals that statement run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from quotelens.plans import runs
from tests.frames import assert_same_rows

LIB = Path(__file__).resolve().parents[1] / "quotelens"
SQL_FILES = sorted(LIB.rglob("*.sql"))
TABLES = ("trade_reports", "rfq_messages", "counterparties", "instruments")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_its_sql_statement(spark, data_root, tables, sql_file):
    folder = f"{data_root}/{tables}"
    if not Path(folder).is_dir():
        pytest.skip(f"no {tables} tables")
    expected = duck(folder).execute(sql_file.read_text()).df()
    run = getattr(runs, "run_" + sql_file.stem)
    actual = run(spark, folder).toPandas()
    assert_same_rows(actual[list(expected.columns)] if set(expected.columns) <= set(actual.columns) else actual, expected)
    assert list(actual.columns) == list(expected.columns)
