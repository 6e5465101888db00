"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tieout.schemas import TABLE_SCHEMAS
from tieout.sql_definitions import build_query


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_reference_query(name: str, data_dir: Path | str) -> duckdb.DuckDBPyRelation:
    """Run the named reference SQL query against the tables in `data_dir`."""
    connection = connect_duckdb(data_dir)
    return connection.from_arrow(connection.sql(build_query(name)).to_arrow_table())


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Count row occurrences, with decimals as strings and floats at nine significant digits."""
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of rows."""
    table = df.select(*columns or "*").toArrow()
    return to_multiset(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    assert sorted(actual.columns) == sorted(expected.columns)
    actual_rows = collect_rows(actual, *expected.columns)
    expected_rows = to_multiset(expected.fetchall())
    assert expected_rows, "The input must give some rows"
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"Extra: {extra[:3]}\nMissing: {missing[:3]}"


def _normalize_value(value):
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value
