"""Compare a DataFrame with the result of a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from metricboard.sources import schemas


def run_sql(data_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Register each table in ``data_dir`` as a view, run the query, and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in schemas.SCHEMAS_BY_TABLE:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> int:
    """Assert that ``result`` matches the query's rows and ordered column names, and return the row count."""
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
    return len(expected)


def _row_sort_key(row: tuple) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
