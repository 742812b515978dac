"""Helpers for comparing job output with DuckDB results or expected rows computed in Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

import presslake
from presslake.sources.schemas import EXPORT_SCHEMAS

SQL_FILES = {
    file.stem: file for file in Path(presslake.__file__).parent.glob("*/sql/*.sql")
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each export in ``data_dir``."""
    connection = duckdb.connect()
    for name in EXPORT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, sql_file: Path, data_dir: str) -> None:
    """Assert that the result has the same schema and rows as the reference SQL query."""
    connection = connect(data_dir)
    sql = sql_file.read_text(encoding="utf-8")
    arrow_schema = connection.sql(sql).limit(0).to_arrow_table().schema
    expected_schema = from_arrow_schema(
        arrow_schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert result.schema.simpleString() == expected_schema, (
        result.schema,
        expected_schema,
    )
    assert_rows_equal(result, connection.execute(sql).fetchall())


def assert_rows_equal(
    result: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and allowing a small floating-point tolerance."""
    actual_rows = result.collect() if isinstance(result, DataFrame) else result
    actual_rows, expected_rows = (
        sorted(map(_to_nested_tuples, rows), key=_sort_key)
        for rows in (actual_rows, expected)
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; found and expected: {mismatches[:2]}"


def _to_nested_tuples(value: object) -> object:
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value: object) -> str:
    if isinstance(value, tuple):
        return f"({', '.join(map(_sort_key, value))})"
    return f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted
