"""Comparing a DataFrame with the result of SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingscope.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` with the tables of a data folder as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> int:
    """Compare names, types and rows in any order, floats up to rounding; returns the row count."""
    actual = frame.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert found == wanted or _is_close(
            found, wanted
        ), f"{found} instead of {wanted}"
    return len(actual)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def plain(kind: pa.DataType) -> str:
        if pa.types.is_list(kind):
            return f"list of {kind.value_type}"
        return "instant" if pa.types.is_timestamp(kind) and kind.tz else str(kind)

    return [(field.name, plain(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def values(column: pa.ChunkedArray) -> list:
        is_time = pa.types.is_timestamp(column.type)
        return (column.cast(pa.int64()) if is_time else column).to_pylist()

    def exact_values_first(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(zip(*map(values, table.columns)), key=exact_values_first)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
