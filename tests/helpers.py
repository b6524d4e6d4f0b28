"""Test helpers for building inputs and collecting results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ratingscope.operators import catalogue_search, skew
from ratingscope.schemas import TABLE_SCHEMAS
from ratingscope.session import session_settings
from ratingscope.sources import sizes


def append_parquet_file(data_dir: Path, name: str, rows: Sequence[tuple]) -> None:
    """Append `rows` to a declared table as a new Parquet file."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write each given table to `data_dir` as three files, and all other tables as empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        for start in range(3 if rows else 1):
            append_parquet_file(data_dir, name, rows[start::3])
    return str(data_dir)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by all selected columns."""
    selected_df = df.select(*columns or "*")
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including the final adaptive plan once `df` has run."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-scale code paths on small data: no broadcasts, salted joins, tiled search.

    Also set a session time zone far from UTC, since results must not depend on it.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.ratingscope.broadcast_numbers": "0",
        "spark.ratingscope.block_numbers": "400",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(spark, settings):
        patch.setattr(sizes, "SMALL_INPUT_BYTES", 0)
        patch.setattr(catalogue_search, "_PROBES_PER_COPY", 2)
        patch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        patch.setattr(skew, "MIN_SAMPLED_ROWS", 2)
        yield


def run_concurrently(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run `func` for each name in parallel. Small queries are latency-bound, so this saves minutes."""
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(func, name) for name in names}
