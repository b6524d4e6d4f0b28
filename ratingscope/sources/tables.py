"""Read and write Parquet tables, validating them against their declared schemas on read."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from ratingscope.schemas import TABLE_SCHEMAS
from ratingscope.sources import filesystem
from ratingscope.sources.scratch import staged

# Process a backlog in micro-batches of this size to limit reprocessing after a failure.
BATCH_BYTES = 64 << 30


class SchemaError(ValueError):
    """Raised when an input column is missing or incompatible with its declared type."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` in `data_dir`, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data, validate its columns and cast them to `schema`."""
    return conform_to_schema(spark.read.parquet(path), schema, path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read a declared table as a streaming file source."""
    path = get_table_path(data_dir, name)
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    if not filesystem.is_folder(spark, path):
        # The streaming file source rejects a single file's path but accepts a glob matching it.
        path = get_table_path(filesystem.escape_glob(data_dir), f"{{{name}}}")
    read_options = options or {"maxBytesPerTrigger": BATCH_BYTES}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**read_options)
        .parquet(path)
    )


def write_table(
    df: DataFrame,
    path: str,
    *,
    keep_existing: bool = False,
    single_file: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write `df` to a Parquet directory and return a DataFrame that reads from it.

    An existing table is overwritten unless `keep_existing` is set. It stays readable until all
    new rows have been computed and staged, so a failed computation causes no data loss.
    """
    spark = df.sparkSession
    if is_table_complete(spark, path):
        if keep_existing:
            return spark.read.parquet(path)
        with staged(df) as staged_df:
            return _overwrite_parquet(staged_df, path, single_file, compression)
    return _overwrite_parquet(df, path, single_file, compression)


def is_table_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` holds a complete table. Spark output requires a `_SUCCESS` marker."""
    if not filesystem.exists(spark, path):
        return False
    if not filesystem.is_folder(spark, path) or filesystem.exists(
        spark, f"{path}/_SUCCESS"
    ):
        return True
    is_spark_output = any(
        filesystem.glob_paths(spark, path, "{_temporary,part-*c[0-9][0-9][0-9]*}")
    )
    return not is_spark_output and any(filesystem.glob_paths(spark, path, "[!_.]*"))


def conform_to_schema(
    df: DataFrame, schema: StructType, source: str = "The input"
) -> DataFrame:
    """Select the columns of `schema`, casting compatible numeric types and rejecting mismatches."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"lacks column {field.name}")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            type_names = (
                actual_types[field.name].simpleString(),
                field.dataType.simpleString(),
            )
            errors.append(
                f"has {field.name} as {type_names[0]} instead of {type_names[1]}"
            )
    if errors:
        raise SchemaError(f"{source} {' and '.join(errors)}")
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _overwrite_parquet(
    df: DataFrame, path: str, single_file: bool, codec: str | None
) -> DataFrame:
    writer = (df.repartition(1) if single_file else df).write
    writer.parquet(path, mode="overwrite", compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(expected, FractionalType):
        return isinstance(actual, FractionalType | IntegralType)
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType)
    return actual == expected
