"""Read and write a dataset's four CSV files with headers, standalone or in numbered deliveries.

A deliveries folder contains `<id>/ratings.csv`, `<id>/tags.csv` and so on. Since multiple tasks
cannot write to one file, the partitioned layout `delivery_id=<id>/file_name=ratings.csv/...` is
also supported, with any number of part files that each have a header.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratingscope.functions.text import parse_decimal, parse_integer
from ratingscope.schemas import DOUBLE, LONG, TABLE_SCHEMAS, TEXT
from ratingscope.sources import filesystem
from ratingscope.sources.tables import SchemaError, empty_table

LINES_PER_PART = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "recursiveFileLookup": True,
}
_CONTROL_CHARS_ONLY_PATTERN = r"\A *+[\x00-\x20]++\z"
_DELIVERY_PATH_PATTERN = r"/(?:delivery_id=)?(-?[0-9]+)/(?:file_name=)?([a-z]+)\.csv"


@dataclass(frozen=True)
class CsvFileSpec:
    """Specification of a source CSV file. Its fields map to the columns of `table` by position."""

    name: str
    header: str
    table: str

    @property
    def schema(self) -> StructType:
        return TABLE_SCHEMAS[self.table]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"


RATINGS_CSV = CsvFileSpec("ratings", "userId,movieId,rating,timestamp", "ratings")
TAGS_CSV = CsvFileSpec("tags", "userId,movieId,tag,timestamp", "movie_tags")
MOVIES_CSV = CsvFileSpec("movies", "movieId,title,genres", "movies")
LINKS_CSV = CsvFileSpec("links", "movieId,imdbId,tmdbId", "movie_links")
CSV_FILES = (RATINGS_CSV, TAGS_CSV, MOVIES_CSV, LINKS_CSV)

Deliveries = dict[int, dict[str, str]]
"""File paths keyed by delivery id, then by `CsvFileSpec.name`."""


def read_csv(spark: SparkSession, path: str, spec: CsvFileSpec) -> DataFrame:
    """Read one row per line. Missing, empty and malformed fields are null; text is unchanged."""
    return _read_raw_fields(spark, [path], spec.schema.names).select(
        *_cast_fields(spec)
    )


def read_csv_by_header(spark: SparkSession, path: str, spec: CsvFileSpec) -> DataFrame:
    """Read the columns of `spec` by header name rather than position, keeping ids as strings.

    Every column is required, under either its standard CSV header name or its table column name.
    """
    header = spark.read.csv(path, **_CSV_OPTIONS).columns
    raw_df = _read_raw_fields(spark, [path], header, enforceSchema=False)
    columns = []
    for csv_name, field in zip(spec.header.split(","), spec.schema):
        name = next((name for name in (csv_name, field.name) if name in header), None)
        if name is None:
            raise SchemaError(f"{path} lacks column {csv_name}")
        target_type = TEXT if field.name.endswith("_id") else field.dataType
        columns.append(
            F.nullif(name, F.lit("")).try_cast(target_type).alias(field.name)
        )
    return raw_df.select(*columns)


def list_deliveries(spark: SparkSession, folder: str) -> Deliveries:
    """List the deliveries in `folder` and their file paths, without opening any files."""
    known_names = {spec.name for spec in CSV_FILES}
    deliveries = defaultdict(dict)
    for path in filesystem.glob_paths(spark, folder, "*/*.csv"):
        match = re.search(_DELIVERY_PATH_PATTERN + r"\Z", path)
        if match and match[2] in known_names:
            deliveries[int(match[1])][match[2]] = path
    return dict(deliveries)


def read_delivered(
    spark: SparkSession, deliveries: Deliveries, spec: CsvFileSpec
) -> DataFrame:
    """Read the files matching `spec` across all deliveries, adding a `delivery_id` column."""
    paths = [files[spec.name] for files in deliveries.values() if spec.name in files]
    if not paths:
        return empty_table(spark, get_delivery_schema(spec))
    delivery_id = F.regexp_extract("_file", r"\A.*" + _DELIVERY_PATH_PATTERN, 1)
    raw_df = _read_raw_fields(
        spark, list(map(filesystem.escape_glob, paths)), spec.schema.names
    )
    return raw_df.select(
        delivery_id.cast(LONG).alias("delivery_id"), *_cast_fields(spec)
    )


def get_delivery_schema(spec: CsvFileSpec) -> StructType:
    """Return the output schema of `read_delivered`."""
    return StructType([StructField("delivery_id", LONG), *spec.schema])


def unpack_deliveries(
    lines: DataFrame,
    folder: str,
    specs: Sequence[CsvFileSpec] = CSV_FILES,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write deliveries stored as a table of numbered lines to a new folder of CSV files.

    Large files are split into part files that are written in parallel. Each part starts with the
    standard header, which replaces line 1.
    """
    headers = F.create_map(
        *(F.lit(text) for s in specs for text in (s.file_name, s.header))
    )
    partition_cols = ["delivery_id", "file_name", "part"]
    csv_lines = lines.filter(
        F.col("file_name").isin([spec.file_name for spec in specs])
    )
    csv_lines = csv_lines.withColumn("part", F.floor(F.col("line_no") / lines_per_part))
    header_rows = (
        csv_lines.select(*partition_cols)
        .distinct()
        .withColumn("line_text", headers[F.col("file_name")])
    )
    (
        csv_lines.filter(F.col("line_no") != 1)
        .unionByName(header_rows, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.col("line_no").asc_nulls_first())
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .text(folder)
    )


def _read_raw_fields(
    spark: SparkSession, paths: list[str], columns: list[str], **options
) -> DataFrame:
    """Read the fields and source `_file` of each line, skipping headers and blank lines.

    Fields are read as strings because the CSV reader's number parsing is too lenient. The reader
    also skips lines of only tabs or control characters, so a separate text scan recovers them.
    """
    file_path = F.col("_metadata.file_path").alias("_file")
    string_schema = StructType([StructField(name, TEXT) for name in columns])
    parsed = spark.read.csv(paths, string_schema, **_CSV_OPTIONS, **options).select(
        "*", file_path
    )
    lines = spark.read.text(paths, recursiveFileLookup=True)
    line = F.col("value")
    skipped = lines.filter(line.rlike(_CONTROL_CHARS_ONLY_PATTERN)).select(
        line.alias(columns[0]), file_path
    )
    return parsed.unionByName(skipped, allowMissingColumns=True)


def _cast_fields(spec: CsvFileSpec) -> list[Column]:
    parsers = {
        LONG: parse_integer,
        DOUBLE: parse_decimal,
        TEXT: lambda text: F.when(text != "", text),
    }
    return [
        parsers[field.dataType](F.col(field.name)).alias(field.name)
        for field in spec.schema
    ]
