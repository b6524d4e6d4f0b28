"""Jobs that ingest CSV deliveries into typed Parquet tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratingscope.reporting import log
from ratingscope.session import run_concurrently
from ratingscope.sources import filesystem
from ratingscope.sources.csv_files import (
    CSV_FILES,
    CsvFileSpec,
    Deliveries,
    get_delivery_schema,
    list_deliveries,
    read_csv,
    read_delivered,
)
from ratingscope.sources.tables import (
    empty_table,
    create_local_dataframe,
    get_table_path,
    write_table,
)


def convert_dataset(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Convert the four CSV files in `source` to Parquet in `target` and return the row counts."""
    paths = {spec: f"{source}/{spec.file_name}" for spec in CSV_FILES}
    missing = [
        spec.file_name
        for spec, path in paths.items()
        if not filesystem.exists(spark, path)
    ]
    if missing:
        raise FileNotFoundError(f"{source} lacks {', '.join(missing)}")

    def convert(kind: CsvFileSpec) -> DataFrame:
        stored = write_table(
            read_csv(spark, paths[kind], kind), get_table_path(target, kind.table)
        )
        return stored.agg(
            F.lit(kind.table).alias("table_name"), F.count("*").alias("row_count")
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(convert, spec) for spec in CSV_FILES)),
    )


def ingest_deliveries(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Ingest each complete delivery in `source` as partitions of the four tables in `target`.

    A delivery with a missing file is rejected entirely. Reingesting a delivery overwrites only its
    own partitions, so the job is idempotent and safe to rerun after an interruption. Returns the
    stored `row_count`, `incomplete_rows` and `movie_count` per ingested delivery and table.
    """
    accepted = {}
    for delivery_id, files in list_deliveries(spark, source).items():
        missing = [spec.file_name for spec in CSV_FILES if spec.name not in files]
        if missing:
            log.warning(
                "Delivery %d is refused: it lacks %s", delivery_id, ", ".join(missing)
            )
        else:
            accepted[delivery_id] = files

    tasks = (
        partial(_ingest_table, spark, accepted, spec, f"{target}/{spec.name}")
        for spec in CSV_FILES
    )
    counts = map(_count_rows, run_concurrently(spark, *tasks), CSV_FILES)
    files = [(delivery_id, spec.name) for delivery_id in accepted for spec in CSV_FILES]
    partitions = create_local_dataframe(
        spark, files, "delivery_id bigint, table_name string"
    )
    return partitions.join(
        reduce(DataFrame.union, counts), partitions.columns, "left"
    ).fillna(0)


def _ingest_table(
    spark: SparkSession, deliveries: Deliveries, kind: CsvFileSpec, table: str
) -> DataFrame:
    if not deliveries:
        return empty_table(spark, get_delivery_schema(kind))
    observation = Observation()
    df = read_delivered(spark, deliveries, kind)
    writer = df.observe(observation, F.collect_set("delivery_id").alias("ids")).write
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        table, "overwrite", "delivery_id"
    )
    # Dynamic overwrite skips partitions with no rows, so clear those explicitly to avoid stale data.
    for delivery_id in deliveries.keys() - observation.get["ids"]:
        write_table(
            empty_table(spark, kind.schema), f"{table}/delivery_id={delivery_id}"
        )
    stored = spark.read.schema(get_delivery_schema(kind)).parquet(table)
    return stored.filter(f"delivery_id IN ({', '.join(map(str, deliveries))})")


def _count_rows(stored: DataFrame, kind: CsvFileSpec) -> DataFrame:
    has_nulls = F.expr(" OR ".join(f"{column} IS NULL" for column in kind.schema.names))
    return stored.groupBy("delivery_id").agg(
        F.lit(kind.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_if(has_nulls).alias("incomplete_rows"),
        F.count_distinct("movie_id").alias("movie_count"),
    )
