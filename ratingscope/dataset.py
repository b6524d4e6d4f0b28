"""Access to the tables in a data folder and the derived views shared across jobs."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratingscope.operators import catalogue, cleaning, facts
from ratingscope.operators.factor_model import FactorModel
from ratingscope.operators.popularity import compute_pop_scores
from ratingscope.reporting import log
from ratingscope.schemas import LONG, TABLE_SCHEMAS, TEXT
from ratingscope.sources import filesystem
from ratingscope.sources.csv_files import (
    CSV_FILES,
    CsvFileSpec,
    read_csv,
    read_csv_by_header,
)
from ratingscope.sources.feedback_log import read_log
from ratingscope.sources.poster_cache import POSTER_CACHE, load_poster_cache
from ratingscope.sources.tables import (
    conform_to_schema,
    empty_table,
    read_parquet,
    get_table_path,
)


@dataclass
class Dataset:
    """Lazily loads the tables in `folder` and validates their schemas.

    Tables are read from `<name>.parquet`. If that is missing, ratings, tags, movies and links fall
    back to their source CSV files (with headers), feedback to the daily log files in the
    `feedback` folder, and posters to the cache file.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Resolve the table's path, defaulting to the Parquet path if the table does not exist."""
        parquet_path = get_table_path(self.folder, name)
        csv_paths = (
            f"{self.folder}/{spec.file_name}"
            for spec in CSV_FILES
            if spec.table == name
        )
        return next(
            (p for p in (parquet_path, *csv_paths) if filesystem.exists(self.spark, p)),
            parquet_path,
        )

    def table(self, name: str) -> DataFrame:
        """Load a table with its declared schema; raise if the table or a column is missing."""
        path = self.path(name)
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return load_table(self.spark, path, name)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def tags(self) -> DataFrame:
        return self.table("movie_tags")

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def feedback(self) -> DataFrame:
        if raw_path := self._instead_of("feedback", "feedback"):
            return read_log(self.spark, raw_path, since=date.min)
        return self.table("feedback")

    @cached_property
    def posters(self) -> DataFrame:
        if raw_path := self._instead_of("posters", POSTER_CACHE):
            return load_poster_cache(self.spark, raw_path)
        return self.table("posters")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("api_requests")

    @cached_property
    def movie_vectors(self) -> DataFrame:
        return self.table("movie_vectors")

    @cached_property
    def model(self) -> FactorModel:
        """The factor model currently used for serving."""
        return FactorModel(self.table("user_vectors"), self.movie_vectors)

    @cached_property
    def valid_ratings(self) -> DataFrame:
        return cleaning.valid_ratings(self.ratings)

    @cached_property
    def dense_ratings(self) -> DataFrame:
        """Complete ratings, filtered to active users and frequently rated movies."""
        return cleaning.filter_sparse(cleaning.complete_ratings(self.ratings))

    @cached_property
    def popularity(self) -> DataFrame:
        return compute_pop_scores(self.valid_ratings)

    @cached_property
    def meta(self) -> DataFrame:
        return catalogue.movies_meta(self.movies)

    @cached_property
    def parsed_movies(self) -> DataFrame:
        return catalogue.parse_movies(self.movies)

    @cached_property
    def tagged_pairs(self) -> DataFrame:
        return facts.tagged_pairs(self.ratings, self.tags)

    @cached_property
    def facts(self) -> DataFrame:
        """One row per rated and tagged user-movie pair, for movies with a parseable title."""
        return facts.build_facts_with_year(self.tagged_pairs, self.parsed_movies)

    @cached_property
    def movie_stats(self) -> DataFrame:
        """The fact table aggregated by movie."""
        return facts.movie_stats(self.tagged_pairs, self.parsed_movies)

    def _instead_of(self, table: str, raw_name: str) -> str | None:
        raw_path = f"{self.folder}/{raw_name}"
        has_table = filesystem.exists(self.spark, get_table_path(self.folder, table))
        return (
            raw_path
            if not has_table and filesystem.exists(self.spark, raw_path)
            else None
        )


def load_catalogue(spark: SparkSession, path: str | None) -> DataFrame:
    """Load the optional movie catalogue, returning an empty DataFrame if it is missing."""
    if path and filesystem.exists(spark, path):
        return load_table_with_flexible_ids(spark, path, "movies")
    if path:
        log.warning(
            "There is no catalogue at %s; titles, genres and years will be null", path
        )
    return empty_table(spark, TABLE_SCHEMAS["movies"])


def load_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table `name` with its declared schema, as CSV or Parquet based on the file extension."""
    if spec := _find_csv_spec(path, name):
        return read_csv(spark, path, spec)
    return read_parquet(spark, path, TABLE_SCHEMAS[name])


def load_table_with_flexible_ids(
    spark: SparkSession, path: str, name: str
) -> DataFrame:
    """Like `load_table`, but allow string IDs and resolve CSV columns by header name.

    A CSV ID column is cast to long only if every value round-trips to the same string.
    """
    id_columns = [
        column for column in TABLE_SCHEMAS[name].names if column.endswith("_id")
    ]
    if spec := _find_csv_spec(path, name):
        df = read_csv_by_header(spark, path, spec)
        for column in id_columns:
            numeric_id = F.col(column).try_cast(LONG)
            if df.filter(~numeric_id.cast(TEXT).eqNullSafe(F.col(column))).isEmpty():
                df = df.withColumn(column, numeric_id)
    else:
        df = spark.read.parquet(path)
    string_fields = {
        key: StructField(key, TEXT)
        for key in id_columns
        if (key, "string") in df.dtypes
    }
    return conform_to_schema(
        df,
        StructType([string_fields.get(f.name, f) for f in TABLE_SCHEMAS[name]]),
        path,
    )


def _find_csv_spec(path: str, table: str) -> CsvFileSpec | None:
    is_csv = path.rstrip("/").endswith((".csv", ".csv.gz", ".csv.bz2"))
    return next((spec for spec in CSV_FILES if is_csv and spec.table == table), None)
