"""Read and write the poster cache file, a single UTF-8 JSON object mapping movie id to poster.

This is an interchange format with at most one entry per movie. As a single JSON value, it is
written and parsed by one task; the operators accept posters as a table from any source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.schemas import TABLE_SCHEMAS
from ratingscope.sources import filesystem
from ratingscope.sources.scratch import create_scratch_folder
from ratingscope.sources.tables import empty_table, create_local_dataframe

POSTER_CACHE = "poster_cache.json"


def save_poster_cache(posters: DataFrame, path: str) -> None:
    """Write the cache file one entry per line to avoid holding the whole object in memory."""
    spark = posters.sparkSession
    first_id = posters.agg(F.min("movie_id")).scalar()
    separator = F.when(F.col("movie_id") == first_id, " ").otherwise(",")
    entry = F.to_json(F.create_map("movie_id", "poster"))
    line = F.concat(separator, F.substring(entry, 2, F.length(entry) - 2))
    entries = posters.select(F.lit(1).alias("section"), "movie_id", line.alias("line"))
    braces = create_local_dataframe(
        spark, [(0, "{"), (2, "}")], "section int, line string"
    )

    staging_dir = f"{create_scratch_folder(spark)}/poster_cache"
    lines = entries.unionByName(braces, allowMissingColumns=True).repartition(1)
    lines.sortWithinPartitions("section", "movie_id").select("line").write.text(
        staging_dir
    )
    (part_file,) = filesystem.glob_paths(spark, staging_dir, "part-*")
    filesystem.copy_file(spark, part_file, path)


def load_poster_cache(spark: SparkSession, path: str) -> DataFrame:
    """Read the cache as `movie_id` and `poster` columns, treating a missing file as empty."""
    if not filesystem.exists(spark, path):
        return empty_table(spark, TABLE_SCHEMAS["posters"])
    poster_map = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    raw_df = spark.read.text(filesystem.escape_glob(path), wholetext=True)
    return raw_df.select(F.explode(poster_map).alias("movie_id", "poster"))
