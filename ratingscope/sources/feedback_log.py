"""The feedback log: JSON lines of `ts`, `userId`, `movieId` and `action`, partitioned by UTC date.

Each day is either a plain file `2024-02-05.jsonl`, written by a single server, or a partition
folder `file_name=2024-02-05.jsonl`, written by Spark. A log may mix both layouts.
"""

import re
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.json_objects import extract_string_fields
from ratingscope.functions.times import parse_iso_time, utc_date
from ratingscope.schemas import TABLE_SCHEMAS
from ratingscope.sources import filesystem
from ratingscope.sources.sizes import repartition_for_write
from ratingscope.sources.tables import empty_table

# Maps each client-supplied column to its JSON key.
EVENT_KEYS = {"user_id": "userId", "movie_id": "movieId", "action_name": "action"}

_DAILY_FILE_PATTERN = r"/(?:file_name=)?((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\.jsonl"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def parse_posts(posts: DataFrame) -> DataFrame:
    """Parse batch or streaming posts into events, timestamped with the server's receive time.

    A post is dropped unless its body is a single JSON object whose three fields are all strings.
    """
    valid_posts = _extract_string_fields(posts, "body_text", EVENT_KEYS).dropna(
        subset=list(EVENT_KEYS)
    )
    return valid_posts.select(
        utc_date("received_at").alias("log_date"),
        F.col("received_at").alias("ts"),
        *EVENT_KEYS,
    )


def log_lines(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON `line_text` with the `file_name` of its daily log."""
    record = F.struct(
        "ts", *(F.col(column).alias(key) for column, key in EVENT_KEYS.items())
    )
    return events.select(
        F.concat(F.col("log_date").cast("string"), F.lit(".jsonl")).alias("file_name"),
        F.to_json(record, _TIMESTAMP_OPTIONS).alias("line_text"),
    )


def append_lines(lines: DataFrame, log_dir: str) -> int:
    """Append each `line_text` to its `file_name` partition and return the number of lines written.

    Existing lines are kept. Small partitions get one new file; large ones are written in parallel.
    """
    if _is_stream_output(lines.sparkSession, log_dir):
        raise ValueError(
            f"{log_dir} is written by a stream; readers would miss a batch added to it"
        )
    observation = Observation()
    repartitioned = repartition_for_write(
        lines.select("file_name", "line_text"), "file_name"
    )
    observed = repartitioned.observe(observation, F.count("*").alias("lines"))
    observed.write.mode("append").partitionBy("file_name").text(log_dir)
    return observation.get["lines"]


def list_log_files(spark: SparkSession, log_dir: str) -> dict[str, date | None]:
    """Map each `.jsonl` path in the log to its date, or None if its name is not a valid date."""
    return {
        path: _parse_log_date(path)
        for path in filesystem.glob_paths(spark, log_dir, "*.jsonl")
    }


def read_log(spark: SparkSession, log_dir: str, since: date | None = None) -> DataFrame:
    """Read the log as typed events, skipping lines that are not a single JSON object.

    If `since` is given, only files dated on or after it are opened. Missing and non-string
    fields become null, and a missing folder is treated as an empty log.
    """
    file_dates = list_log_files(spark, log_dir)
    paths = [
        path
        for path, day in file_dates.items()
        if since is None or (day and day >= since)
    ]
    if not paths:
        return empty_table(spark, TABLE_SCHEMAS["feedback"])

    if _is_stream_output(spark, log_dir):
        # The stream's commit log only applies when reading the root; use partition pruning on days.
        partition_filter = F.col("file_name").isin(
            [path.rpartition("=")[2] for path in paths]
        )
        reader = spark.read.schema("value string, file_name string")
        lines = reader.text(filesystem.escape_glob(log_dir)).filter(partition_filter)
    else:
        patterns = [filesystem.escape_glob(path) for path in paths]
        lines = spark.read.schema("value string").text(
            patterns, recursiveFileLookup=True
        )

    day = F.regexp_extract(
        "_metadata.file_path", _DAILY_FILE_PATTERN + r"(?:/[^/]*)?\z", 1
    )
    dated_lines = lines.select(day.try_cast("date").alias("log_date"), "value")
    events = _extract_string_fields(dated_lines, "value", {"ts": "ts", **EVENT_KEYS})
    return events.withColumn("ts", parse_iso_time(F.col("ts")))


def _extract_string_fields(
    df: DataFrame, json_col: str, keys: dict[str, str]
) -> DataFrame:
    """Replace `json_col` with its string fields, dropping rows where it is not a JSON object."""
    other_cols = [column for column in df.columns if column != json_col]
    # Explode to block predicate pushdown on the fields, which would parse the JSON again.
    values = F.explode(
        F.array(extract_string_fields(F.col(json_col), list(keys.values())))
    ).alias("strings")
    parsed = df.select(*other_cols, values).filter("strings IS NOT NULL")
    return parsed.selectExpr(
        *other_cols, *(f"strings[{i}] AS {name}" for i, name in enumerate(keys))
    )


def _parse_log_date(path: str) -> date | None:
    match = re.search(_DAILY_FILE_PATTERN + r"\Z", path)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def _is_stream_output(spark: SparkSession, log_dir: str) -> bool:
    return filesystem.exists(spark, f"{log_dir}/_spark_metadata")
