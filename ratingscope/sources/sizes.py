"""Estimate a DataFrame's size from its input files (without running a job) or by scanning rows."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.sources import filesystem

SMALL_INPUT_BYTES = 8 << 20
_MAX_FILES_TO_MEASURE = 256
_BYTES_PER_FIELD = 16


def is_small(df: DataFrame, fan_out: int = 1) -> bool:
    """Return whether `df` fits in one task even if the work per row is multiplied by `fan_out`."""
    return _is_input_size_within(df, SMALL_INPUT_BYTES // fan_out)


def is_large(df: DataFrame) -> bool:
    """Return whether `df` is known to be large. Without input files, it is not large or small."""
    return (
        filesystem.get_input_size(df, _MAX_FILES_TO_MEASURE) or 0
    ) > SMALL_INPUT_BYTES


def will_broadcast(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is within the session's broadcast join threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"(-?[0-9]+)([kmgtp]?)", threshold.strip().lower()).groups()
    return _is_input_size_within(df, int(number) * 1024 ** ["", *"kmgtp"].index(unit))


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a flat schema. Triggers a full scan."""
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    row_bytes = F.octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns)
    return df.select(F.sum(row_bytes)).first()[0] or 0


def repartition_for_write(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to write few files per output partition while splitting large ones across tasks.

    Rebalancing alone would coalesce a small table into one task that writes every file serially.
    """
    if is_small(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return df.hint("rebalance", *partition_cols)


def _is_input_size_within(df: DataFrame, size: int) -> bool:
    input_bytes = filesystem.get_input_size(df, _MAX_FILES_TO_MEASURE)
    return input_bytes is not None and input_bytes <= size
