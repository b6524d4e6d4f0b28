"""Logging helpers for jobs. All output goes to the `ratingscope` logger."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("ratingscope")


def report(title: str, /, **metrics: object) -> None:
    """Log metrics as `name=value` pairs on a single line."""
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


def log_table(title: str, df: DataFrame) -> None:
    """Log a small DataFrame, one line per row."""
    for row in df.toLocalIterator():
        report(title, **row.asDict())
