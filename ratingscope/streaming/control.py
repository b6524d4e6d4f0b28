"""Start streaming queries with an available-now or processing-time trigger."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that resumes from `checkpoint`.

    With a `trigger_interval` such as `"1 minute"`, the query runs until stopped. Otherwise it
    processes all available input and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
