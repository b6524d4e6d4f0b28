"""Incrementally update the trending chart from a stream of feedback events."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratingscope.functions.times import as_utc
from ratingscope.operators import trending
from ratingscope.operators.catalogue import with_metadata
from ratingscope.operators.trending import TrendSettings
from ratingscope.sources import filesystem
from ratingscope.sources.scratch import checkpoint as store
from ratingscope.sources.tables import is_table_complete, write_table
from ratingscope.streaming.control import start
from ratingscope.streaming.merged_table import MergedTable

_ACTIVITY_SCHEMA = (
    "log_date date, event_day date, movie_id string, action_name string, mass double"
)


class StreamingTrendingChart:
    """A trending chart stored in `<output_dir>/chart` and overwritten after each micro-batch.

    State consists of one sum per day, movie and action. Late events are added to their day's
    aggregate, so none is dropped, and the aggregates are valid for any as-of time, window, weights
    and blend. Only the half-life is fixed for a given output directory. If `as_of` is omitted,
    each chart is computed as of its batch's processing time.

    `popularity` is a static DataFrame, or a callable that returns the current one for each batch.
    """

    def __init__(
        self,
        output_dir: str,
        popularity: DataFrame | Callable[[], DataFrame],
        movies: DataFrame,
        as_of: datetime | None = None,
        settings: TrendSettings = TrendSettings(),
    ):
        self._spark = spark = movies.sparkSession
        table_name = f"activity_half_life_{float(settings.half_life_days)}"
        if any(
            not p.endswith(table_name)
            for p in filesystem.glob_paths(spark, output_dir, "activity_*")
        ):
            raise ValueError(f"{output_dir} holds sums for another half-life")
        self._activity = MergedTable(
            spark,
            f"{output_dir}/{table_name}",
            _ACTIVITY_SCHEMA,
            trending.merge_daily_activity,
        )
        if isinstance(popularity, DataFrame):
            popularity = store(popularity.select("movie_id", "pop_score"))
        self._popularity = popularity
        self._movies = movies
        self._as_of, self._settings = as_of, settings
        self.path = f"{output_dir}/chart"

    def follow(
        self, events: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates the chart from `events`."""
        return start(
            events.writeStream.foreachBatch(self._update), checkpoint, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the published chart, or a popularity-only chart before the first batch."""
        is_published = is_table_complete(self._spark, self.path)
        return self._spark.read.parquet(self.path) if is_published else self._draw_up()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._activity.add_batch(
            trending.aggregate_daily_activity(batch_df, self._settings), batch_id
        )
        write_table(self._draw_up(), self.path)

    def _draw_up(self) -> DataFrame:
        as_of = as_utc(self._as_of or datetime.now(UTC))
        settings = self._settings
        activity = self._activity.read()
        recent_activity = trending.filter_to_window(
            activity, trending.find_window(activity, as_of, settings.window_days)
        )
        trends = trending.compute_trends_from_activity(
            recent_activity, F.lit(int(as_of.timestamp())), settings
        )
        is_static = isinstance(self._popularity, DataFrame)
        popularity = self._popularity if is_static else self._popularity()
        chart = trending.build_chart(trends, popularity, settings)
        return with_metadata(chart, self._movies, ["title"])
