"""Trending charts: time-decayed feedback blended with all-time popularity.

`popularity` has one `pop_score` per movie. Charts store `movie_id` as a string to match the
feedback events. Ranking uses scores rounded to nine decimals, so that floating-point summation
order cannot break ties.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions import times
from ratingscope.functions.times import (
    SECONDS_PER_DAY,
    as_utc,
    date_to_epoch_seconds,
    utc_date,
)
from ratingscope.operators.feedback import SAVE, filter_events_with_user
from ratingscope.operators.ranking import (
    Order,
    explode_ranked,
    collect_ranked_list,
    top_n_per_group,
    top_n_rows,
)
from ratingscope.operators.skew import lookup_join, repartition_for_fan_out
from ratingscope.session import run_concurrently
from ratingscope.sources.scratch import checkpoint, materialize

CLICK = "click"
FALLBACK_DAYS = 5
SCORE_DECIMALS = 9

# Relative tolerance below which sums are treated as equal, to absorb summation order effects.
_SUM_TOLERANCE = 1e-13
# Sum weights in units of 2 ** (_HALF_LIVES_PER_ERA * n) to avoid overflow on far-future timestamps.
_HALF_LIVES_PER_ERA = 512


@dataclass(frozen=True)
class TrendSettings:
    """Scoring settings. `blend` weights popularity, clamped to 0..1; half-life is at least a day."""

    window_days: int = 30
    half_life_days: float = 14.0
    click_weight: float = 0.0
    list_weight: float = 1.0
    blend: float = 0.2
    length: int = 20

    def weight(self) -> Column:
        """Return the weight for a scoring event's `action_name`."""
        is_save = F.col("action_name") == SAVE
        return F.when(is_save, float(self.list_weight)).otherwise(
            float(self.click_weight)
        )

    def decay(self, age_seconds: Column) -> Column:
        """Return the exponential decay factor for an event of the given age."""
        return times.decay(age_seconds, max(1.0, self.half_life_days))

    def doublings(self, age_seconds: Column) -> Column:
        """Return the base-2 logarithm of the decay factor."""
        return times.doublings(age_seconds, max(1.0, self.half_life_days))

    def score(self, trend: Column | str, baseline: Column | str) -> Column:
        """Blend a scaled trend and a scaled baseline, treating nulls as 0."""
        baseline_weight = min(1.0, max(0.0, self.blend))
        zero = F.lit(0.0)
        return (1 - baseline_weight) * F.coalesce(
            trend, zero
        ) + baseline_weight * F.coalesce(baseline, zero)


@dataclass(frozen=True)
class LogWindow:
    """A range of log dates starting at `first_day`, inclusive, with no upper bound."""

    first_day: date
    is_fallback: bool = False


def choose_window(
    log_dates: Iterable[date], as_of: datetime, window_days: int
) -> LogWindow:
    """Look back `window_days` from `as_of`; if empty, fall back to the five latest log dates."""
    cutoff = as_utc(as_of).date() - timedelta(days=max(0, window_days))
    latest_dates = sorted(set(log_dates))[-FALLBACK_DAYS:]
    return (
        LogWindow(latest_dates[0], True)
        if latest_dates and latest_dates[-1] < cutoff
        else LogWindow(cutoff)
    )


def find_window(events: DataFrame, as_of: datetime, window_days: int = 30) -> LogWindow:
    """Apply `choose_window` to `events`, scanning older dates only if the window is empty."""
    window = choose_window([], as_of, window_days)
    if not filter_to_window(events, window).isEmpty():
        return window
    latest_dates = (
        events.select("log_date")
        .distinct()
        .orderBy(F.desc("log_date"))
        .take(FALLBACK_DAYS)
    )
    return choose_window((day for (day,) in latest_dates if day), as_of, window_days)


def filter_to_window(events: DataFrame, window: LogWindow) -> DataFrame:
    """Filter events to the window; tables partitioned by `log_date` get partition pruning."""
    return events.filter(f"log_date >= DATE '{window.first_day}'")


def compute_decayed_scores(
    events: DataFrame,
    as_of: datetime,
    settings: TrendSettings = TrendSettings(),
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each movie's `event_count` and `trend`, a weighted, decayed sum of clicks and saves.

    A movie with only zero-weight events has a trend of 0, which is distinct from a missing trend.
    `magnitude`, the trend's base-2 logarithm, distinguishes trends that overflow a double.
    """
    age_seconds = int(as_utc(as_of).timestamp()) - F.unix_seconds("ts")
    return _sum_decayed(
        events, settings.weight(), settings.doublings(age_seconds), group_cols
    )


def aggregate_daily_activity(
    events: DataFrame, settings: TrendSettings = TrendSettings()
) -> DataFrame:
    """Aggregate events by log date, event date, movie and action, independent of the as-of time.

    `mass` is the decayed event count relative to the start of `event_day`. Decay is exponential,
    so a single factor rescales it to any other time, and it is additive across batches.
    Non-scoring events collapse to one placeholder row per log date, marking that date as logged.
    """
    masked_cols = {
        name: F.when(_is_scoring_event(), F.col(name))
        for name in ("ts", "movie_id", "action_name")
    }
    dated_events = events.withColumns(masked_cols).withColumn(
        "event_day", utc_date("ts")
    )
    decay_factor = settings.decay(
        date_to_epoch_seconds("event_day") - F.unix_seconds("ts")
    )
    return merge_daily_activity(dated_events.withColumn("mass", decay_factor))


def merge_daily_activity(activity: DataFrame) -> DataFrame:
    """Sum `aggregate_daily_activity` rows with the same log date, event date, movie and action."""
    keys = ("log_date", "event_day", "movie_id", "action_name")
    return activity.groupBy(*keys).agg(F.sum("mass").alias("mass"))


def compute_trends_from_activity(
    activity: DataFrame,
    as_of_seconds: Column,
    settings: TrendSettings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each movie's `trend` at `as_of_seconds` from `aggregate_daily_activity` output."""
    log2_decay = settings.doublings(as_of_seconds - date_to_epoch_seconds("event_day"))
    weight = settings.weight() * F.col("mass")
    return _sum_decayed(activity, weight, log2_decay, group_cols).drop("event_count")


def minmax_scale(
    df: DataFrame, input_col: str, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `input_col` min-max scaled to 0..1, globally or per group; 0 if all values are equal.

    `df` is read twice, so pass a materialized DataFrame. Unlike a window function, this never needs
    a whole group in one task. Groups with an infinite value are scaled using `magnitude`.
    """
    value = F.col(input_col)
    magnitude = F.col("magnitude") if "magnitude" in df.columns else F.lit(0.0)
    row_value = F.struct(
        value.alias("value"), (F.signum(value) * magnitude).alias("signed")
    )
    min_max = F.struct(
        F.min(row_value).alias("low"), F.max(row_value).alias("high")
    ).alias("_range")
    if group_cols:
        with_range = lookup_join(df, df.groupBy(*group_cols).agg(min_max), group_cols)
    else:
        with_range = df.withColumn("_range", df.agg(min_max).scalar())
    bounds = F.col("_range.low"), F.col("_range.high")
    is_finite = F.greatest(*(F.abs(bound["value"]) for bound in bounds)) < math.inf
    max_magnitude = F.greatest(
        *(F.signum(bound["value"]) * bound["signed"] for bound in bounds)
    )

    def to_finite(value_struct: Column) -> Column:
        sign = F.signum(value_struct["value"])
        rescaled = _scale_by_power_of_two(
            sign, sign * value_struct["signed"] - max_magnitude
        )
        return F.when(is_finite, value_struct["value"]).otherwise(rescaled)

    low, high = map(to_finite, bounds)
    has_nonzero_range = high - low > _SUM_TOLERANCE * F.abs(high)
    scaled_value = F.when(
        has_nonzero_range, (to_finite(row_value) - low) / (high - low)
    ).otherwise(0.0)
    return with_range.select(
        *df.drop("magnitude").columns, scaled_value.alias(output_col)
    )


def blend_scores(
    trends: DataFrame, popularity: DataFrame, settings: TrendSettings = TrendSettings()
) -> DataFrame:
    """Compute the blended `score` of every movie in `trends`, `popularity` or both."""
    checkpointed_trends, baseline = run_concurrently(
        trends.sparkSession,
        lambda: checkpoint(trends),
        lambda: _compute_baseline(popularity),
    )
    joined = minmax_scale(checkpointed_trends, "trend", "scaled_trend").join(
        baseline, "movie_id", "full"
    )
    return joined.select(
        "movie_id", settings.score("scaled_trend", "baseline").alias("score")
    )


def build_chart(
    trends: DataFrame, popularity: DataFrame, settings: TrendSettings = TrendSettings()
) -> DataFrame:
    """Return the top blended scores as `rank`, `movie_id`, `score`; by popularity if no trends."""
    scores = blend_scores(trends, popularity, settings)
    return top_n_rows(scores, _score_order(), settings.length).select(
        "rank", "movie_id", "score"
    )


def build_user_charts(
    events: DataFrame,
    popularity: DataFrame,
    as_of: datetime,
    settings: TrendSettings = TrendSettings(),
) -> DataFrame:
    """Build a chart for every user in `events`, using their own feedback in the window, if any."""
    recent_events = filter_events_with_user(
        filter_to_window(events, find_window(events, as_of, settings.window_days))
    )
    trends = compute_decayed_scores(recent_events, as_of, settings, ["user_id"]).drop(
        "event_count"
    )
    users = filter_events_with_user(events).select("user_id").distinct()
    return _build_chart_per_group(
        repartition_for_fan_out(users, "user_id"), trends, popularity, settings
    )


def build_daily_charts(
    events: DataFrame, popularity: DataFrame, settings: TrendSettings = TrendSettings()
) -> DataFrame:
    """Build an end-of-day chart for every logged `chart_date`, over that date's trailing window.

    Events are pre-aggregated by day, so only the aggregates are replicated across chart dates.
    """
    chart_dates = events.select(F.col("log_date").alias("chart_date")).distinct()
    chart_date = F.date_add("log_date", F.col("days_later"))
    day_offsets = F.sequence(F.lit(0), F.lit(max(1, settings.window_days) - 1))
    activity = repartition_for_fan_out(
        aggregate_daily_activity(_filter_scoring_events(events), settings), "movie_id"
    )
    exploded_activity = activity.withColumn(
        "days_later", F.explode(day_offsets)
    ).withColumn("chart_date", chart_date)
    day_end = date_to_epoch_seconds("chart_date") + SECONDS_PER_DAY
    trends = compute_trends_from_activity(
        exploded_activity, day_end, settings, ["chart_date"]
    )
    return _build_chart_per_group(chart_dates, trends, popularity, settings)


def _build_chart_per_group(
    groups: DataFrame, trends: DataFrame, popularity: DataFrame, settings: TrendSettings
) -> DataFrame:
    """Build a chart for each row of `groups` without cross joining groups with the catalogue.

    A scaled trend can only raise a score, so a movie without one can appear in a group's chart only
    if it is in the popularity-only chart. Merging that chart with the group's top N is thus exact.
    """
    group_cols = groups.columns
    chart_length = settings.length
    materialized_trends, baseline = run_concurrently(
        trends.sparkSession,
        lambda: materialize(trends),
        lambda: _compute_baseline(popularity),
    )
    entries = collect_ranked_list("movie_id", "score")

    scaled = minmax_scale(materialized_trends, "trend", "scaled_trend", group_cols)
    scored = lookup_join(
        scaled, baseline, "movie_id", "left", sample_from=materialized_trends
    ).select(
        *group_cols,
        "movie_id",
        settings.score("scaled_trend", "baseline").alias("score"),
    )
    group_top_n = (
        top_n_per_group(scored, group_cols, _score_order(), chart_length)
        .groupBy(*group_cols)
        .agg(entries.alias("own"))
    )
    baseline_scores = baseline.select(
        "movie_id", settings.score(F.lit(0.0), "baseline").alias("score")
    )
    baseline_top_n = (
        top_n_rows(baseline_scores, _score_order(), chart_length).agg(entries).scalar()
    )

    def with_sort_key(entry: Column) -> Column:
        fields = (entry[name].alias(name) for name in ("movie_id", "score"))
        return F.struct((-_quantize_score(entry["score"])).alias("rank"), *fields)

    baseline_only = F.filter(
        "common", lambda entry: ~F.array_contains("own.movie_id", entry["movie_id"])
    )
    candidates = F.when(F.col("own").isNull(), F.col("common")).otherwise(
        F.concat("own", baseline_only)
    )
    top_entries = F.slice(
        F.sort_array(F.transform(candidates, with_sort_key)), 1, max(0, chart_length)
    )
    return explode_ranked(
        groups.join(group_top_n, group_cols, "left").withColumn(
            "common", baseline_top_n
        ),
        top_entries,
        *group_cols,
    )


def _sum_decayed(
    df: DataFrame, weight: Column, log2_decay: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Sum `weight * 2 ** log2_decay` per movie, offset by its max `era` to avoid overflow."""
    keys = [*group_cols, "movie_id"]
    exponent_offset = F.col("era")
    is_far_future = (weight != 0) & (log2_decay >= _HALF_LIVES_PER_ERA)
    partial_sums = (
        _filter_scoring_events(df)
        .withColumn(
            "era",
            F.when(
                is_far_future,
                F.floor(log2_decay / _HALF_LIVES_PER_ERA) * _HALF_LIVES_PER_ERA,
            ).otherwise(0),
        )
        .groupBy(*keys, "era")
        .agg(
            F.count("*").alias("rows"),
            F.sum(_scale_by_power_of_two(weight, log2_decay - exponent_offset)).alias(
                "part"
            ),
        )
        .withColumn("top", F.max(exponent_offset).over(Window.partitionBy(*keys)))
    )
    scaled_sum = F.sum(
        _scale_by_power_of_two(F.col("part"), exponent_offset - F.col("top"))
    )
    max_offset = F.max("top")
    return partial_sums.groupBy(*keys).agg(
        F.sum("rows").alias("event_count"),
        _scale_by_power_of_two(scaled_sum, max_offset).alias("trend"),
        F.coalesce(F.log2(F.abs(scaled_sum)) + max_offset, F.lit(0.0)).alias(
            "magnitude"
        ),
    )


def _scale_by_power_of_two(value: Column, exponent: Column) -> Column:
    """Return `value * 2 ** exponent`; 0 stays 0 even if the power overflows."""
    return F.when(value == 0, 0.0).otherwise(value * F.pow(2.0, exponent))


def _compute_baseline(popularity: DataFrame) -> DataFrame:
    counts = checkpoint(
        popularity.select(F.col("movie_id").cast("string"), "pop_score")
    )
    return minmax_scale(counts, "pop_score", "baseline").drop("pop_score")


def _is_scoring_event() -> Column:
    return F.col("movie_id").isNotNull() & F.col("action_name").isin(CLICK, SAVE)


def _filter_scoring_events(events: DataFrame) -> DataFrame:
    return events.filter(_is_scoring_event())


def _quantize_score(score: Column) -> Column:
    return F.floor(score * 10**SCORE_DECIMALS + 0.5)


def _score_order() -> Order:
    return [_quantize_score(F.col("score")).desc(), "movie_id"]
