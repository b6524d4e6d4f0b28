"""Batch job that runs the full exploratory analysis of a dataset."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ratingscope.dataset import Dataset
from ratingscope.operators import clustering, facts, forests, itemsets, statistics
from ratingscope.operators.audit import audit_dataset
from ratingscope.session import run_concurrently
from ratingscope.sources.scratch import checkpoint, materialize
from ratingscope.sources.tables import write_table

AnalysisResults = dict[str, tuple[DataFrame, list[str]]]
"""Maps each result table name to its DataFrame and key columns."""


def run_exploration(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write each analysis result to its own table in `out_dir` and return all metrics.

    The tagged ratings are materialized once. The audit, statistics, clustering, both random forests
    and genre association rule mining then run concurrently. The result has one `value` per
    `section` (table name), `label` (row key) and `measure` (column name).
    """
    data = Dataset(spark, data_dir)
    audit = audit_dataset(
        data.ratings, data.tags, data.movies, data.table("movie_links")
    )
    tagged = materialize(data.facts)
    stats = checkpoint(facts.movie_stats(tagged, data.parsed_movies))

    def write_result(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        return _unpivot_metrics(name, write_table(df, f"{out_dir}/{name}"), keys)

    def run_step(step: Callable[[], AnalysisResults]) -> list[DataFrame]:
        return run_concurrently(
            spark,
            *(partial(write_result, name, *result) for name, result in step().items()),
        )

    steps = [
        lambda: {"audit": (audit, ["check_name"])},
        partial(_compute_statistics, tagged, stats, data.tags),
        partial(_run_clustering, tagged),
        partial(_evaluate_classifier, stats),
        partial(_evaluate_regressor, stats),
        partial(_mine_genre_patterns, stats),
    ]
    step_metrics = run_concurrently(spark, *(partial(run_step, step) for step in steps))
    return reduce(DataFrame.union, (df for dfs in step_metrics for df in dfs))


def _compute_statistics(
    tagged: DataFrame, stats: DataFrame, tags: DataFrame
) -> AnalysisResults:
    trends = statistics.get_top_genre_trends(
        statistics.aggregate_by_genre_decade(stats)
    )
    by_year = statistics.add_rolling_avg_rating(statistics.rating_by_year(stats))
    return {
        "summary": (statistics.describe(tagged), ["column_name"]),
        "rating_box": (statistics.compute_box_stats(tagged), []),
        "year_histogram": (statistics.year_histogram(stats), ["bin_no"]),
        "genres": (statistics.genre_ratings(stats), ["genre"]),
        "genre_trends": (trends, ["genre", "release_decade"]),
        "rating_by_year": (by_year, ["release_year"]),
        "most_rated_titles": (statistics.most_rated_titles(stats), ["clean_title"]),
        "top_rated_movies": (
            statistics.top_rated_movies(stats),
            ["movie_id", "clean_title"],
        ),
        "tags": (
            statistics.aggregate_by_tag(facts.fact_tags(tagged, tags)),
            ["tag_text"],
        ),
    }


def _run_clustering(tagged: DataFrame) -> AnalysisResults:
    return {
        "clusters": (
            clustering.cluster_summary(clustering.cluster_facts(tagged)),
            ["cluster"],
        )
    }


def _evaluate_classifier(stats: DataFrame) -> AnalysisResults:
    diagnostics = forests.classifier_diagnostics(forests.classify_movies(stats))
    return {
        "classifier_metrics": (diagnostics["metrics"], []),
        "classifier_confusion": (
            diagnostics["confusion"],
            ["true_class", "predicted_class"],
        ),
    }


def _evaluate_regressor(stats: DataFrame) -> AnalysisResults:
    diagnostics = forests.regressor_diagnostics(forests.predict_movie_ratings(stats))
    return {
        "regressor_errors": (diagnostics["errors"], []),
        "regressor_calibration": (diagnostics["calibration"], []),
        "regressor_residuals": (diagnostics["residuals"], ["release_year"]),
    }


def _mine_genre_patterns(stats: DataFrame) -> AnalysisResults:
    patterns = itemsets.GenrePatterns.mine(itemsets.build_genre_baskets(stats))
    rules = checkpoint(patterns.rules())
    return {
        "genre_sets": (patterns.frequent_sets(), ["genre_set"]),
        "genre_rules": (rules, ["antecedent", "consequent"]),
        "genre_rule_matrix": (
            itemsets.build_rule_matrix(rules),
            ["antecedent", "consequent"],
        ),
    }


def _unpivot_metrics(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    measures = (
        F.col(column).cast("double") for column in numeric_columns if column not in keys
    )
    label = F.concat_ws(" / ", *keys).alias("label")
    wide_df = df.select(F.lit(name).alias("section"), label, *measures)
    return wide_df.unpivot(["section", "label"], None, "measure", "value")
