"""Job that tunes the rating model on the dense ratings subset and publishes the best model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratingscope.dataset import Dataset
from ratingscope.jobs.training import STORED_LIST_LENGTH
from ratingscope.operators.catalogue import enrich_lists_with_metadata, with_metadata
from ratingscope.operators.dashboard import dataset_summary
from ratingscope.operators.evaluation import precision_recall_at_k, relevant_items
from ratingscope.operators.factor_model import FactorModel, FactorSettings
from ratingscope.operators.popularity import build_cold_start_list
from ratingscope.operators.recommending import recommend
from ratingscope.operators.sampling import (
    TRAIN_VALIDATION_TEST_WEIGHTS,
    assign_split,
    part,
    count_rows_per_split,
)
from ratingscope.operators.tuning import DEFAULT_GRID, TuningResult, tune_factors
from ratingscope.reporting import report, log_table
from ratingscope.session import run_concurrently
from ratingscope.sources.artifacts import (
    LIST_ORDER,
    Artifacts,
    inspect_artifacts,
    publish_artifacts,
)
from ratingscope.sources.scratch import materialize
from ratingscope.sources.tables import create_local_dataframe

_SUMMARY_SCHEMA = """
    kept_ratings bigint, kept_users bigint, kept_movies bigint,
    best_rank int, best_regularisation double, test_rmse double,
    precision_at_10 double, recall_at_10 double,
    user_topn_rows bigint, popularity_rows bigint, movies_meta_rows bigint, item_factors_rows bigint
"""


def tune(
    dataset: Dataset, grid: Sequence[FactorSettings] = DEFAULT_GRID
) -> tuple[DataFrame, TuningResult]:
    """Return a train/validation/test split of the dense ratings and its grid search result."""
    ratings = materialize(
        assign_split(
            dataset.dense_ratings.drop("rated_at"), TRAIN_VALIDATION_TEST_WEIGHTS
        )
    )
    report(
        "Split sizes", **count_rows_per_split(ratings, TRAIN_VALIDATION_TEST_WEIGHTS)
    )
    tuning_result = tune_factors(ratings, grid)
    log_table("Candidate", tuning_result.report())
    return ratings, tuning_result


def tune_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    grid: Sequence[FactorSettings] = DEFAULT_GRID,
) -> DataFrame:
    """Tune, evaluate, publish the artifacts missing from `out_dir`, and return a one-row summary.

    Existing artifacts are not overwritten, so a rerun completes an interrupted export.
    """
    dataset = Dataset(spark, data_dir)
    movies_meta = dataset.meta
    ratings, tuning_result = tune(dataset, grid)
    ground_truth = relevant_items(part(ratings, "test"))
    eval_users = tuning_result.model.users.join(ground_truth, "user_id", "left_semi")
    dataset_stats, ranking_metrics, rows_by_artifact = run_concurrently(
        spark,
        dataset_summary(ratings, movies_meta).first,
        lambda: precision_recall_at_k(
            recommend(eval_users, tuning_result.model.movies), ground_truth, 10
        ).first(),
        lambda: _publish_missing_artifacts(
            tuning_result.model, ratings, movies_meta, out_dir
        ),
    )
    dataset_counts = (
        dataset_stats.rating_count,
        dataset_stats.user_count,
        dataset_stats.rated_movies,
    )
    best_params = tuning_result.best.rank, tuning_result.best.regularisation
    metrics = (
        tuning_result.test_rmse,
        ranking_metrics.precision_at_10,
        ranking_metrics.recall_at_10,
    )
    row_counts = (
        rows_by_artifact[name]
        for name in ("user_topn", "popularity", "movies_meta", "item_factors")
    )
    return create_local_dataframe(
        spark, [(*dataset_counts, *best_params, *metrics, *row_counts)], _SUMMARY_SCHEMA
    )


def _publish_missing_artifacts(
    model: FactorModel, ratings: DataFrame, movies_meta: DataFrame, out_dir: str
) -> dict[str, int]:
    """Write missing artifacts (the cold-start list as popularity) and return all four row counts."""
    cold_start_movies = build_cold_start_list(ratings, movies_meta).selectExpr(
        "*", "rating_count AS pop_score"
    )
    artifacts = Artifacts(
        movies_meta=movies_meta,
        popularity=with_metadata(cold_start_movies, movies_meta, ["release_year"]),
        item_factors=model.movies,
        user_topn=enrich_lists_with_metadata(
            model.recommend(STORED_LIST_LENGTH), movies_meta, sorted_by=LIST_ORDER
        ),
    )
    publish_artifacts(artifacts, out_dir, keep_existing=True, lists_sorted=True)
    artifact_stats = inspect_artifacts(movies_meta.sparkSession, out_dir)
    return dict(artifact_stats.select("artifact", "row_count").collect())
