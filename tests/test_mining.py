"""Tests for clustering, random forests, frequent genre itemsets and the exploration job."""

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from ratingscope.dataset import Dataset
from ratingscope.jobs.exploration import run_exploration
from ratingscope.operators import clustering, evaluation, forests, itemsets
from ratingscope.operators.clustering import ClusterSettings
from ratingscope.operators.forests import ForestSettings
from ratingscope.plans import exploration, mining
from ratingscope.reporting import log_table
from ratingscope.sources.tables import create_local_dataframe
from tests.helpers import collect_multiset, collect_sorted_rows

FACT_COLUMNS = "user_id bigint, movie_id bigint, rating double, release_year int"


def create_synthetic_movies(spark, count, genres_expr="array(string(id % 4))"):
    """Create movies whose average rating is determined by genre and release year."""
    return spark.range(count).selectExpr(
        "id AS movie_id",
        "int(1950 + id % 61) AS release_year",
        f"{genres_expr} AS genre_list",
        "1 + id % 9 AS rating_count",
        "2D + if(id % 4 = 1, 1.5, 0) + if(id % 61 < 30, 1, 0) AS avg_rating",
    )


def test_assigns_each_fact_to_nearest_centroid(spark, large_dir, caplog):
    caplog.set_level("INFO", "ratingscope")
    facts = mining.cluster_ratings(spark, large_dir).toArrow().to_pandas()
    assert len(facts) == Dataset(spark, large_dir).facts.count()
    points = facts[["rating", "release_year"]].to_numpy()
    assigned_centroids = facts[["centre_rating", "centre_year"]].to_numpy()
    distances = np.square(points[:, None] - np.unique(assigned_centroids, axis=0)).sum(
        axis=2
    )
    assert sorted(facts.cluster.unique()) == [0, 1, 2, 3, 4] and distances.shape[1] == 5
    assert np.allclose(
        np.square(points - assigned_centroids).sum(axis=1), distances.min(axis=1)
    )
    assert (
        distances.min(axis=1).sum() < np.square(points - points.mean(axis=0)).sum() / 4
    )

    clusters = facts.groupby("cluster")
    assert (facts.cluster_facts == clusters.rating.transform("size")).all()
    assert np.allclose(facts.cluster_avg_rating, clusters.rating.transform("mean"))
    assert np.allclose(facts.cluster_avg_year, clusters.release_year.transform("mean"))
    logged_years = [
        float(line.rpartition("=")[2]) for line in caplog.messages if "Cluster:" in line
    ]
    assert logged_years == sorted(facts.cluster_avg_year.unique())


def test_identical_points_form_single_cluster(spark):
    facts_df = create_local_dataframe(
        spark, [(1, 1, 4.0, 1990), (2, 1, 4.0, 1990)], FACT_COLUMNS
    )
    result_df = clustering.cluster_facts(facts_df)
    assert collect_multiset(result_df, "cluster", "centre_rating", "centre_year") == {
        (0, 4.0, 1990.0): 2
    }


def test_standardization_separates_clusters_by_rating(spark):
    facts_df = spark.range(2000).selectExpr(
        "id AS user_id",
        "1L AS movie_id",
        "if(id % 2 = 0, 1D, 5D) AS rating",
        "int(1950 + id % 31 + id % 29 + id % 23) AS release_year",
    )

    def count_cluster_rating_pairs(standardize):
        result_df = clustering.cluster_facts(
            facts_df, ClusterSettings(4, 1.0, standardize)
        )
        return len(collect_multiset(result_df, "cluster", "rating"))

    assert (count_cluster_rating_pairs(False), count_cluster_rating_pairs(True)) == (
        8,
        4,
    )


def test_classifier_outperforms_naive_baselines(spark, large_dir, caplog):
    caplog.set_level("INFO", "ratingscope")
    movies = mining.classify_movies(spark, large_dir).toArrow().to_pandas()
    split_fractions = movies.split.value_counts(normalize=True).to_dict()
    assert split_fractions == pytest.approx(
        {"unused": 0.85, "train": 0.12, "test": 0.03}, abs=0.02
    )
    movies["right"] = movies.predicted_class == movies.rating_class
    train = movies[movies.split == "train"]
    holdout = movies[movies.split != "train"]
    assert train.right.mean() > train.rating_class.value_counts(normalize=True).max()
    assert holdout.groupby("rating_class").right.mean().mean() > 1 / 3
    assert f"accuracy={movies[movies.split == 'test'].right.mean()}" in caplog.text
    assert caplog.text.count("Classifier confusion") == 9


def test_regressor_outperforms_mean_baseline(spark, large_dir, caplog):
    caplog.set_level("INFO", "ratingscope")
    movies = mining.regress_movie_ratings(spark, large_dir).toArrow().to_pandas()
    train = movies[movies.split == "train"]
    test = movies[movies.split == "test"]
    assert movies.prediction.between(
        train.avg_rating.min(), train.avg_rating.max()
    ).all()
    ((rmse, baseline_rmse),) = (
        movies[["rmse", "baseline_rmse"]].drop_duplicates().to_numpy()
    )
    assert rmse**2 == pytest.approx(np.square(test.prediction - test.avg_rating).mean())
    assert baseline_rmse**2 == pytest.approx(
        np.square(movies.avg_rating.mean() - test.avg_rating).mean()
    )
    assert rmse < baseline_rmse
    assert "slope=" in caplog.text and "avg_residual=" in caplog.text


def test_forests_learn_synthetic_signal(spark):
    movies_df = create_synthetic_movies(spark, 600)
    settings = ForestSettings(trees=10, depth=5, max_bins=64)
    classifier_report = forests.classifier_diagnostics(
        forests.classify_movies(movies_df, settings)
    )
    assert classifier_report["metrics"].first().accuracy > 0.95
    regressor_report = forests.regressor_diagnostics(
        forests.predict_movie_ratings(movies_df, settings)
    )
    errors = regressor_report["errors"].first()
    assert errors.rmse < 0.5 * errors.baseline_rmse


@pytest.mark.parametrize("count", [1, 3, 40])
def test_forests_handle_small_inputs_and_more_genres_than_bins(spark, count):
    movies_df = create_synthetic_movies(spark, count, "array(string(id))")
    settings = ForestSettings(trees=2, depth=2, max_bins=8)
    predictions = forests.classify_movies(movies_df, settings).collect()
    has_train_rows = any(movie.split == "train" for movie in predictions)
    assert [movie.predicted_class is not None for movie in predictions] == [
        has_train_rows
    ] * count


def test_metrics_match_spark_ml_evaluators(spark):
    df = spark.range(300).selectExpr(
        "double(id % 3) label", "double(pmod(hash(id), 2)) prediction"
    )
    classes_df = df.selectExpr(
        "int(label) AS true_class", "int(prediction) AS predicted_class"
    )
    actual = evaluation.classification_metrics(
        evaluation.confusion_matrix(classes_df)
    ).first()
    metrics = ("accuracy", "weightedPrecision", "weightedRecall", "f1")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(df)
        for name in metrics
    ]
    assert list(actual) == pytest.approx(expected)
    errors = evaluation.prediction_errors(df, "label").first()
    for name in ("rmse", "mae"):
        assert errors[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(df)
        )


def test_min_support_is_inclusive_despite_floating_point_error(spark):
    baskets_df = spark.range(100).selectExpr(
        "if(id < 7, array('a', 'b'), array()) AS items"
    )
    patterns = itemsets.GenrePatterns.mine(baskets_df, min_support=0.07)
    assert collect_sorted_rows(patterns.frequent_sets(2), "rank", "genre_set") == [
        (1, "a"),
        (2, "a|b"),
    ]


def test_exploration_writes_all_report_sections(spark, awkward_dir, tmp_path):
    metrics = run_exploration(spark, awkward_dir, str(tmp_path)).toArrow().to_pandas()
    assert set(metrics.section) == {directory.name for directory in tmp_path.iterdir()}
    assert {"audit", "clusters", "classifier_metrics", "genre_rules"} <= set(
        metrics.section
    )
    assert "genre_rule_matrix" in set(metrics.section)
    assert not metrics.duplicated(["section", "label", "measure"]).any()
    tag_counts = metrics[
        (metrics.section == "tags") & (metrics.measure == "fact_count")
    ]
    assert dict(zip(tag_counts.label, tag_counts.value)) == dict(
        exploration.tag_counts(spark, awkward_dir).collect()
    )


def test_models_handle_empty_input(spark, empty_dir):
    for query in (
        mining.cluster_ratings,
        mining.classify_movies,
        mining.regress_movie_ratings,
    ):
        assert query(spark, empty_dir).isEmpty()
    assert exploration.exploration_run(spark, empty_dir).where("value > 0").isEmpty()


def test_genre_categories_stay_distinct_when_cardinality_exceeds_max_bins(spark):
    movies_df = spark.range(7200).selectExpr(
        "id AS movie_id",
        "2000 AS release_year",
        "array(string(id % 1800)) AS genre_list",
        "1L AS rating_count",
        "double(1 + 4 * pmod(hash(id % 1800), 2)) AS avg_rating",
    )
    predictions_df = forests.predict_movie_ratings(
        movies_df, ForestSettings(30, 2, max_bins=1500)
    )
    train_df = predictions_df.where("split = 'train'")
    assert (
        train_df.where("abs(prediction - avg_rating) > 2").count()
        < 0.005 * train_df.count()
    )


def test_log_table_does_not_truncate_long_reports(spark, caplog):
    with caplog.at_level("INFO", "ratingscope"):
        log_table("Residuals", spark.range(1750, 2000).toDF("release_year"))
    assert caplog.text.count("release_year=") == 250
