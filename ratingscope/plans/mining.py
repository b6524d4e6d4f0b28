"""Clustering, random forest and genre pattern mining queries over rated and tagged movies."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.dataset import Dataset
from ratingscope.operators import clustering, forests, itemsets
from ratingscope.reporting import log_table
from ratingscope.session import run_concurrently
from ratingscope.sources.scratch import checkpoint, materialize, create_scratch_folder
from ratingscope.sources.tables import write_table

_MOVIE_COLUMNS = ("movie_id", "release_year", "rating_count")


def cluster_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fact rows to five clusters by rating and year, and join each cluster's summary."""
    clustered = clustering.cluster_facts(materialize(Dataset(spark, data_dir).facts))
    summary = checkpoint(clustering.cluster_summary(clustered))
    log_table("Cluster", summary)
    enriched = clustered.join(
        F.broadcast(summary), "cluster"
    )  # Summary has one row per cluster.
    return enriched.select(*clustered.columns, *summary.drop("cluster").columns)


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-movie features and labels for training the random forests."""
    return forests.build_movie_features(Dataset(spark, data_dir).movie_stats)


def classify_movies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each movie's rating class (low, medium or high) with a random forest."""
    movies = forests.classify_movies(Dataset(spark, data_dir).movie_stats)
    _write_diagnostics(
        spark, "classifier", forests.classifier_diagnostics(movies), out_dir
    )
    return movies.select(*_MOVIE_COLUMNS, "rating_class", "split", "predicted_class")


def regress_movie_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each movie's mean rating with a random forest, including test and baseline RMSE."""
    movies = forests.predict_movie_ratings(Dataset(spark, data_dir).movie_stats)
    diagnostics = _write_diagnostics(
        spark, "regressor", forests.regressor_diagnostics(movies), out_dir
    )
    errors = diagnostics["errors"].select(F.struct("rmse", "baseline_rmse")).scalar()
    return movies.withColumn("errors", errors).select(
        *_MOVIE_COLUMNS, "avg_rating", "split", "prediction", "errors.*"
    )


def genre_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre set of each movie in the fact table, as input for itemset mining."""
    return itemsets.build_genre_baskets(Dataset(spark, data_dir).movie_stats)


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre itemsets with at least 1% support, ranked by descending frequency."""
    return _mine_genre_patterns(spark, data_dir).frequent_sets()


def genre_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules with a genre set as antecedent and a single genre as consequent."""
    return _mine_genre_patterns(spark, data_dir).rules()


def genre_rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full antecedent-by-consequent confidence matrix for a genre rule heatmap."""
    return itemsets.build_rule_matrix(genre_association_rules(spark, data_dir))


def _mine_genre_patterns(spark: SparkSession, data_dir: str) -> itemsets.GenrePatterns:
    return itemsets.GenrePatterns.mine(genre_baskets(spark, data_dir))


def _write_diagnostics(
    spark: SparkSession,
    model_name: str,
    tables: Mapping[str, DataFrame],
    out_dir: str | None,
) -> dict[str, DataFrame]:
    """Write each diagnostics table to `<out_dir>/<model_name>_<name>`, log it and return it."""
    folder = out_dir or create_scratch_folder(spark)

    def publish(name: str) -> DataFrame:
        stored = write_table(tables[name], f"{folder}/{model_name}_{name}")
        log_table(f"{model_name.capitalize()} {name}", stored)
        return stored

    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(publish, name) for name in tables)),
        )
    )
