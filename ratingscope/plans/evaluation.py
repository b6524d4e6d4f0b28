"""Queries that evaluate the deployed model against observed ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.dataset import Dataset
from ratingscope.functions.ratings import rating_class
from ratingscope.functions.titles import first_year
from ratingscope.operators import evaluation
from ratingscope.operators.facts import with_movie_columns
from ratingscope.operators.popularity import get_most_popular


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid ratings with predictions where both user and movie have a factor vector."""
    data = Dataset(spark, data_dir)
    return data.model.predict(data.valid_ratings.drop("rated_at"))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scored and unscored counts, RMSE, MAE and the global-mean baseline RMSE."""
    data = Dataset(spark, data_dir)
    return evaluation.prediction_errors(
        data.model.predict(data.valid_ratings, keep_unscored=True)
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress predicted on actual ratings; an unbiased model has slope 1 and intercept 0."""
    return evaluation.calibration_line(predict_ratings(spark, data_dir))


def residuals_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean residual (prediction minus rating) for each release year."""
    movie_years = Dataset(spark, data_dir).movies.withColumn(
        "release_year", first_year("title")
    )
    predictions = with_movie_columns(
        predict_ratings(spark, data_dir), movie_years, ["release_year"]
    )
    return evaluation.residuals_by_year(predictions)


def rating_class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix for the low, medium and high rating classes."""
    classified = predict_ratings(spark, data_dir).select(
        rating_class(F.col("rating")).alias("true_class"),
        rating_class(F.col("prediction")).alias("predicted_class"),
    )
    return evaluation.confusion_matrix(classified)


def rating_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for the predicted rating classes."""
    return evaluation.classification_metrics(rating_class_confusion(spark, data_dir))


def recommendation_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each user's top 10 recommendations they rated four stars or higher."""
    data = Dataset(spark, data_dir)
    relevant = evaluation.relevant_items(data.ratings)
    return evaluation.recommendation_hits(data.model.recommend(10), relevant)


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean precision@10 and recall@10 across users."""
    data = Dataset(spark, data_dir)
    relevant = evaluation.relevant_items(data.ratings)
    return evaluation.precision_recall_at_k(data.model.recommend(10), relevant, 10)


def personalization_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's top 20 recommendations that are not among the 20 most rated movies."""
    data = Dataset(spark, data_dir)
    popular = get_most_popular(data.popularity, 20)
    return evaluation.personalization_diff(data.model.recommend(20), popular)
