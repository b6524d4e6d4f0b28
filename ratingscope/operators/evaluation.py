"""Evaluation metrics for predictions and recommendation lists.

`predictions` has a `prediction` column and the ground truth in `label_col`. Rows with a null
prediction are unscored: they are counted but excluded from error metrics.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.functions.ratings import RATING_CLASSES
from ratingscope.operators.cleaning import valid_ratings

MIN_RELEVANT_RATING = 4.0


def prediction_errors(predictions: DataFrame, label_col: str = "rating") -> DataFrame:
    """Compute one row of counts, `rmse`, `mae` and `baseline_rmse` in a single pass.

    The baseline always predicts the mean label of all rows, scored or not. Its MSE on the scored
    rows is their label variance plus the squared difference between the two means.
    """
    error = F.col("prediction") - F.col(label_col)
    scored_label = _null_if_unscored(label_col)
    bias = F.avg(scored_label) - F.avg(label_col)
    return predictions.agg(
        F.count("prediction").alias("scored_count"),
        F.count_if(F.col("prediction").isNull()).alias("unscored_count"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.var_pop(scored_label) + bias * bias).alias("baseline_rmse"),
    )


def calibration_line(predictions: DataFrame, label_col: str = "rating") -> DataFrame:
    """Return the least-squares fit of predictions on labels, and their combined value range."""
    scored_label = _null_if_unscored(label_col)
    has_variance = F.min(scored_label) < F.max(scored_label)
    return predictions.agg(
        F.when(has_variance, F.regr_slope("prediction", label_col)).alias("slope"),
        F.when(has_variance, F.regr_intercept("prediction", label_col)).alias(
            "intercept"
        ),
        F.least(F.min("prediction"), F.min(scored_label)).alias("min_value"),
        F.greatest(F.max("prediction"), F.max(scored_label)).alias("max_value"),
    )


def residuals_by_year(predictions: DataFrame, label_col: str = "rating") -> DataFrame:
    """Compute the mean residual (prediction minus label) per non-null `release_year`."""
    yearly_stats = predictions.groupBy("release_year").agg(
        F.count("prediction").alias("rating_count"),
        F.avg(F.col("prediction") - F.col(label_col)).alias("avg_residual"),
        F.avg(_null_if_unscored(label_col)).alias("avg_rating"),
    )
    return yearly_stats.filter("release_year IS NOT NULL AND rating_count > 0")


def confusion_matrix(classified: DataFrame) -> DataFrame:
    """Return the count and true-class share for all nine `true_class`/`predicted_class` pairs."""
    cells = (
        f"struct({actual} AS true_class, {predicted} AS predicted_class, "
        f"count_if(true_class = {actual} AND predicted_class = {predicted}) AS rating_count)"
        for actual, predicted in product(RATING_CLASSES, repeat=2)
    )
    counts = classified.selectExpr(f"array({', '.join(cells)}) AS cells").select(
        F.inline("cells")
    )
    share = _ratio(F.col("rating_count"), _total_count_by("true_class"))
    return counts.withColumn("class_share", share)


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 from a confusion matrix."""
    class_counts = confusion.withColumns(
        {
            "truly": _total_count_by("true_class"),
            "predicted": _total_count_by("predicted_class"),
        }
    ).filter("true_class = predicted_class")
    true_positives = F.col("rating_count")
    support = F.col("truly")
    predicted = F.col("predicted")

    def weighted_avg(metric: Column) -> Column:
        return F.try_divide(F.sum(metric * support), F.sum(support))

    accuracy = F.try_divide(F.sum(true_positives), F.sum(support))
    return class_counts.agg(
        accuracy.alias("accuracy"),
        weighted_avg(_ratio(true_positives, predicted)).alias("weighted_precision"),
        accuracy.alias("weighted_recall"),
        weighted_avg(_ratio(2 * true_positives, support + predicted)).alias(
            "weighted_f1"
        ),
    )


def relevant_items(
    ratings: DataFrame, min_rating: float = MIN_RELEVANT_RATING
) -> DataFrame:
    """Return the user-movie pairs rated at least `min_rating`, without deduplicating."""
    return (
        valid_ratings(ratings)
        .filter(F.col("rating") >= min_rating)
        .select("user_id", "movie_id")
    )


def recommendation_hits(recommendations: DataFrame, relevant: DataFrame) -> DataFrame:
    """Count recommended movies, relevant movies and hits for each user present in both inputs.

    The inputs are unioned and aggregated rather than joined to avoid skew: a heavy user's rows
    are distributed across partitions by movie, and the partial counts are then summed.
    """

    def flag_source(pairs: DataFrame, is_recommended: bool) -> DataFrame:
        return pairs.select(
            "user_id", "movie_id", F.lit(is_recommended).alias("listed")
        )

    pairs = (
        flag_source(recommendations, True)
        .union(flag_source(relevant, False))
        .groupBy("user_id", "movie_id")
        .agg(
            F.max("listed").alias("recommended"),
            F.max(~F.col("listed")).alias("relevant"),
        )
    )
    user_counts = pairs.groupBy("user_id").agg(
        F.count_if(F.col("recommended") & F.col("relevant")).alias("hit_count"),
        F.count_if("recommended").alias("recommended_count"),
        F.count_if("relevant").alias("relevant_count"),
    )
    return user_counts.filter("recommended_count > 0 AND relevant_count > 0")


def precision_recall_at_k(
    recommendations: DataFrame, relevant: DataFrame, k: int = 10
) -> DataFrame:
    """Compute precision@k and recall@k, macro-averaged over users."""
    hits = recommendation_hits(recommendations.filter(F.col("rank") <= k), relevant)
    return hits.agg(
        F.count("*").alias("user_count"),
        F.avg(F.col("hit_count") / F.col("recommended_count")).alias(
            f"precision_at_{k}"
        ),
        F.avg(F.col("hit_count") / F.col("relevant_count")).alias(f"recall_at_{k}"),
    )


def personalization_diff(recommendations: DataFrame, popular: DataFrame) -> DataFrame:
    """Return each user's `list_length` and count of movies not in the top-n `popular` list."""
    popular_ids = popular.agg(F.collect_list("movie_id")).scalar()
    flagged = recommendations.withColumn(
        "is_popular", F.array_contains(popular_ids, F.col("movie_id"))
    )
    return flagged.groupBy("user_id").agg(
        F.count("*").cast("int").alias("list_length"),
        F.count_if(~F.col("is_popular")).cast("int").alias("not_popular"),
    )


def _null_if_unscored(label_col: str) -> Column:
    """Return the label, or null if the row has no prediction.

    A filter would be pushed down into the scoring join and compute every prediction twice.
    """
    return F.when(F.col("prediction").isNotNull(), F.col(label_col))


def _total_count_by(column: str) -> Column:
    return F.sum("rating_count").over(Window.partitionBy(column))


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
