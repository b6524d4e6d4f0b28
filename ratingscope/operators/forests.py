"""Random forests that predict a movie's rating from its release year, rating count and genres."""

from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.functions.ratings import RATING_CLASSES, rating_class
from ratingscope.operators import evaluation
from ratingscope.operators.ranking import add_row_numbers, top_n_rows
from ratingscope.operators.sampling import SEED, assign_split, in_sample, part
from ratingscope.sources.scratch import checkpoint

_FEATURES = ["release_year", "rating_count", "category"]


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters and sampling settings.

    `sample_fraction` of the movies is split 80/20 into train and test sets; the rest is unused.
    `max_bins` is increased if the number of genre categories exceeds it.
    """

    trees: int
    depth: int
    max_bins: int
    sample_fraction: float = 1.0
    seed: int = SEED


CLASSIFIER_SETTINGS = ForestSettings(
    trees=60, depth=12, max_bins=2048, sample_fraction=0.15
)
REGRESSOR_SETTINGS = ForestSettings(trees=20, depth=5, max_bins=1500)


def label_movies(stats: DataFrame) -> DataFrame:
    """Return movie statistics with pipe-delimited `genres` and the mean's `rating_class`."""
    return stats.select(
        "movie_id",
        "release_year",
        F.concat_ws("|", "genre_list").alias("genres"),
        "rating_count",
        "avg_rating",
        rating_class(F.col("avg_rating")).alias("rating_class"),
    )


def build_movie_features(stats: DataFrame) -> DataFrame:
    """Return labelled movies with a zero-based `genre_index`, most frequent `genres` first."""
    movies = checkpoint(label_movies(stats))
    counts = movies.groupBy("genres").count()
    index = add_row_numbers(
        counts, [F.desc("count"), "genres"], rank="genre_index", start=0
    )
    features = ("release_year", "genres", "genre_index", "rating_count")
    return movies.join(index, "genres").select(
        "movie_id", *features, "avg_rating", "rating_class"
    )


def classify_movies(
    stats: DataFrame, settings: ForestSettings = CLASSIFIER_SETTINGS
) -> DataFrame:
    """Train a classifier and return all labelled movies with `split` and `predicted_class`."""
    forest = RandomForestClassifier(
        labelCol="rating_class", probabilityCol="", rawPredictionCol=""
    )
    movies = label_movies(stats).withMetadata(
        "rating_class", _nominal_metadata(len(RATING_CLASSES))
    )
    predictions = _fit_and_predict(movies, forest, settings)
    return predictions.selectExpr(
        "* EXCEPT (prediction)", "int(prediction) AS predicted_class"
    )


def predict_movie_ratings(
    stats: DataFrame, settings: ForestSettings = REGRESSOR_SETTINGS
) -> DataFrame:
    """Train a mean-rating regressor and return all movies with `split` and `prediction`."""
    forest = RandomForestRegressor(labelCol="avg_rating")
    return _fit_and_predict(label_movies(stats), forest, settings)


def classifier_diagnostics(predictions: DataFrame) -> dict[str, DataFrame]:
    """Return the classification `metrics` and `confusion` matrix for the test set."""
    test_df = part(predictions, "test").withColumnRenamed("rating_class", "true_class")
    confusion = evaluation.confusion_matrix(test_df)
    return {
        "metrics": evaluation.classification_metrics(confusion),
        "confusion": confusion.withColumnRenamed("rating_count", "movie_count"),
    }


def regressor_diagnostics(predictions: DataFrame) -> dict[str, DataFrame]:
    """Return the `errors`, `calibration` line and yearly `residuals` for the test set.

    The baseline in `errors` always predicts the mean over all movies.
    """
    eval_df = predictions.withColumn(
        "prediction", F.expr("if(split = 'test', prediction, NULL)")
    )
    residuals = evaluation.residuals_by_year(eval_df, "avg_rating").orderBy(
        "release_year"
    )
    return {
        "errors": evaluation.prediction_errors(eval_df, "avg_rating"),
        "calibration": evaluation.calibration_line(eval_df, "avg_rating"),
        "residuals": residuals.withColumnRenamed("rating_count", "movie_count"),
    }


def _fit_and_predict(
    movies: DataFrame, forest: Predictor, settings: ForestSettings
) -> DataFrame:
    """Fit on the training set and score all movies; an empty training set yields nulls."""
    is_sampled = in_sample(["movie_id"], settings.sample_fraction, settings.seed)
    split = F.when(is_sampled, F.col("split")).otherwise("unused")
    movies = assign_split(movies, keys=["movie_id"], seed=settings.seed).withColumn(
        "split", split
    )
    movies = checkpoint(movies)
    train_df = part(movies, "train")
    num_examples, num_genre_sets = train_df.agg(
        F.count("*"), F.count_distinct("genres")
    ).first()
    if num_examples < 2:
        constant_prediction = train_df.agg(
            F.max(forest.getLabelCol()).cast("double")
        ).scalar()
        return movies.withColumn("prediction", constant_prediction)

    # Each training `genres` value gets its own category, plus one shared by unseen values. A tree
    # cannot have more categories than examples, so at that limit they map to the most frequent one.
    num_categories = min(num_genre_sets + 1, num_examples)
    categories = top_n_rows(
        train_df.groupBy("genres").count(), [F.desc("count"), "genres"], num_genre_sets
    )
    # VectorAssembler treats a column as categorical only if it is of type double.
    category = F.coalesce(
        F.col("rank") - (num_genre_sets + 1 - num_categories), F.lit(0)
    ).cast("double")
    encoded = movies.join(categories, "genres", "left").select(
        *movies.columns,
        category.alias("category", metadata=_nominal_metadata(num_categories))
    )
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    # Sort for reproducibility: seeded bootstrap sampling depends on row order.
    assembled = assembler.transform(
        checkpoint(encoded.sortWithinPartitions("movie_id"))
    )

    forest.setNumTrees(settings.trees).setMaxDepth(settings.depth)
    forest.setMaxBins(max(settings.max_bins, num_categories))
    model = forest.setSeed(settings.seed).fit(part(assembled, "train"))
    return checkpoint(model.transform(assembled).select(*movies.columns, "prediction"))


def _nominal_metadata(num_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}
