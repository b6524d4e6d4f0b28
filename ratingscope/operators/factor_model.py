"""The matrix factorization model for ratings and its training settings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ratingscope.operators import recommending
from ratingscope.operators.sampling import SEED


@dataclass(frozen=True)
class FactorSettings:
    """Factor model hyperparameters. `regularisation` is scaled by each id's rating count.

    With `implicit`, a positive rating has preference 1 with confidence `1 + alpha * rating`, and
    every unrated pair has preference 0 with confidence 1.
    """

    rank: int = 20
    regularisation: float = 0.1
    iterations: int = 15
    nonnegative: bool = True
    implicit: bool = False
    alpha: float = 1.0
    seed: int = SEED


@dataclass(frozen=True)
class FactorModel:
    """Latent `features` vectors per `user_id` and `movie_id`; predictions are their dot product."""

    users: DataFrame
    movies: DataFrame

    def predict(self, pairs: DataFrame, keep_unscored: bool = False) -> DataFrame:
        """Add a `prediction` to the pairs whose user and movie were both seen in training."""
        return recommending.predict(pairs, self.users, self.movies, keep_unscored)

    def recommend(self, n: int = 10, exclude: DataFrame | None = None) -> DataFrame:
        """Return the top `n` movies for every user seen in training."""
        return recommending.recommend(self.users, self.movies, n, exclude)
