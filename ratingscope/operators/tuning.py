"""Hyperparameter tuning for the factor model by grid search on a validation set."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ratingscope.operators.evaluation import prediction_errors
from ratingscope.operators.factor_model import FactorModel, FactorSettings
from ratingscope.operators.factorization import RatingMatrix
from ratingscope.operators.sampling import part
from ratingscope.session import run_concurrently
from ratingscope.sources.tables import create_local_dataframe

# Candidate combinations of rank and regularisation.
DEFAULT_GRID = tuple(
    FactorSettings(rank, regularisation, iterations=10, nonnegative=False)
    for rank, regularisation in [
        (10, 0.01),
        (10, 0.1),
        (20, 0.01),
        (20, 0.1),
        (50, 0.01),
    ]
)

_REPORT_SCHEMA = (
    "candidate int, model_rank int, regularisation double, validation_rmse double, "
    "is_best boolean, test_rmse double"
)


@dataclass(frozen=True)
class TuningResult:
    """Each candidate's validation RMSE, plus the refitted best model and its test RMSE."""

    grid: Sequence[FactorSettings]
    validation_rmse: Sequence[float | None]
    winner: int
    model: FactorModel
    test_rmse: float | None

    @property
    def best(self) -> FactorSettings:
        return self.grid[self.winner]

    def report(self) -> DataFrame:
        """Return one row per candidate, numbered from 1; only the best has a `test_rmse`."""
        rows = []
        for index, (settings, rmse) in enumerate(zip(self.grid, self.validation_rmse)):
            is_best = index == self.winner
            test_rmse = self.test_rmse if is_best else None
            rows.append(
                (
                    index + 1,
                    settings.rank,
                    settings.regularisation,
                    rmse,
                    is_best,
                    test_rmse,
                )
            )
        return create_local_dataframe(
            self.model.users.sparkSession, rows, _REPORT_SCHEMA
        )


def tune_factors(
    ratings: DataFrame, grid: Sequence[FactorSettings] = DEFAULT_GRID
) -> TuningResult:
    """Run a grid search on materialized `ratings` whose `split` is train, validation or test.

    All candidates share one materialized copy of the training set. The candidate with the lowest
    validation RMSE is selected, with ties broken by grid order. It is then refitted on the combined
    training and validation sets, and only that model is evaluated on the test set.
    """
    spark = ratings.sparkSession
    train_matrix, refit_matrix = run_concurrently(
        spark,
        partial(RatingMatrix, part(ratings, "train"), len(grid)),
        partial(RatingMatrix, part(ratings, "train", "validation")),
    )

    def evaluate_candidate(settings: FactorSettings) -> float | None:
        return _compute_rmse(
            train_matrix.factorize(settings), part(ratings, "validation")
        )

    if train_matrix.fills_cluster:
        validation_rmse = [evaluate_candidate(settings) for settings in grid]
    else:
        validation_rmse = run_concurrently(
            spark, *(partial(evaluate_candidate, settings) for settings in grid)
        )
    best_index = min(
        range(len(grid)),
        key=lambda i: math.inf if validation_rmse[i] is None else validation_rmse[i],
    )
    model = refit_matrix.factorize(grid[best_index])
    return TuningResult(
        grid,
        validation_rmse,
        best_index,
        model,
        _compute_rmse(model, part(ratings, "test")),
    )


def _compute_rmse(model: FactorModel, ratings: DataFrame) -> float | None:
    return prediction_errors(model.predict(ratings)).select("rmse").first()[0]
