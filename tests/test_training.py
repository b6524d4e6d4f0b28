"""Tests that training queries report exact run metadata and outperform simple baselines."""

import numpy as np
import pytest

from ratingscope.dataset import Dataset
from ratingscope.jobs import tuning
from ratingscope.operators.factor_model import FactorSettings
from ratingscope.plans.catalogue_sql import POPULAR_MOVIES
from tests.helpers import as_if_huge

FAST_FACTOR_SETTINGS = FactorSettings(rank=4, regularisation=0.05, iterations=3)


@pytest.fixture(scope="module")
def data(spark, medium_dir):
    return Dataset(spark, medium_dir)


@pytest.fixture(scope="module")
def ratings(data):
    return data.valid_ratings.drop("rated_at").toArrow().to_pandas()


@pytest.fixture(scope="module")
def requests(data):
    return data.requests.toArrow().to_pandas()


def rms(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def get_ids_with_min_support(ratings, group_key, distinct_column):
    distinct_counts = ratings.groupby(group_key)[distinct_column].nunique()
    return set(distinct_counts[distinct_counts >= 20].index)


def assert_ranked_lists(lists, group_key, top_n):
    sorted_lists = lists.sort_values([group_key, "rank"])
    assert (
        sorted_lists["rank"].to_numpy().reshape(-1, top_n) == np.arange(1, top_n + 1)
    ).all()
    assert (np.diff(sorted_lists.score.to_numpy().reshape(-1, top_n)) <= 1e-9).all()
    assert (lists.score >= 0).all() and not lists.duplicated(
        [group_key, "movie_id"]
    ).any()


def test_tuning_rerun_writes_only_missing_artifacts(spark, awkward_dir, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "popularity"))
    with as_if_huge(spark):
        summary = tuning.tune_and_publish(
            spark, awkward_dir, str(tmp_path), [FAST_FACTOR_SETTINGS]
        ).first()
    assert (summary.popularity_rows, summary.item_factors_rows) == (
        3,
        summary.kept_movies,
    )
