"""Tests for sparsity filters, sampling, dataset splits and sketches."""

import math

import pytest
from pyspark.sql import functions as F

from ratingscope.dataset import Dataset
from ratingscope.operators import cleaning, sampling, sketches
from ratingscope.plans import analytics, preparation
from ratingscope.sources.tables import create_local_dataframe
from tests.helpers import collect_multiset, get_physical_plan, collect_sorted_rows


def create_user_movie_pairs(spark, rows):
    return create_local_dataframe(spark, rows, "user_id bigint, movie_id bigint")


def assert_sample_fractions(ratings, mask, fraction, sigmas):
    """Assert `mask` selects about `fraction` of rows overall and per frequent movie and rating."""
    flagged = ratings.assign(chosen=mask)
    groups = [
        flagged,
        *(group for key in ("movie_id", "rating") for _, group in flagged.groupby(key)),
    ]
    for group in (group for group in groups if len(group) >= 1000):
        distinct_count = len(group.drop_duplicates(["user_id", "movie_id"]))
        assert abs(group.chosen.mean() - fraction) < sigmas / math.sqrt(distinct_count)


def test_sparse_filter_counts_once_while_k_core_iterates(spark):
    ratings_df = create_user_movie_pairs(spark, [(1, 10), (1, 11), (2, 10)])
    assert collect_sorted_rows(cleaning.filter_sparse(ratings_df, 2, 2)) == [(1, 10)]
    assert collect_sorted_rows(cleaning.filter_k_core(ratings_df, 2, 2)) == []


def test_k_core_prunes_long_chain(spark):
    core_edges = [(user, movie) for user in (0, 1) for movie in (0, 1)]
    chain_edges = [(user, movie) for user in range(2, 8) for movie in (user - 1, user)]
    assert (
        collect_sorted_rows(
            cleaning.filter_k_core(
                create_user_movie_pairs(spark, core_edges + chain_edges), 2, 2
            )
        )
        == core_edges
    )


def test_sample_is_unbiased_subset_of_input(spark, medium_dir):
    valid_df = Dataset(spark, medium_dir).valid_ratings
    sample_df = preparation.sample_ratings(spark, medium_dir)
    assert sample_df.exceptAll(valid_df).isEmpty()
    ratings = valid_df.toPandas()
    sampled_pairs = set(collect_multiset(sample_df, "user_id", "movie_id"))
    assert_sample_fractions(
        ratings,
        [pair in sampled_pairs for pair in zip(ratings.user_id, ratings.movie_id)],
        0.05,
        2,
    )


@pytest.mark.parametrize(
    ("query", "clean", "shares"),
    [
        (
            preparation.split_train_test,
            cleaning.valid_ratings,
            {"train": 0.8, "test": 0.2},
        ),
        (
            preparation.split_train_validation_test,
            cleaning.complete_ratings,
            {"train": 0.801, "validation": 0.099, "test": 0.1},
        ),
    ],
)
def test_splits_are_complete_unbiased_and_shuffle_free(
    spark, medium_dir, query, clean, shares
):
    split_df = query(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(split_df)
    assert collect_multiset(split_df.drop("split")) == collect_multiset(
        clean(Dataset(spark, medium_dir).ratings)
    )
    ratings = split_df.toPandas()
    for split_name, fraction in shares.items():
        assert_sample_fractions(ratings, ratings.split == split_name, fraction, 3)


def test_split_assignment_depends_on_seed_not_partitioning(spark, awkward_dir):
    ratings_df = Dataset(spark, awkward_dir).valid_ratings
    baseline = collect_multiset(sampling.assign_split(ratings_df))
    assert baseline == collect_multiset(
        sampling.assign_split(ratings_df.repartition(5, "rating"))
    )
    assert baseline != collect_multiset(sampling.assign_split(ratings_df, seed=7))


def test_split_proportions_hold_after_sampling(spark):
    sample_df = sampling.sample_rows(spark.range(100_000), 0.15, ["id"])
    sizes = sampling.count_rows_per_split(
        sampling.assign_split(sample_df, keys=["id"]), sampling.TRAIN_TEST_WEIGHTS
    )
    assert sizes == pytest.approx({"train": 12_000, "test": 3_000}, rel=0.06)


def test_split_sizes_are_logged(spark, empty_dir, caplog):
    caplog.set_level("INFO", "ratingscope")
    preparation.split_train_validation_test(spark, empty_dir)
    assert "train=0, validation=0, test=0" in caplog.text


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir", "empty_dir"])
def test_approx_summary_is_within_tolerance(request, spark, folder):
    folder = request.getfixturevalue(folder)
    exact = analytics.dataset_summary(spark, folder).first()
    estimate = analytics.dataset_summary_approx(spark, folder).first()
    assert (estimate.rating_count, estimate.avg_rating) == (
        exact.rating_count,
        exact.avg_rating,
    )
    assert estimate.approx_users == pytest.approx(exact.user_count, rel=0.05)
    assert estimate.approx_movies == pytest.approx(exact.rated_movies, rel=0.05)


def test_approx_distinct_counts_ignore_duplicates_and_partitioning(spark, large_dir):
    ratings_df = Dataset(spark, large_dir).valid_ratings
    baseline = sketches.compute_approx_summary(ratings_df.coalesce(1)).first()
    with_duplicates = sketches.compute_approx_summary(
        ratings_df.union(ratings_df).repartition(7)
    ).first()
    assert baseline[2:] == with_duplicates[2:]


def assert_frequent_tags(tags_df, estimates):
    exact_counts = dict(
        tags_df.dropna(subset="tag_text").groupBy("tag_text").count().collect()
    )
    total = sum(exact_counts.values())
    estimates = dict(estimates.collect())
    assert {
        tag for tag, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for tag, estimate in estimates.items():
        assert exact_counts[tag] >= 0.001 * total >= abs(estimate - exact_counts[tag])


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_frequent_tags_are_within_error_bounds(request, spark, folder):
    folder = request.getfixturevalue(folder)
    assert_frequent_tags(
        Dataset(spark, folder).tags, analytics.frequent_tags_approx(spark, folder)
    )


def test_frequent_tags_when_cardinality_exceeds_sketch_capacity(spark):
    near_threshold_tag = F.floor(F.sqrt(F.pmod(F.hash("id"), 160_000)))
    tag = F.when(F.col("id") % 2 == 0, near_threshold_tag).otherwise(-F.col("id"))
    tags_df = spark.range(0, 200_000, numPartitions=5).select(
        tag.cast("string").alias("tag_text")
    )
    assert_frequent_tags(tags_df, sketches.find_frequent_tags(tags_df))
