"""Tests for filtering a large table by requested IDs."""

from pyspark.sql import functions as F

from ratingscope.operators import skew
from ratingscope.operators.serving import filter_by_requested_ids
from ratingscope.sources.scratch import materialize
from tests.helpers import get_physical_plan, collect_sorted_rows


def test_bloom_filter_drops_unmatched_rows_before_shuffle(spark, huge):
    source_df = materialize(spark.range(5000).selectExpr("id DIV 2 AS user_id"))
    requested_df = spark.range(0, 2500, 50).selectExpr("string(id) AS user_id")
    assert (
        100
        <= skew.bloom_filter_by_key(
            source_df, F.expr("string(user_id)"), requested_df
        ).count()
        < 110
    )
    filtered_df = filter_by_requested_ids(source_df, "user_id", requested_df)
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == sorted(
        [(user_id,) for user_id in range(0, 2500, 50)] * 2
    )


def test_saturated_bloom_filter_does_not_change_results(spark, huge, monkeypatch):
    monkeypatch.setattr(skew, "_FILTER_WORDS", 1)
    source_df = materialize(spark.range(500).selectExpr("nullif(id, 0) AS user_id"))
    requested_df = spark.range(0, 500, 2).selectExpr("string(nullif(id, 0)) AS user_id")
    assert collect_sorted_rows(
        filter_by_requested_ids(source_df, "user_id", requested_df)
    ) == [(user_id,) for user_id in range(2, 500, 2)]
