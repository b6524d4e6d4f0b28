"""Tests that lists are enriched with titles without being materialized or shuffled."""

from ratingscope.operators.catalogue import enrich_lists_with_metadata
from ratingscope.session import session_settings
from ratingscope.sources.scratch import materialize
from ratingscope.sources.tables import create_local_dataframe
from tests.helpers import get_physical_plan, collect_sorted_rows


def test_broadcasts_catalogue_above_auto_broadcast_threshold(spark):
    lists_df = spark.range(3).selectExpr("id AS user_id", "'m' || id AS movie_id")
    metadata_df = create_local_dataframe(
        spark, [("m0", "Hit"), ("m1", None)], "movie_id string, title string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        enriched_df = enrich_lists_with_metadata(
            lists_df, materialize(metadata_df), ["title"]
        )
        plan = get_physical_plan(enriched_df)
        assert collect_sorted_rows(enriched_df) == [
            (0, "m0", "Hit"),
            (1, "m1", None),
            (2, "m2", None),
        ]
    assert "Range" in plan and "hashpartitioning" not in plan
