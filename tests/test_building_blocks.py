"""Tests for salted joins, ranking, substring joins and ID indexing against naive equivalents."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratingscope.operators import ranking, skew
from ratingscope.operators.indexing import IdIndex
from ratingscope.operators.substrings import substring_join
from ratingscope.session import session_settings
from ratingscope.sources.tables import create_local_dataframe
from tests.helpers import collect_multiset, get_physical_plan, collect_sorted_rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a few have null keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN id % 40 END AS key"
    return spark.range(0, 900, numPartitions=6).selectExpr(
        key_expr, "hash(id) % 7 AS value", "id"
    )


@pytest.mark.usefixtures("huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(60).selectExpr("int(id % 30) AS key", "id AS detail")
    salted_df = skew.lookup_join(lopsided, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_multiset(salted_df) == collect_multiset(
        lopsided.join(lookup_df, "key", how)
    )


def test_salting_distributes_duplicate_rows_across_partitions(spark):
    skewed_df = spark.range(0, 600_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(600_000).selectExpr("id AS key")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with session_settings(spark, shuffle_join_conf):
        joined_df = skew.lookup_join(skewed_df, lookup_df, "key")
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 100_000


def test_small_lookup_is_broadcast_without_shuffling_fact_table(lopsided):
    plan = get_physical_plan(
        skew.lookup_join(lopsided, lopsided.groupBy("key").count(), "key", "left")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_compressible_lookup_is_not_broadcast(spark, lopsided):
    lookup_df = spark.range(20_000).selectExpr(
        "id AS key", "repeat('x', 1000) AS detail"
    )
    joined_df = skew.lookup_join(lopsided, lookup_df, "key", "left")
    assert "BroadcastHashJoin" not in get_physical_plan(joined_df)


def test_uniform_distribution_has_no_hot_keys(spark):
    assert skew.detect_hot_keys(spark.range(100_000), ["id"]) == {}


def test_salted_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError, match="full join"):
        skew.salted_join(lopsided, lopsided, ["key"], {}, "full")


@pytest.mark.usefixtures("huge")
@pytest.mark.parametrize("by", [[], ["key"]])
def test_add_row_numbers_matches_window_function(lopsided, by):
    order_by = [F.desc("value"), "id"]
    expected_df = lopsided.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    assert collect_multiset(
        ranking.add_row_numbers(lopsided, order_by, by)
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize("n", [0, 3, 5000, "key"])
def test_top_n_per_group_matches_window_function(lopsided, n):
    n = F.col(n) if isinstance(n, str) else n
    order_by = [F.desc("value"), "id"]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    expected_df = lopsided.withColumn("rank", row_number).filter(F.col("rank") <= n)
    assert collect_multiset(
        ranking.top_n_per_group(lopsided, ["key"], order_by, n)
    ) == collect_multiset(expected_df)


def test_small_top_n_applies_partial_limit_before_shuffle(lopsided):
    assert "3, Partial" in get_physical_plan(
        ranking.top_n_per_group(lopsided, ["key"], ["id"], 3)
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.sets(st.text("ab🎬 ", max_size=40), min_size=10, max_size=20))
def test_substring_join_returns_each_matching_pair_once(spark, texts):
    rng = random.Random(1)
    substrings = {
        text[rng.randrange(5) : rng.randrange(40)]
        for text in sorted(texts)
        for _ in range(4)
    }
    needles = substrings | {substring + "b" for substring in substrings} | {""}
    joined_df = substring_join(
        create_local_dataframe(
            spark, [(text,) for text in [*texts, None]], "text string"
        ),
        "text",
        create_local_dataframe(
            spark, [(needle,) for needle in [*needles, None]], "needle string"
        ),
        "needle",
    )
    expected = {
        (text, needle): 1 for text in texts for needle in needles if needle in text
    }
    assert collect_multiset(joined_df, "text", "needle") == expected


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_id_index_round_trips_and_drops_unseen_ids(spark, kind):
    def make_users_df(ids):
        df = create_local_dataframe(
            spark, list(enumerate(ids)), "row int, user_id bigint"
        )
        return df.select(F.col("user_id").cast(kind), "row")

    ids = [9, 10, 2**40, 2**40]
    index = IdIndex.build(make_users_df(ids), "user_id")
    encoded_df = index.encode(make_users_df([*ids, 77]), "user")
    assert collect_sorted_rows(encoded_df, "row", "user") == [
        (0, 2),
        (1, 1),
        (2, 0),
        (3, 0),
    ]
    assert collect_multiset(index.decode(encoded_df, "user")) == collect_multiset(
        make_users_df(ids)
    )
