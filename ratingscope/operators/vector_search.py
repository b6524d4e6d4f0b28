"""Exact top-k search over factor vectors, by dot product or cosine similarity.

The full cross join is never produced. If the items' measured size is within the broadcast threshold,
they are broadcast and queries are scored in batches. Otherwise both sides are split into blocks of
bounded size, tasks score query blocks against item blocks, and the partial results are merged.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ratingscope.operators.limits import SizeThresholds
from ratingscope.operators.ranking import top_n_per_group
from ratingscope.operators.skew import lookup_join
from ratingscope.operators.vector_block import COSINE_DECIMALS, ItemBlock
from ratingscope.schemas import DOUBLE, INT
from ratingscope.session import run_concurrently
from ratingscope.sources.tables import empty_table


def find_nearest_items(
    queries: DataFrame,
    items: DataFrame,
    k: int | Column,
    *,
    cosine: bool = False,
    skip_self: bool = False,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return the top `k` items for each query, as `query_id`, `rank`, `item_id` and `score`.

    `queries` has `query_id` and `features`, `items` has `item_id` and `features`, and ids must be
    unique. `k` may be a column of `queries`. Ties are broken by ascending item id; cosine scores
    are compared to nine decimals. `skip_self` excludes the item with the query's own id, and
    `exclude` lists `query_id` and `item_id` pairs to exclude. Both apply before top-k selection.

    Every partition of the result is sorted by `query_id` and `rank`.
    """
    spark = queries.sparkSession
    queries = prepare_queries(queries, items, k, skip_self)
    items = items.select("item_id", "features")
    query_count, (item_count, vector_dim) = run_concurrently(
        spark, queries.count, items.agg(F.count("*"), F.max(F.size("features"))).first
    )
    if not query_count or not item_count:
        return empty_table(spark, _result_schema(queries, items)).drop("k")

    thresholds = SizeThresholds.of(spark)
    num_partitions = thresholds.tasks(spark, query_count * item_count)
    if item_count * vector_dim <= thresholds.broadcast_numbers:
        queries = _with_exclusions(queries, exclude, items.select("item_id"))
        sorted_queries = queries.repartition(
            num_partitions, "query_id"
        ).sortWithinPartitions("query_id")
        return _search_broadcast(sorted_queries, items, cosine)

    num_item_blocks = thresholds.blocks(item_count, vector_dim)
    # Use several tiles (block pairs) per task, so hash partitioning balances the load.
    num_query_blocks = max(
        thresholds.blocks(query_count, vector_dim),
        math.ceil(4 * num_partitions / num_item_blocks),
    )
    grid_cols = {
        "cell": F.lit(0),
        "query_blocks": F.lit(num_query_blocks),
        "item_blocks": F.lit(num_item_blocks),
    }
    queries = queries.withColumns(grid_cols)
    items = items.withColumns(grid_cols)
    return search_cells(queries, items, k, cosine, num_partitions, exclude)


def prepare_queries(
    queries: DataFrame, items: DataFrame, k: int | Column, skip_self: bool
) -> DataFrame:
    """Add per-query `k` and `excluded` columns, keeping only queries with a positive `k`."""
    excluded = F.array("query_id") if skip_self else F.array()
    return queries.select(
        "query_id",
        "features",
        F.lit(k).cast(INT).alias("k"),
        excluded.cast(ArrayType(items.schema["item_id"].dataType)).alias("excluded"),
    ).where("k > 0")


def search_cells(
    queries: DataFrame,
    items: DataFrame,
    k: int | Column,
    cosine: bool,
    num_partitions: int,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Score prepared queries against items in the same `cell` and merge the partial top-k results.

    A query and an item may share at most one cell. Both sides carry their cell's block counts in
    `query_blocks` and `item_blocks`, so a skewed cell is split across many tasks. `exclude`
    requires every item to belong to a single cell.
    """
    schema = _result_schema(queries, items)
    empty_result = to_arrow_schema(schema).empty_table()

    def search_tile(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(item_block):
            return empty_result
        block = ItemBlock(item_block, cosine)
        batches = query_block.to_batches()
        return pa.Table.from_batches(
            [result for batch in batches for result in block.search(batch)]
        )

    def assign_block_id(side: str) -> Column:
        return F.pmod(F.xxhash64(f"{side}_id"), f"{side}_blocks").cast(INT)

    def explode_block_ids(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks").cast(INT) - 1))

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        tile_keys = ("cell", "query_block", "item_block")
        # Re-alias columns to avoid ambiguous references when both sides come from the same table.
        aliased = df.select(
            *(F.col(name).alias(name) for name in (*tile_keys, *columns))
        )
        return aliased.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)

    items = items.withColumn("item_block", assign_block_id("item"))
    queries = queries.withColumn("query_block", assign_block_id("query"))
    queries = queries.withColumn("item_block", explode_block_ids("item"))
    queries = _with_exclusions(queries, exclude, items.select("item_id", "item_block"))
    items = items.repartition(num_partitions, "item_id").withColumn(
        "query_block", explode_block_ids("query")
    )

    query_tiles = group_by_tile(queries, "query_id", "features", "k", "excluded")
    partial_results = query_tiles.cogroup(
        group_by_tile(items, "item_id", "features")
    ).applyInArrow(search_tile, schema)
    ranking_score = round_cosine("score") if cosine else F.col("score")
    k_per_query = F.col("k") if isinstance(k, Column) else k
    return top_n_per_group(
        partial_results, ["query_id"], [ranking_score.desc(), "item_id"], k_per_query
    ).drop("k")


def round_cosine(score_col: str) -> Column:
    """Round a cosine similarity to the precision used for ranking."""
    return F.rint(F.col(score_col) * 10**COSINE_DECIMALS) / 10**COSINE_DECIMALS


def _search_broadcast(queries: DataFrame, items: DataFrame, cosine: bool) -> DataFrame:
    broadcast_items = queries.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = ItemBlock(broadcast_items.value, cosine)
        for batch in batches:
            yield from block.search(batch)

    return queries.mapInArrow(search_partition, _result_schema(queries, items)).drop(
        "k"
    )


def _with_exclusions(
    queries: DataFrame, exclude: DataFrame | None, block_assignments: DataFrame
) -> DataFrame:
    """Append `exclude` items to `excluded` per item block, so the block size bounds each list."""
    if exclude is None:
        return queries
    join_keys = ["query_id", *block_assignments.drop("item_id").columns]
    excluded_pairs = lookup_join(
        exclude.select("query_id", "item_id"), block_assignments, "item_id"
    )
    exclusion_lists = excluded_pairs.groupBy(*join_keys).agg(
        F.collect_set("item_id").alias("barred")
    )
    excluded = F.coalesce(F.concat("excluded", "barred"), "excluded")
    return (
        queries.join(exclusion_lists, join_keys, "left")
        .withColumn("excluded", excluded)
        .drop("barred")
    )


def _result_schema(queries: DataFrame, items: DataFrame) -> StructType:
    schema = (
        StructType()
        .add("query_id", queries.schema["query_id"].dataType)
        .add("rank", INT)
    )
    schema.add("item_id", items.schema["item_id"].dataType)
    return schema.add("score", DOUBLE).add("k", INT)
