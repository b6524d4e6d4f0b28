"""Ranking operators that avoid sorting an entire table or skewed group in a single task.

Every `order` must end with a tie-breaking key, or ranks will be nondeterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.sources.scratch import materialize

Order = Sequence[Column | str]

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_rows(df: DataFrame, order: Order, n: int, rank: str = "rank") -> DataFrame:
    """Return the top `n` rows, ranked from 1. Each partition emits only its local top `n`."""
    top_rows = df.orderBy(*order).limit(max(0, n))
    return top_rows.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    n: int | Column,
    rank: str = "rank",
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1; `n` may differ between groups.

    For a small constant `n`, Spark applies the group limit before the shuffle. Otherwise an extra
    window applies it per source partition, shrinking skewed groups before the final ranking.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return input_df.withColumn(rank, row_number).filter(F.col(rank) <= n)

    if isinstance(n, Column) or n > int(
        df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)
    ):
        df = rank_and_limit(
            df.withColumn("_source", F.spark_partition_id()), *group_cols, "_source"
        )
    return rank_and_limit(df.drop("_source"), *group_cols)


def add_row_numbers(
    df: DataFrame,
    order: Order,
    group_cols: Sequence[str] = (),
    rank: str = "rank",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers, globally or within groups of any size.

    Rows are range-partitioned, sorted and materialized with their position. A row's number is its
    position within the partition plus its group's row count in all preceding partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _row",
        )
    )
    with_offsets = (
        _add_group_offsets(sorted_df, group_cols)
        if group_cols
        else _add_global_offsets(sorted_df)
    )
    row_number = (F.col("_row") + F.col("_shift") + start).cast("int")
    return with_offsets.select(*df.columns, row_number.alias(rank))


def collect_ranked_list(*columns: Column | str) -> Column:
    """Aggregate the rows of a top-n list into an array of structs sorted by `rank`."""
    return F.sort_array(F.collect_list(F.struct("rank", *columns)))


def explode_ranked(
    df: DataFrame, array_col: Column | str, *keep_cols: str
) -> DataFrame:
    """Explode an array of structs into rows of `keep_cols`, a new `rank` and the struct fields."""
    exploded = df.select(*keep_cols, F.posexplode(array_col).alias("_place", "_entry"))
    fields = (
        name for name in exploded.schema["_entry"].dataType.names if name != "rank"
    )
    return exploded.selectExpr(
        *keep_cols, "_place + 1 AS rank", *(f"_entry.{name}" for name in fields)
    )


def _add_global_offsets(sorted_df: DataFrame) -> DataFrame:
    """Add the `_shift` offset that makes `_row` consecutive, using per-partition row counts."""
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows - first_row_id
        preceding_rows += row_count
    return sorted_df.selectExpr(
        "*", f"array({', '.join(map(str, offsets))})[_part] AS _shift"
    )


def _add_group_offsets(sorted_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add offsets like `_add_global_offsets`, but per group and without collecting the counts."""
    # Wrap the group columns in a struct to make the join null-safe.
    keyed = sorted_df.withColumn("_group", F.struct(*group_cols))
    join_keys = ["_group", "_part"]
    stats = keyed.groupBy(*join_keys).agg(
        F.min("_row").alias("first"), F.count("*").alias("rows")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("_group").orderBy("_part")
    ) - F.col("rows")
    return keyed.join(
        stats.select(*join_keys, (preceding_rows - F.col("first")).alias("_shift")),
        join_keys,
    )
