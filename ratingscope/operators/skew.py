"""Skew-resistant joins for data where one user, movie or request has a large share of the rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.sources.scratch import materialize
from ratingscope.sources.sizes import is_large, is_small, will_broadcast

MAX_HOT_KEYS = 256
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 100

_LIST_FAN_OUT = 10
_FIRST_TIER_RANKS = 16
_FILTER_WORDS = 1 << 19


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
    stored: bool = False,
    fan_out: int = 1,
) -> DataFrame:
    """Join `facts` of any size or skew to a `lookup` table with few rows per key.

    Unless already `stored`, the lookup is materialized first so that its actual size is known. If
    Spark will broadcast it, the facts are not shuffled. Otherwise the hot keys are salted.

    Hot key detection scans the key columns of `facts`; if that plan is expensive, pass its source
    table as `sample_from`. `fan_out` estimates the number of rows processed per fact row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    source = facts if sample_from is None else sample_from
    if is_small(source, fan_out):
        return facts.join(lookup, keys, how)
    lookup = (
        lookup if stored else materialize(lookup.hint("rebalance"), compressed=False)
    )
    if will_broadcast(lookup):
        return facts.join(lookup, keys, how)
    return salted_join(facts, lookup, keys, detect_hot_keys(source, keys), how)


def bloom_filter_by_key(df: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Keep rows whose `key` is in `wanted`, plus a few false positives, without shuffling `df`.

    `wanted` must have a single column of the same type as `key`. Each value sets three bits in one
    word of a Bloom filter, whose size is bounded regardless of the number of values.
    """
    word_index = F.pmod(F.shiftright("_hash", 32), F.lit(_FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, int((_hash >> {n}) & 63))" for n in (0, 6, 12))
    )
    hashes = wanted.select(F.xxhash64(*wanted.columns).alias("_hash"))
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    hashed = df.withColumn("_hash", F.xxhash64(key))
    return hashed.join(F.broadcast(bloom_filter), might_contain, "left_semi").drop(
        "_hash"
    )


def join_responses(
    requests: DataFrame,
    request_id: str,
    responses: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join each request to its response list on `join_keys`, which may be heavily skewed.

    Set `stored` to skip materializing responses that are only filtered from a materialized table.
    """
    repartitioned = repartition_for_fan_out(requests, request_id)
    return lookup_join(
        repartitioned,
        responses,
        join_keys,
        how,
        sample_from=requests,
        stored=stored,
        fan_out=_LIST_FAN_OUT,
    )


def join_top_n_responses(
    requests: DataFrame, request_id: str, responses: DataFrame, join_key: str
) -> DataFrame:
    """Join each request to the response rows whose `rank` is at most the request's `top_n`.

    Each request joins only the rank buckets it needs, so one with a large `top_n` adds no work for
    other requests with the same `join_key`.
    """
    bucketed_requests = requests.filter("top_n > 0").withColumn(
        "_tier", F.explode(rank_buckets_up_to("top_n"))
    )
    bucketed_responses = responses.withColumn("_tier", tier("rank"))
    joined = join_responses(
        bucketed_requests, request_id, bucketed_responses, [join_key, "_tier"]
    )
    return joined.filter("rank <= top_n").drop("_tier")


def tier(rank: str) -> Column:
    """Return the zero-based exponential bucket for `rank`: 1-16, 17-32, 33-64 and so on."""
    block_index = F.floor((F.col(rank) - 1) / _FIRST_TIER_RANKS)
    return F.when(block_index > 0, F.length(F.bin(block_index))).otherwise(0)


def rank_buckets_up_to(rank: str) -> Column:
    """Return the buckets that cover ranks 1 through `rank`."""
    return F.sequence(F.lit(0), tier(rank))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_counts: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys spread over several tasks, using `salt_counts` from `detect_hot_keys`.

    A hot key's lookup rows are replicated once per salt, and its fact rows are salted by source
    partition id. Unlike a row hash, this also distributes duplicate rows, and unlike a random
    salt, it is stable across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copied lookup rows")
    if not salt_counts:
        return facts.join(lookup, keys, how)

    key_hash = F.xxhash64(
        *(F.col(key).cast(facts.schema[key].dataType) for key in keys)
    )
    salt_count_map = F.create_map(
        *(F.lit(x) for entry in salt_counts.items() for x in entry)
    )
    num_salts = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    salted = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return salt counts by key hash for keys that would overload a shuffle partition.

    Sampling affects only how the join is partitioned, never its result.
    """
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.rollup("key").count().filter(F.col("count") >= MIN_SAMPLED_ROWS)
    top_counts = dict(counts.orderBy(F.desc("count")).limit(MAX_HOT_KEYS + 1).collect())
    rows_per_salt = top_counts.pop(None, 0) / (2 * parallelism(df.sparkSession))
    salt_counts = {
        key: math.ceil(num_rows / rows_per_salt) for key, num_rows in top_counts.items()
    }
    return {key: count for key, count in salt_counts.items() if count > 1}


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a large shuffle in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that multiplies the row count.

    Spark sizes tasks by input bytes, which yields far too few partitions when each row is about to
    expand into many.
    """
    spark = df.sparkSession
    num_partitions = (
        parallelism(spark) if is_large(df) else spark.sparkContext.defaultParallelism
    )
    return df.repartition(num_partitions, *keys)
