"""Deterministic hash-based sampling and splitting, independent of partitioning and row order.

`DataFrame.sample` and `randomSplit` depend on row position, so their results change with the
partitioning. Hashing each row's keys with the seed needs no shuffle or sort, is stable across task
retries, and prevents duplicate user-movie pairs from leaking between the train and test sets.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_MOVIE_KEYS = ("user_id", "movie_id")
SEED = 42

TRAIN_TEST_WEIGHTS = {"train": 0.8, "test": 0.2}
TRAIN_VALIDATION_TEST_WEIGHTS = {
    "train": 0.9 * 0.89,
    "validation": 0.9 * 0.11,
    "test": 0.1,
}


def in_sample(keys: Sequence[str], fraction: float, seed: int = SEED) -> Column:
    """Return a sample membership predicate, independent of any split with the same seed."""
    return _hash_to_uniform("sample", seed, keys) < fraction


def sample_rows(
    df: DataFrame,
    fraction: float,
    keys: Sequence[str] = USER_MOVIE_KEYS,
    seed: int = SEED,
) -> DataFrame:
    """Sample each distinct value of `keys` with probability `fraction`, keeping all its rows."""
    return df.filter(in_sample(keys, fraction, seed))


def sample_n_rows(df: DataFrame, n: int, key: str, seed: int = SEED) -> DataFrame:
    """Return `n` random rows, or all rows if there are fewer. `key` must be unique."""
    return df.orderBy(_hash_to_uniform("sample", seed, [key]), key).limit(n)


def assign_split(
    df: DataFrame,
    weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS,
    keys: Sequence[str] = USER_MOVIE_KEYS,
    seed: int = SEED,
) -> DataFrame:
    """Add a `split` column that assigns rows to named splits in proportion to `weights`."""
    scaled_hash = _hash_to_uniform("split", seed, keys) * sum(weights.values())
    *names, last_split = weights
    cases = (
        F.when(scaled_hash < bound, name)
        for name, bound in zip(names, accumulate(weights.values()))
    )
    return df.withColumn("split", F.coalesce(*cases, F.lit(last_split)))


def part(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows that `assign_split` assigned to any of `splits`."""
    return df.filter(F.col("split").isin(*splits))


def count_rows_per_split(df: DataFrame, weights: Mapping[str, float]) -> dict[str, int]:
    """Count the rows in each split, including empty splits."""
    return dict.fromkeys(weights, 0) | dict(df.groupBy("split").count().collect())


def _hash_to_uniform(namespace: str, seed: int, keys: Sequence[str]) -> Column:
    """Map `keys` to a uniform value in [0, 1) using the top 53 bits of a hash."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys), 11
    ) / float(1 << 53)
