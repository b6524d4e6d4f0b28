"""Scratch storage for the intermediate tables of multi-step operators."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ratingscope.operators.skew import lookup_join, parallelism
from ratingscope.session import session_settings
from ratingscope.shipping import ship_package
from ratingscope.sources.filesystem import CreatedFolders
from ratingscope.sources.scratch import create_scratch_folder

# Shuffle files can be as large as the corpus and are not needed once a step is materialized.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


class Workspace:
    """Keeps tables in shared storage, so losing an executor recomputes at most one step.

    A step can run in sequential passes (waves), each shuffling about `wave_bytes`.
    """

    def __init__(self, spark: SparkSession, wave_bytes: float = math.inf):
        self._spark = spark
        self._wave_bytes = wave_bytes
        self._root = create_scratch_folder(spark)
        self._folders = CreatedFolders(spark)
        self._steps = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a Parquet table for the lifetime of the workspace."""
        self._steps += 1
        folder = f"{self._root}/{self._steps}"
        self._folders.create(folder)
        df.write.parquet(f"{folder}/table")
        return self._spark.read.schema(df.schema).parquet(f"{folder}/table")

    def waves_for(self, size: float) -> int:
        """Return the number of waves needed to shuffle `size` bytes."""
        return max(1, math.ceil(size / self._wave_bytes))

    def store_in_waves(
        self, part: Callable[[int, int], DataFrame], size: float
    ) -> DataFrame:
        """Materialize each `part(wave, num_waves)` in turn, limiting shuffle disk usage to one wave."""
        num_waves = self.waves_for(size)
        return reduce(
            DataFrame.union,
            (self.store(part(wave, num_waves)) for wave in range(num_waves)),
        )

    def join(
        self, facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join materialized `facts` to a `lookup` with one row per key, salting hot keys."""
        return lookup_join(facts, self.store(lookup), key, how, stored=True)

    def tasks_for(self, total: float, per_task: int) -> int:
        """Return a task count that uses the whole cluster and limits each task to about `per_task`."""
        return max(parallelism(self._spark), math.ceil(total / per_task))

    def clear(self) -> None:
        """Delete all tables stored in this workspace."""
        self._folders.remove_all_but([])


@contextmanager
def workspace(spark: SparkSession, wave_bytes: float = math.inf) -> Iterator[Workspace]:
    """Yield a workspace that is cleared on exit. Materialize any result that must outlive it."""
    ship_package(spark)
    work = Workspace(spark, wave_bytes)
    try:
        with session_settings(spark, _STEP_SETTINGS):
            yield work
    finally:
        work.clear()
