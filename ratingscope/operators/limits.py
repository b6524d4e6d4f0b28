"""Size limits for broadcasts and individual tasks."""

import math
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SizeThresholds:
    """Thresholds for partitioning work or switching strategy. They never cause dropped rows."""

    broadcast_numbers: int = 16_000_000
    """Maximum number of elements to broadcast, summed over all movie vectors."""

    block_numbers: int = 1_000_000
    """Number of elements per block of a tiled search, or in the equations of a movie group."""

    scores_per_task: int = 2_000_000_000
    """Number of query-item scores computed per search task."""

    block_ratings: int = 2_000_000
    """Number of ratings per factorisation task."""

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        """Load thresholds from the `spark.ratingscope.<field>` session config, with defaults."""
        conf_values = (
            spark.conf.get(f"spark.ratingscope.{f.name}", str(f.default))
            for f in fields(cls)
        )
        return cls(*map(int, conf_values))

    @property
    def broadcast_bytes(self) -> int:
        """Maximum catalogue size to broadcast, in bytes: half the size allowed for vectors."""
        return 2 * self.broadcast_numbers

    def blocks(self, num_vectors: int, width: int) -> int:
        """Return the number of blocks needed for `num_vectors` vectors of dimension `width`."""
        return math.ceil(num_vectors * width / self.block_numbers)

    def tasks(self, spark: SparkSession, num_scores: int) -> int:
        """Derive a search's task count from `num_scores`, a far better cost estimate than bytes."""
        return max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_scores / self.scores_per_task),
        )
