"""Exactly-once upserts from a stream into plain Parquet directories."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratingscope.sources import filesystem
from ratingscope.sources.tables import empty_table

_COMMITTED = "_COMMITTED"
# Compact a part only once the newer parts add up to this fraction of its size.
_COMPACTION_RATIO = 0.5


class Part(NamedTuple):
    """The merged output of batches `first` through `last`, stored in directory number `slot`."""

    last: int
    first: int
    slot: int


class MergedTable:
    """A merge-on-read table that combines all committed micro-batches with `merge`.

    `merge` aggregates rows, e.g. to a sum or the latest value per key, and must give the same
    result however the rows are batched. Each batch writes only its own merged rows. Once there
    are `max_parts` parts, it also compacts the most recent ones, stopping at any part much larger
    than the newer parts combined. Amortized write cost thus scales with batch size, not table size.

    Writes are idempotent: a batch compacts only parts from earlier batches, and its output becomes
    visible only once committed, so it can safely be replayed after a failure. Parts rotate through
    a fixed set of slot directories, which does not grow across stream restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 8,
    ):
        if any(filesystem.glob_paths(spark, table_dir, "*-{changes,snapshot}")):
            raise ValueError(
                f"{table_dir} has one folder per batch; stream into a new folder"
            )
        self._spark = spark
        self._folder = table_dir
        self._max_parts = max_parts
        self._schema = StructType.fromDDL(schema)
        self._merge = lambda df: merge(df).select(*self._schema.names)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table. Intended as a `foreachBatch` callback."""
        parts = self._committed_parts()
        if any(part.last > batch_id for part in parts):
            raise ValueError(
                f"{self._folder} was filled by a stream with another checkpoint"
            )
        prior_parts = _get_active_parts(
            [part for part in parts if part.last < batch_id]
        )

        df = batch_df.select(*self._schema.names)
        first_id = batch_id
        if len(prior_parts) >= self._max_parts:
            to_compact = self._worth_folding(prior_parts)
            df = df.unionByName(self._scan(batch_df.sparkSession, to_compact))
            first_id = to_compact[-1].first
        path = self._path(self._slot_for(batch_id, parts, prior_parts))
        self._merge(df).write.mode("overwrite").parquet(path)
        filesystem.touch(self._spark, f"{path}/{_COMMITTED}-{first_id}-{batch_id}")

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        parts = self.parts()
        if not parts:
            return empty_table(self._spark, self._schema)
        df = self._scan(self._spark, parts)
        return df if len(parts) == 1 else self._merge(df)

    def parts(self) -> list[Part]:
        """Return the table's active parts, newest first."""
        return _get_active_parts(self._committed_parts())

    def _worth_folding(self, parts: list[Part]) -> list[Part]:
        sizes = [filesystem.size(self._spark, self._path(part.slot)) for part in parts]
        oversized_indices = (
            i
            for i in range(1, len(parts))
            if sum(sizes[:i]) < _COMPACTION_RATIO * sizes[i]
        )
        return parts[: next(oversized_indices, None)]

    def _slot_for(
        self, batch_id: int, parts: list[Part], active_parts: list[Part]
    ) -> int:
        """Return a replayed batch's existing slot, or else the least recently used free slot.

        Using the oldest slot reduces the risk of overwriting files that are still being read.
        """
        last_batch_by_slot = {part.slot: part.last for part in parts}
        free_slots = set(range(2 * self._max_parts + 1)) - {
            part.slot for part in active_parts
        }
        lru_slot = min(
            free_slots, key=lambda slot: (last_batch_by_slot.get(slot, -1), slot)
        )
        return next((part.slot for part in parts if part.last == batch_id), lru_slot)

    def _committed_parts(self) -> list[Part]:
        markers = filesystem.glob_paths(
            self._spark, self._folder, f"slot-*/{_COMMITTED}-*"
        )
        marker_fields = (
            "-".join(marker.split("/")[-2:]).split("-") for marker in markers
        )
        return [
            Part(int(last), int(first), int(slot))
            for _, slot, _, first, last in marker_fields
        ]

    def _scan(self, spark: SparkSession, parts: list[Part]) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            *(self._path(part.slot) for part in parts)
        )

    def _path(self, slot: int) -> str:
        return f"{self._folder}/slot-{slot}"


def _get_active_parts(parts: list[Part]) -> list[Part]:
    """Return the parts not superseded by compaction, newest first."""
    active_parts = []
    for part in sorted(parts, reverse=True):
        if not active_parts or part.last < active_parts[-1].first:
            active_parts.append(part)
    return active_parts
