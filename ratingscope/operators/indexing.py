"""Dense integer indices for sparse, 64-bit or string ids, stored as a distributed table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.ranking import add_row_numbers
from ratingscope.operators.skew import lookup_join


@dataclass(frozen=True)
class IdIndex:
    """Zero-based index of the ids in `column`, by descending rating count, then id as a string.

    `table` holds the id, its `rating_count` and its `dense_index`. It is materialized, so encoding
    and decoding are always consistent.
    """

    column: str
    table: DataFrame

    @classmethod
    def build(cls, ratings: DataFrame, column: str) -> Self:
        """Index the ids in one column of cleaned ratings."""
        counts = ratings.groupBy(column).agg(F.count("*").alias("rating_count"))
        order = [F.desc("rating_count"), F.col(column).cast("string")]
        return cls(column, add_row_numbers(counts, order, rank="dense_index", start=0))

    def encode(
        self, df: DataFrame, index_col: str, sample_from: DataFrame | None = None
    ) -> DataFrame:
        """Replace the id column with `index_col`, dropping rows with unseen ids."""
        lookup = self.table.select(self.column, F.col("dense_index").alias(index_col))
        joined = lookup_join(
            df, lookup, self.column, sample_from=sample_from, stored=True
        )
        return joined.select(
            *(index_col if name == self.column else name for name in df.columns)
        )

    def decode(self, df: DataFrame, index_col: str) -> DataFrame:
        """Replace `index_col` with the original ids."""
        lookup = self.table.select(self.column, F.col("dense_index").alias(index_col))
        joined = lookup_join(df, lookup, index_col, stored=True)
        return joined.select(
            *(self.column if name == index_col else name for name in df.columns)
        )
