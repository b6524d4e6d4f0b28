"""Frequent itemset and association rule mining for genres."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.operators.ranking import add_row_numbers, top_n_rows
from ratingscope.sources.scratch import checkpoint


def build_genre_baskets(stats: DataFrame) -> DataFrame:
    """Return one basket of distinct `items` per movie, empty if the movie has no genres."""
    items = F.coalesce(F.sort_array(F.array_distinct("genre_list")), F.array())
    return stats.select("movie_id", items.alias("items"))


@dataclass(frozen=True)
class GenrePatterns:
    """Frequent genre itemsets and association rules from a fitted FP-growth model."""

    model: FPGrowthModel

    @classmethod
    def mine(
        cls, baskets: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1
    ) -> Self:
        """Run FP-growth; both thresholds are inclusive."""
        baskets = checkpoint(baskets.select("items"))
        total = max(1, baskets.count())
        # Use exact arithmetic: in floating point, 7% of 100 exceeds 7 and would round up to 8.
        min_count = max(1, math.ceil(Fraction(str(min_support)) * total))
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / total, minConfidence=min_confidence
        )
        return cls(fp_growth.fit(baskets))

    def frequent_sets(self, n: int | None = None) -> DataFrame:
        """Return frequent itemsets ranked by `basket_count`, optionally limited to the top `n`."""
        itemsets = self.model.freqItemsets.select(
            _label("items").alias("genre_set"),
            F.size("items").alias("set_size"),
            F.col("freq").alias("basket_count"),
        )
        order = [F.desc("basket_count"), "genre_set"]
        return (
            add_row_numbers(itemsets, order)
            if n is None
            else top_n_rows(itemsets, order, n)
        )

    def rules(self) -> DataFrame:
        """Return single-consequent association rules with support, confidence and lift."""
        return self.model.associationRules.select(
            _label("antecedent").alias("antecedent"),
            _label("consequent").alias("consequent"),
            "support",
            "confidence",
            "lift",
        )


def build_rule_matrix(rules: DataFrame) -> DataFrame:
    """Return every antecedent-consequent pair, with null `confidence` where there is no rule.

    Consequents are frequent single genres, so their count is at most mean basket size / support.
    """
    rules = checkpoint(rules)
    consequents = rules.agg(F.collect_set("consequent")).scalar()
    confidence_map = F.map_from_entries(
        F.collect_list(F.struct("consequent", "confidence"))
    )
    return (
        rules.groupBy("antecedent")
        .agg(confidence_map.alias("cells"))
        .withColumn("consequents", consequents)
        .withColumn("consequent", F.explode("consequents"))
        .selectExpr("antecedent", "consequent", "cells[consequent] AS confidence")
    )


def _label(items_col: str) -> Column:
    return F.array_join(F.sort_array(items_col), "|")
