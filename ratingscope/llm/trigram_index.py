"""An inverted index from trigrams to documents, built and searched with built-in Spark functions.

A posting list is a bitmap over document ids, stored as one 64-bit word per `shard` of 64
consecutive ids. This spreads frequent trigrams across all shards and turns intersection and union
of postings into bitwise operations. Rows with the same id share a bit, which can only add false
positives.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.corpus import text_or_empty
from ratingscope.llm.trigram_query import AllOf, Query, trigrams_in


def index_slot() -> tuple[Column, Column]:
    """Return a document's `shard` and `bit` columns, using a hash of the text if the id is null."""
    slot = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int")
    )
    return F.shiftright(slot, 6).alias("shard"), bit.alias("bit")


def build_index(docs: DataFrame) -> DataFrame:
    """Build `trigram`, `shard` and `postings` rows from the byte trigrams of the lowercased texts.

    Materialize the index for repeated searches. Otherwise a search aggregates only the queried
    trigrams, because Spark pushes the filter below the aggregation. Null and short texts produce
    no rows.
    """
    lowercased = docs.select(
        *index_slot(), F.lower(text_or_empty()).cast("binary").alias("bytes")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))
    trigram = F.substring("bytes", F.col("start"), 3).cast("string").alias("trigram")
    return (
        lowercased.withColumn("start", F.explode(starts))
        .filter(F.col("start") + 2 <= F.length("bytes"))
        .groupBy(trigram, "shard")
        .agg(F.bit_or("bit").alias("postings"))
    )


def search_index(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `shard` with a match and its `candidates`, one document bitmap per query.

    Every query must require at least one trigram.
    """
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    entries = F.collect_list(F.struct("trigram", "postings"))
    shards = index.filter(F.col("trigram").isin(query_trigrams)).groupBy("shard")
    candidates = F.array(*map(_evaluate_query_bitmap, queries)).cast("array<long>")
    return (
        shards.agg(F.map_from_entries(entries).alias("postings"))
        .select("shard", candidates.alias("candidates"))
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )


def _evaluate_query_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.col("postings")[query], F.lit(0))
    bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
    return reduce(
        lambda left, right: getattr(left, bitwise_op)(right),
        map(_evaluate_query_bitmap, query.parts),
    )
