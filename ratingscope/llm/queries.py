"""Predefined corpus queries. Each takes `(spark, data_dir)` and runs over a full table.

Where an operator returns full texts or long arrays, its query reports their sizes and digests
instead, so that runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.llm.byte_pairs import BytePairCodec, ids_to_bytes
from ratingscope.llm.corpus import (
    read_documents,
    read_embeddings,
    resolve_tokenizer_path,
    text_or_empty,
)
from ratingscope.llm.embedding_dedup import EmbeddingDedup
from ratingscope.llm.jaccard_join import JaccardJoin
from ratingscope.llm.language_id import fit_language_model
from ratingscope.llm.packing import pack_documents
from ratingscope.llm.personal_data import find_personal_data
from ratingscope.llm.secret_scan import GENERIC_RULES, find_secrets
from ratingscope.llm.suffix_dedup import SuffixDedup
from ratingscope.llm.workspace import workspace
from ratingscope.sources.scratch import materialize


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).components(
        read_documents(spark, data_dir)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    docs = read_documents(spark, data_dir)
    return pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), with_ids=False
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training.

    Documents with a null id are never held out.
    """
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity >= 0.9."""
    return EmbeddingDedup(min_cosine=0.9).components(read_embeddings(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data spans, with counts for the four most common kinds."""
    detections = find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(
        detections, "personal_data", ["email", "ip", "card", "phone"]
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each text duplicates earlier 100-byte substrings, and hash the rest."""
    size = F.octet_length(text_or_empty()).cast("long")
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    marked = SuffixDedup(min_bytes=100).mark(docs)
    return marked.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, reporting its token count and digests of ids and bytes."""
    codec = BytePairCodec.from_rank_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    little_endian = [token.to_bytes(4, "little") for token in range(len(codec.pieces))]
    digests = codec.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_to_bytes("ids", little_endian), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
    # Materializing in a workspace processes the texts in small batches, saving executor memory.
    with workspace(spark):
        return materialize(digests)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts for the generic kinds."""
    detections = find_secrets(read_documents(spark, data_dir))
    return _build_span_report(
        detections, "secrets", [rule.kind for rule in GENERIC_RULES]
    )


def _build_span_report(
    detections: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return a count for each of `base_kinds`, a digest of their spans, and a list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    )
