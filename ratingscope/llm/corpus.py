"""Corpus readers, and row keys that handle null or duplicate ids."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.sources.tables import get_table_path

_SIGN_BIT = -(1 << 63)
_NULL_ID_HEX = "01" + "00" * 8


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `embeddings` table: vec_id, embedding and label."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings"))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def row_key(row_id: Column, content: Column) -> Column:
    """Build a 16-byte row key that sorts by id (nulls last), then by a hash of `content`."""
    sortable_id = F.lpad(F.hex(row_id.cast("long").bitwiseXOR(_SIGN_BIT)), 18, "0")
    checksum = F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(content), 8)), 14, "0")
    return F.unhex(F.concat(F.coalesce(sortable_id, F.lit(_NULL_ID_HEX)), checksum))


def id_from_row_key(key: Column | str) -> Column:
    """Extract the original id from a `row_key`."""
    sortable_id = F.conv(F.hex(F.substring(key, 2, 8)), 16, -10).cast("long")
    return F.when(
        F.substring(key, 1, 1) == F.lit(b"\0"), sortable_id.bitwiseXOR(_SIGN_BIT)
    )


def doc_key() -> Column:
    """Build a document's `row_key` from its id and text."""
    return row_key(F.col("doc_id"), text_or_empty()).alias("doc_key")


def to_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's `doc_key` and its `text` as UTF-8 bytes."""
    return docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.select(F.sum(F.octet_length(text_or_empty()))).first()[0] or 0


def nest_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions with temporary columns."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unnest_row(nested_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo `nest_row` and add `new_columns`, replacing any existing columns of the same name."""
    # Compute new columns in a separate select so unnested columns cannot shadow temporary ones.
    projected_df = nested_df.select(
        "row", *(column.alias(name) for name, column in new_columns.items())
    )
    field_names = nested_df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    return projected_df.select(
        *(columns | {name: name for name in new_columns}).values()
    )
