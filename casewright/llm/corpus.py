"""Document table schema and key conventions shared by all corpus operators.

A document table has ``doc_id`` and ``text`` columns. Null text is treated as empty, and invalid UTF-8 bytes are
replaced with U+FFFD. Rows with the same ``doc_id`` and text are duplicates of one document and get the same
result. Rows with the same ``doc_id`` but different text are distinct documents. A null ``doc_id`` sorts last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from casewright.operators.sizing import broadcast_if_small

DOCUMENT_KEY = ("doc_id", "text_hash")


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which identify documents even when ids are duplicated or null."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def optional_text_column(docs: DataFrame, col_name: str) -> Column:
    """Return the column cast to string, or a null string column if it is missing."""
    return (col(col_name) if col_name in docs.columns else lit(None)).cast("string")


def to_keyed_documents(docs: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return ``(key, document)`` rows, nesting the original columns in a struct to avoid name collisions."""
    extra_key_cols = [
        optional_text_column(docs, name).alias(name) for name in extra_keys
    ]
    return docs.select(
        struct(*document_key_columns(), *extra_key_cols).alias("key"),
        struct("*").alias("document"),
    )


def join_document_results(
    keyed_docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``to_keyed_documents`` output to materialized results with the key fields and at most one row per key."""
    key_fields = keyed_docs.schema["key"].dataType.names
    return keyed_docs.join(
        broadcast_if_small(
            results.withColumn("key", struct(*key_fields)).drop(*key_fields)
        ),
        "key",
        how,
    )


def replace_document_text(joined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flatten ``document``, replacing its text with ``new_text`` and recomputing ``n_chars`` if present."""
    overrides = {
        "text": col("new_text"),
        "n_chars": coalesce(length("new_text"), lit(0)).cast("long"),
    }
    return joined_df.select(
        *[overrides.get(name, col("document")[name]).alias(name) for name in columns]
    )
