"""Shared conventions and helpers for operators on document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NULL_ID_RANK = 2**63 - 1


def sanitized_text() -> Column:
    """Return `text` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def document_rank() -> Column:
    """Return the document sort key: `doc_id` ascending, nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_RANK))


def nest_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `temp_cols`."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_cols.items())
    )


def unnest_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct. `result_cols` replace columns of the same name or are appended."""
    original_cols = [
        result_cols.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *original_cols, *(column.alias(name) for name, column in result_cols.items())
    )
