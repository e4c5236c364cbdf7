"""Text column expressions and helpers for adding columns to DataFrames with arbitrary schemas."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    octet_length,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return split(null_to_empty(text), "\n", -1)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def drop_positions(items: Column, positions: Column) -> Column:
    """Remove array elements at zero-based ``positions`` in linear time; a no-op if that is null."""

    def drop_elements(array: Column) -> Column:
        keep_indices = array_except(
            transform(array, lambda _, position: position), positions
        )
        return when(positions.isNull(), array).otherwise(
            transform(keep_indices, lambda i: array[i])
        )

    return let(items, drop_elements)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced in a lambda."""
    return transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build a document key from ``doc_id`` and a text hash, to avoid shuffling the text itself.

    Rows with the same ID and hash are treated as one document. The key is a struct, so joins on it
    match even when the ID is null.
    """
    return struct(
        col("doc_id").alias("id"), xxhash64(null_to_empty("text")).alias("content")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, using ``explode`` so filters do not re-evaluate it."""
    struct_col = unique_column_name(df, "result")
    df = df.select("*", explode(F.array(struct_expr)).alias(struct_col))
    return _unpack_struct(df, struct_col)


def with_lookup_columns(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join the non-key columns of a lookup table, which must be unique on ``key``.

    Unmatched rows get nulls. The lookup table grows with the corpus, so it is never broadcast. A
    shuffle hash join avoids sorting the wide rows, and adaptive query execution splits skewed keys
    across tasks.
    """
    left_key, right_key, struct_col = (
        unique_column_name(df, base) for base in ("key", "match", "result")
    )
    values = struct(*(name for name in lookup_df.columns if name != "key"))
    lookup_df = lookup_df.select(
        col("key").alias(right_key), values.alias(struct_col)
    ).hint("shuffle_hash")
    joined_df = df.withColumn(left_key, join_key).join(
        lookup_df, col(left_key) == col(right_key), "left"
    )
    return _unpack_struct(joined_df.drop(left_key, right_key), struct_col)


def _unpack_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )
