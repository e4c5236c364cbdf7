"""Cross-document line deduplication using only native Spark expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sort_array,
    when,
    xxhash64,
)

from stationlake.llm.columns import (
    WHITESPACE,
    ascii_lower,
    document_key,
    split_lines,
    null_to_empty,
    with_lookup_columns,
    drop_positions,
)
from stationlake.operators.frames import with_columns_evaluated_once
from stationlake.sources.workspace import materialize


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_key_chars: int = 1
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents.

    Adds ``kept_text``, ``n_lines``, ``n_dropped`` and ``dropped_lines`` (zero-based positions).

    Lines are compared after trimming whitespace and lowercasing ASCII letters. Every occurrence of
    a common line is removed, provided its normalised form has at least ``min_key_chars`` code
    points. The remaining lines keep their original content and order.

    Null or empty text counts as one empty line. If all lines are removed, ``kept_text`` is empty.
    Rows with the same id (even null) and text count as one document, but all are returned.

    Aggregations and joins use only 128-bit hashes and positions. Text is shuffled at most once.
    """
    occurrences = materialize(_candidate_lines(docs, min_key_chars), "line-occurrences")
    common_hashes = (
        occurrences.groupBy("high", "low")
        .agg(count_distinct("key").alias("documents"))
        .filter(col("documents") >= min_documents)
    )
    dropped = (
        occurrences.join(
            materialize(common_hashes, "common-lines"), ["high", "low"], "left_semi"
        )
        .groupBy("key")
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )
    positions = col("dropped_lines")
    lines = split_lines("text")
    clean_text = array_join(drop_positions(lines, positions), "\n")
    return with_lookup_columns(
        docs, document_key(), materialize(dropped, "dropped-lines")
    ).withColumns(
        {
            "kept_text": when(positions.isNull(), null_to_empty("text")).otherwise(
                clean_text
            ),
            "n_lines": array_size(lines).cast("bigint"),
            "n_dropped": coalesce(array_size(positions), lit(0)).cast("bigint"),
            "dropped_lines": coalesce(positions, array()),
        }
    )


def _candidate_lines(docs: DataFrame, min_key_chars: int) -> DataFrame:
    """Return the document ``key``, ``position`` and hash of each line eligible for removal."""
    lines = docs.select(document_key().alias("key"), "text").select(
        "key", posexplode(split_lines("text")).alias("position", "line")
    )
    lines = with_columns_evaluated_once(
        lines, {"line": btrim(ascii_lower(col("line")), lit(WHITESPACE))}
    )
    return lines.filter(length("line") >= min_key_chars).select(
        "key",
        "position",
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
    )
