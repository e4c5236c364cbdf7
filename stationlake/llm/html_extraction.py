"""Extract main text by diffing each page against its nearest neighbour on the same host.

Pages with adjacent paths tend to share a template, so their aligned lines are treated as
boilerplate. Pairing and alignment use line hashes; the text itself is shuffled at most once.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    lag,
    lead,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stationlake.llm.columns import (
    null_to_empty,
    unique_column_name,
    with_lookup_columns,
)
from stationlake.llm.html_lines import FURNITURE, PROSE, page_lines, parse_page_lines
from stationlake.operators.frames import get_first_per_key
from stationlake.sources.workspace import materialize

_URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)([^#]*)"
_TRACKING_PARAMETER = r"(?<=[?&])utm_[^&]*&?"


def extract_main_text(
    pages_df: DataFrame, trust_markup: bool = True, duplicate_threshold: float = 0.8
) -> DataFrame:
    """Add ``text``, ``neighbour_path`` and ``n_shared_lines`` to ``page_id``, ``url``, ``html``.

    Each page is paired with the previous or next page on its host in path order, whichever shares
    the longer path prefix. Their lines are aligned by longest common subsequence, and shared lines
    are removed. A neighbour containing more than ``duplicate_threshold`` of the page's text is
    likely a near-duplicate, so one with less overlap is preferred. Neighbours that contain all of
    the text or have the same normalised URL are never used.

    Diffing alone would keep adverts that vary between pages and remove sentences that two articles
    share. With ``trust_markup``, explicit markup overrides the diff in both cases.

    Null HTML yields empty text. A page with no neighbour, or no host in its URL, gets a null
    ``neighbour_path`` and is filtered by markup only. Duplicate rows are preserved.
    """
    key = struct(
        col("page_id").alias("id"),
        xxhash64(null_to_empty("url"), null_to_empty("html")).alias("content"),
    )
    compressed_col = unique_column_name(pages_df, "lines")
    deleted_col = unique_column_name(pages_df, "deleted")
    outlines_df = materialize(
        _build_page_outlines(pages_df, key, page_lines("html", trust_markup)),
        "page-outlines",
    )
    diffs_df = _diff_against_neighbours(
        outlines_df, duplicate_threshold
    ).withColumnRenamed("deleted", deleted_col)
    parsed_df = pages_df.withColumn(
        compressed_col, _compress_lines(col("html"), trust_markup)
    )
    joined_df = with_lookup_columns(
        parsed_df, key, materialize(diffs_df, "page-differences")
    )
    return joined_df.withColumns(
        {
            "text": _remaining_text(col(compressed_col), col(deleted_col)),
            "n_shared_lines": coalesce("n_shared_lines", lit(0)),
        }
    ).drop(compressed_col, deleted_col)


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of a longest common subsequence, using linear memory."""
    common = set(left).intersection(right)
    positions = [position for position, line in enumerate(left) if line in common]
    left, right = (
        [line for line in lines if line in common] for lines in (left, right)
    )
    if left == right:
        return positions
    return [positions[i] for i in _hirschberg_align(np.array(left), np.array(right))]


def _compress_lines(html: Column, trust_markup: bool) -> Column:
    """Compress a page's lines for the shuffle, replacing boilerplate with empty lines.

    Uses zlib because Spark's default shuffle codec compresses prose poorly.
    """

    def compress_page(page: pa.Scalar) -> bytes:
        lines = parse_page_lines(page.as_py() or "", trust_markup)
        text = "\n".join("" if zone == FURNITURE else line for line, zone in lines)
        return zlib.compress(text.encode(), level=4)

    def compress_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(compress_page, pages), pa.binary(), size=len(pages))

    return arrow_udf(compress_batch, "binary")(html)


def _remaining_text(compressed_lines: Column, deleted_positions: Column) -> Column:
    def rebuild_text(page: pa.Scalar, positions: pa.Scalar) -> str:
        lines = zlib.decompress(page.as_py()).decode().split("\n")
        for position in positions.as_py() or ():
            lines[position] = ""
        return "\n".join(filter(None, lines))

    def rebuild_batch(pages: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.array(
            map(rebuild_text, pages, positions), pa.string(), size=len(pages)
        )

    return arrow_udf(rebuild_batch, "string")(compressed_lines, deleted_positions)


def _build_page_outlines(pages_df: DataFrame, key: Column, lines: Column) -> DataFrame:
    """Return each page's host and path, and per-line hashes, lengths and prose flags.

    Boilerplate lines are given a length of zero.
    """
    host, path = (regexp_extract(null_to_empty("url"), _URL, group) for group in (1, 2))
    path = rtrim(regexp_replace(path, _TRACKING_PARAMETER, ""), lit("/?&"))

    def get_content_length(line: Column) -> Column:
        return when(line["zone"] == FURNITURE, 0).otherwise(length(line["text"]))

    parsed_df = pages_df.select(key, lower(host), path, explode(array(lines)))
    return parsed_df.toDF("key", "host", "path", "lines").select(
        "key",
        "host",
        "path",
        transform("lines", lambda line: xxhash64(line["text"])).alias("hashes"),
        transform("lines", get_content_length).alias("sizes"),
        transform("lines", lambda line: line["zone"] == PROSE).alias("prose"),
    )


def _diff_against_neighbours(
    outlines_df: DataFrame, duplicate_threshold: float
) -> DataFrame:
    """Return the selected neighbour and the ``deleted`` line positions for each page ``key``."""
    valid_df = outlines_df.filter((col("host") != "") & (array_size("hashes") > 0))
    url_cols = ["host", "path"]
    neighbours_df = (
        get_first_per_key(
            valid_df.select(*url_cols, "key", "hashes"), url_cols, ["key"]
        )
        .join(_adjacent_paths(valid_df.select(*url_cols).distinct()), url_cols)
        .selectExpr(
            "host", "adjacent AS path", "path AS neighbour_path", "hashes AS theirs"
        )
    )

    def align_batch(page_hashes: pa.Array, neighbour_hashes: pa.Array) -> pa.Array:
        pairs = (
            (a.values.to_numpy(), b.values.to_numpy())
            for a, b in zip(page_hashes, neighbour_hashes)
        )
        alignments = [
            longest_common_subsequence(a.tolist(), b.tolist()) for a, b in pairs
        ]
        return pa.array(alignments, pa.list_(pa.int32()))

    def sum_sizes(sizes: Column | str) -> Column:
        return aggregate(sizes, lit(0), lambda acc, size: acc + size)

    shared_positions = arrow_udf(align_batch, "array<int>")("hashes", "theirs")
    shared_size = sum_sizes(transform("shared", lambda i: col("sizes")[i]))
    char_matches = zip_with(
        F.split("path", ""), F.split("neighbour_path", ""), equal_null
    )
    first_mismatch = array_position(char_matches, False)
    candidates_df = (
        valid_df.join(neighbours_df, url_cols)
        .withColumn("shared", explode(array(shared_positions)))
        .withColumn("share", shared_size / greatest(sum_sizes("sizes"), lit(1)))
        .filter(col("share") < 1)
        .select(
            "key",
            struct(greatest("share", lit(duplicate_threshold)), -first_mismatch).alias(
                "rank"
            ),
            "neighbour_path",
            array_size("shared").cast("bigint").alias("n_shared_lines"),
            F.filter("shared", lambda i: ~col("prose")[i]).alias("deleted"),
        )
    )
    return get_first_per_key(candidates_df, ["key"], ["rank", "neighbour_path"]).drop(
        "rank"
    )


def _adjacent_paths(urls_df: DataFrame) -> DataFrame:
    """Pair each ``host`` and ``path`` with its previous and next ``adjacent`` path, one per row.

    URLs are range-partitioned, so a large host spans many partitions. Only the first and last path
    of each partition are exchanged to find neighbours across partition boundaries.
    """
    partitioned_df = urls_df.repartitionByRange("host", "path")
    paths_df = materialize(
        partitioned_df.withColumn("range", spark_partition_id()), "sorted-addresses"
    )
    host_window = Window.partitionBy("host").orderBy("range")
    boundaries_df = paths_df.groupBy("host", "range").agg(
        lag(F.max("path")).over(host_window).alias("before"),
        lead(F.min("path")).over(host_window).alias("after"),
    )
    boundary_paths_df = boundaries_df.select(
        "host", "range", explode(array_compact(array("before", "after"))).alias("path")
    )
    path_window = Window.partitionBy("host", "range").orderBy("path")
    return (
        paths_df.withColumn("own", lit(True))
        .unionByName(boundary_paths_df.withColumn("own", lit(False)))
        .withColumn(
            "around",
            array(lag("path").over(path_window), lead("path").over(path_window)),
        )
        .filter("own")
        .select("host", "path", explode(array_compact("around")).alias("adjacent"))
    )


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Align with Hirschberg's algorithm: halve ``left``, split ``right`` optimally and recurse."""
    if len(left) <= 1 or len(right) == 0:
        return [0] if len(left) and left[0] in right else []
    if np.array_equal(left, right):
        return list(range(len(left)))
    mid = len(left) // 2
    lcs_lengths = _lcs_prefix_lengths(left[:mid], right)
    lcs_lengths += _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = int(lcs_lengths.argmax())
    return _hirschberg_align(left[:mid], right[:split]) + [
        mid + i for i in _hirschberg_align(left[mid:], right[split:])
    ]


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common subsequence length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths
