"""Near-duplicate detection with SimHash, using a grid range join on segment bit counts.

A fingerprint is split into segments and mapped to the point whose coordinates are their bit counts.
Flipping a bit moves that point by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints. The axes are assigned to bands
round-robin. Points within distance ``d`` differ in at most ``d`` bands, so they share a unit cell
in at least one of the grids that omit ``d`` bands. Candidate pairs in the same cell are filtered by
the lower bound and then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stationlake.llm.columns import document_key, null_to_empty, unique_column_name
from stationlake.operators.components import connected_components, find_roots
from stationlake.operators.frames import lookup_join
from stationlake.sources.workspace import materialize

HASH_SEED = 42


@dataclass(frozen=True)
class GridConfig:
    """Tuning parameters for the range join. They affect performance, never the result.

    More ``spare_bands`` give more grids with sparser cells: at distance 3, three give 20 grids and
    five give 56. A cell with more than ``stripe_rows`` fingerprints is split across several tasks.
    """

    segment_bits: int = 2
    spare_bands: int = 3
    stripe_rows: int = 1024

    def masks(self, distance: int) -> list[int]:
        """Return a signed 64-bit mask per grid that selects the segments used as its axes."""
        shifts = range(0, 64, self.segment_bits)
        num_bands = distance + self.spare_bands
        if 64 % self.segment_bits or not 0 <= distance < num_bands <= len(shifts):
            raise ValueError(f"{self} cannot search within {distance} bits.")
        segment_mask = (1 << self.segment_bits) - 1
        bands = [
            sum(segment_mask << shift for shift in shifts[band::num_bands])
            for band in range(num_bands)
        ]
        masks = (
            sum(grid_bands) for grid_bands in combinations(bands, self.spare_bands)
        )
        return [mask - (mask >> 63 << 64) for mask in masks]


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined by spaces and
    hashed with XXH64. A bit is set if more than half of the hashes have it. A text with fewer words
    forms one shingle, and a null text or one without words has the fingerprint zero.
    """
    simhash = partial(_fingerprint, shingle_words=shingle_words)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py()) for text in texts), pa.int64(), size=len(texts)
        )

    return arrow_udf(compute_fingerprints, "bigint")(null_to_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    grids: GridConfig = GridConfig(),
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Texts without words are grouped like any other.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null.
    """
    fingerprints, groups = _groups(docs, shingle_words, max_distance, grids)
    return fingerprints.join(groups.drop("key"), "fingerprint").select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    grids: GridConfig = GridConfig(),
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: the one with the smallest id.

    Ties on the id are broken by content hashes. The columns are unchanged.
    """
    _, groups = _groups(docs, shingle_words, max_distance, grids)
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    # Casting both join keys to string makes their types match, so the join reuses the window's shuffle.
    representatives = groups.filter("key = leader").select(
        col("key").cast("string").alias(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(struct("*").cast("string"))
    )
    return (
        docs.withColumn(key_col, document_key().cast("string"))
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(representatives.hint("shuffle_hash"), key_col)
        .drop(key_col, row_number_col)
    )


def spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, grids: GridConfig = GridConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` that span each near-duplicate group of distinct ``fingerprint`` values.

    Tasks reduce their verified pairs to a spanning forest, so output stays linear for dense groups.
    """
    points = fingerprints.withColumn(
        "point", _segment_counts(col("fingerprint"), grids.segment_bits)
    )
    cells = points.withColumn("axes", explode(lit(grids.masks(max_distance)))).select(
        "fingerprint", "point", xxhash64("axes", expr("point & axes")).alias("cell")
    )
    stripe_counts = cells.groupBy("cell").agg(
        ceil(count("*") / grids.stripe_rows).alias("stripes")
    )
    skewed_cells = materialize(stripe_counts.filter("stripes > 1"), "crowded-cells")

    # Salt skewed cells into stripes and compare each pair of stripes in its own tile.
    num_stripes = coalesce("stripes", lit(1))
    stripe = pmod(xxhash64("fingerprint"), num_stripes)
    tile = xxhash64("cell", least(stripe, "other"), greatest(stripe, "other"))
    tiles = (
        cells.join(skewed_cells, "cell", "left")
        .withColumn("other", explode(sequence(lit(0), num_stripes - 1)))
        .select(tile.alias("tile"), "point", "fingerprint")
    )
    find_edges = partial(_find_edges_in_tiles, max_distance=max_distance)
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(find_edges, "a bigint, b bigint")


def _groups(
    docs: DataFrame, shingle_words: int, max_distance: int, grids: GridConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's first ``key`` and group ``leader``."""
    fingerprints = docs.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    min_key = F.min(struct(isnull("key.id"), "key"))["key"]
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(min_key.alias("key")), "distinct-prints"
    )

    # Materialize the edges so that no task chains two Python workers, which would then linger.
    edges = spanning_edges(nodes.select("fingerprint"), max_distance, grids)
    edges = materialize(edges, "print-links")
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected_nodes = materialize(
        nodes.join(components, "fingerprint"), "linked-prints"
    )
    representatives = connected_nodes.groupBy("component").agg(min_key.alias("leader"))
    assignments = lookup_join(connected_nodes, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    groups = nodes.join(assignments, "fingerprint", "left")
    groups = groups.withColumn("leader", coalesce("leader", "key"))
    return fingerprints, materialize(groups, "print-groups")


def _segment_counts(bits: Column, segment_bits: int) -> Column:
    """Encode each segment's bit count in unary, so Manhattan distance is the bit count of an XOR."""

    def encode_segment(shift: int) -> Column:
        segment = shiftrightunsigned(bits, shift).bitwiseAND((1 << segment_bits) - 1)
        unary = (
            call_function("shiftleft", lit(1).cast("bigint"), bit_count(segment)) - 1
        )
        return shiftleft(unary, shift)

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_segment, range(0, 64, segment_bits))
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row with the preceding rows in its tile, which may begin in an earlier batch."""
    carryover = np.empty((3, 0), np.uint64)
    for batch in batches:
        batch_rows = np.stack([column.to_numpy() for column in batch.columns]).view(
            np.uint64
        )
        rows = np.concatenate([carryover, batch_rows], axis=1)
        tiles, points, fingerprints = rows
        indices = np.arange(carryover.shape[1], len(tiles))
        lag = 0
        edges = []
        while len(indices):
            lag += 1
            indices = indices[
                (indices >= lag) & (tiles[indices] == tiles[indices - lag])
            ]
            matches = indices[
                np.bitwise_count(points[indices] ^ points[indices - lag])
                <= max_distance
            ]
            matches = matches[
                np.bitwise_count(fingerprints[matches] ^ fingerprints[matches - lag])
                <= max_distance
            ]
            edges.append(
                np.column_stack([fingerprints[matches], fingerprints[matches - lag]])
            )
        carryover = rows[:, tiles == tiles[-1]]
        nodes, roots = find_roots(np.concatenate(edges).view(np.int64))
        yield pa.record_batch(
            [nodes[nodes != roots], roots[nodes != roots]], ["a", "b"]
        )
