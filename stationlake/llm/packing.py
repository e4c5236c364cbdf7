"""Bin packing into fixed-length sequences: pair large pieces, then best-fit the small ones.

Pieces of equal length are interchangeable, so the plan is computed from a length histogram whose
size depends only on the capacity. Spark then ranks the pieces within each length and maps each rank
to a sequence and offset. The result is equivalent to a single greedy pass over the entire corpus.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationlake.llm.columns import unique_column_name
from stationlake.sources.workspace import materialize


class PackingRun(NamedTuple):
    """A rank range of one length assigned to consecutive sequences, ``each`` pieces at a time."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    each: int
    offset: int


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    order_by: Sequence[str] = ("doc_id", "piece"),
    salts: int = 1024,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Raises ``ValueError`` if
    any ``length`` is null or outside ``[1, capacity]``. Duplicate rows are each packed, and empty
    input produces no sequences.

    The ``order_by`` columns, which may contain nulls, break ties between pieces of equal length so
    the result is independent of partitioning. Each length is ranked in ``salts`` salt buckets.
    """
    pieces = materialize(pieces, "pieces")
    length = col("length")
    valid_length = when(length.between(1, capacity), length)
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    rank_col = unique_column_name(pieces, "rank")
    run_col = unique_column_name(pieces, "run")
    run_type = pa.struct(dict.fromkeys(PackingRun._fields, pa.int64()))
    runs = pa.table(
        {run_col: pa.array(map(tuple, plan_runs(histogram, capacity)), run_type)}
    )
    runs = broadcast(pieces.sparkSession.createDataFrame(runs))
    run = col(run_col)
    rank_in_run = col(rank_col) - col(run_col)["first_rank"]
    join_condition = (
        (length == run["length"]) & (rank_in_run >= 0) & (rank_in_run < run["pieces"])
    )
    assigned = _rank_within_length(pieces, rank_col, order_by, salts).join(
        runs, join_condition
    )
    return assigned.withColumns(
        {
            "sequence_id": run["first_sequence"]
            + call_function("div", rank_in_run, run["each"]),
            "offset": run["offset"] + rank_in_run % run["each"] * length,
        }
    ).drop(rank_col, run_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def plan_runs(histogram: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Compute a packing plan from a histogram of piece lengths.

    A sequence holds at most two pieces longer than a third of its capacity, so these are paired
    first, in descending length, each with the longest other one that fits. The remaining pieces are
    packed with best-fit decreasing.

    Sequences with identical contents are processed as one group. Each length adds at most three
    groups, and each group has fewer than ``sqrt(2 * capacity)`` distinct lengths, which bounds the
    number of runs.
    """
    remaining = Counter(histogram)
    runs = []
    gaps = []
    next_id = 0

    def add_run(length: int, first_id: int, n_seqs: int, per_seq: int, gap: int) -> int:
        rank = histogram[length] - remaining[length]
        runs.append(
            PackingRun(
                length, rank, n_seqs * per_seq, first_id, per_seq, capacity - gap
            )
        )
        remaining[length] -= n_seqs * per_seq
        return gap - per_seq * length

    large = sorted(length for length in histogram if 3 * length > capacity)
    while large:
        longest = large[-1]
        if remaining[longest] == 1:
            large.pop()
        n_fitting = bisect_right(large, capacity - longest)
        pair = Counter([longest, *large[max(n_fitting - 1, 0) : n_fitting]])
        n_seqs, gap = (
            min(remaining[length] // per_seq for length, per_seq in pair.items()),
            capacity,
        )
        for length, per_seq in pair.items():
            gap = add_run(length, next_id, n_seqs, per_seq, gap)
            if not remaining[length]:
                del large[bisect_left(large, length) : bisect_right(large, length)]
        insort(gaps, (gap, next_id, n_seqs))
        next_id += n_seqs

    gaps.append((capacity, next_id, remaining.total()))
    for length in sorted(+remaining, reverse=True):
        while remaining[length]:
            gap, first_id, n_available = gaps.pop(bisect_left(gaps, (length,)))
            per_seq = min(gap // length, remaining[length])
            n_seqs = min(n_available, remaining[length] // per_seq)
            insort(
                gaps,
                (add_run(length, first_id, n_seqs, per_seq, gap), first_id, n_seqs),
            )
            if n_seqs < n_available:
                insort(gaps, (gap, first_id + n_seqs, n_available - n_seqs))
    return runs


def _rank_within_length(
    pieces: DataFrame, rank_col: str, order_by: Sequence[str], salts: int
) -> DataFrame:
    """Add a zero-based rank within each length, salting to avoid skew on common lengths."""
    bucket_col = unique_column_name(pieces, "group")
    start_col = unique_column_name(pieces, "before")
    salt = pmod(xxhash64(*order_by), lit(salts))
    salted = pieces.withColumn(bucket_col, col("length").cast("bigint") * salts + salt)
    window = Window.partitionBy("length").orderBy(bucket_col)
    sizes = salted.groupBy("length", bucket_col).count()
    starts = sizes.select(
        bucket_col, (F.sum("count").over(window) - col("count")).alias(start_col)
    )
    local_rank = (
        row_number().over(Window.partitionBy(bucket_col).orderBy(*order_by)) - 1
    )
    return (
        salted.join(starts, bucket_col)
        .withColumn(rank_col, col(start_col) + local_rank)
        .drop(bucket_col, start_col)
    )
