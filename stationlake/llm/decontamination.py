"""Benchmark decontamination using SimHash over sliding windows.

Every document window with the length of a benchmark passage is fingerprinted from its word bigrams.
Multi-index hashing finds all candidate passages within a Hamming radius, and candidates are
verified by exact weighted shingle similarity. Documents are scanned without a shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    array_size,
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh64_intdigest

from stationlake.llm.arrays import (
    TokenizedWords,
    from_string_buffers,
    split_words,
    to_string_buffers,
    iter_text_blocks,
)
from stationlake.llm.columns import (
    WORD_PATTERN,
    let,
    split_lines,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from stationlake.llm.hamming import HammingIndex, window_fingerprints
from stationlake.sources.workspace import materialize

_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": "int64",
            "similarity": "double",
            "n_words": "int32",
            "first_word": "int64",
        }
    )
)
_TEXT_BLOCK_BYTES = 2 << 20
_WINDOW_BATCH_SIZE = 16_384
_ASCII_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class _Passage(NamedTuple):
    item_id: int | None
    words: list[str]
    weights: list[float]


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    Words are lowercased runs of letters and digits. A passage is either a whole item or a line of
    at least ``min_line_words`` words that is unique to one item. Passages longer than
    ``max_passage_words`` are split into even chunks, and those shorter than a shingle never match.

    A window matches if its fingerprint is within ``radius`` bits of the passage's and it contains
    at least ``min_similarity`` of the passage's total shingle weight. Each shingle is weighted by
    the inverse of the number of items containing it, which downweights shared template text.

    At most ``passages_per_scan`` passages are broadcast at once; larger benchmarks need more scans.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    min_line_words: int = 13
    max_passage_words: int = 128
    passages_per_scan: int = 10_000

    def __post_init__(self) -> None:
        if not 2 <= self.shingle_words <= self.max_passage_words // 2:
            raise ValueError(
                "A shingle needs two words, and at most half of the longest passage."
            )


def flag_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``matches``, the best window per matched item in ``item_id`` order.

    Each match has ``item_id``, ``similarity``, ``first_word`` (zero-based) and ``n_words``. Items
    with identical words are reported under their smallest ID. Null or empty documents and items
    never match, and an empty benchmark flags nothing. Duplicate rows and rows with null IDs are
    flagged like any other row.
    """

    def summarise_matches(matches: Column) -> Column:
        def is_best_match(match: Column, i: Column) -> Column:
            next_match = get(matches, i + 1)
            return next_match.isNull() | ~next_match["item_id"].eqNullSafe(
                match["item_id"]
            )

        contaminated = (array_size(matches) > 0).alias("contaminated")
        return struct(contaminated, F.filter(matches, is_best_match).alias("matches"))

    matches_col = unique_column_name(docs_df, "copies")
    scanned_df = _with_passage_matches(docs_df, matches_col, benchmark_df, config)
    return with_struct_fields(
        scanned_df, let(sort_array(matches_col), summarise_matches)
    ).drop(matches_col)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving the input schema."""
    matches_col = unique_column_name(docs_df, "copies")
    scanned_df = _with_passage_matches(docs_df, matches_col, benchmark_df, config)
    return scanned_df.where(array_size(matches_col) == 0).drop(matches_col)


def benchmark_passages(
    benchmark_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Extract distinct benchmark passages as ``item_id``, ``words`` and shingle ``weights``."""

    def normalise_batch(texts: pa.Array) -> pa.Array:
        return _normalise(texts.cast(pa.string()))

    text_and_lines = array_prepend(split_lines("text"), null_to_empty("text"))
    texts_df = benchmark_df.select(
        "item_id", posexplode(text_and_lines).alias("line", "said"), "text"
    )
    normalise_udf = arrow_udf(normalise_batch, "string")
    texts_df = texts_df.select(
        "item_id",
        (col("line") == 0).alias("whole"),
        xxhash64("text").alias("item"),
        regexp_extract_all(normalise_udf("said"), lit(WORD_PATTERN), 0).alias("words"),
    )
    texts_df = materialize(texts_df, "benchmark-texts")
    n_words = array_size("words")
    texts_df = texts_df.where(n_words >= config.shingle_words)

    weights_df = (
        texts_df.where("whole")
        .select("item", explode(_shingles(config.shingle_words)).alias("shingle"))
        .groupBy("shingle")
        .agg((1 / count_distinct("item")).alias("weight"))
    )
    is_eligible_line = (n_words >= config.min_line_words) & (
        F.min("item") == F.max("item")
    )
    passages_df = (
        texts_df.groupBy("words")
        .agg(
            F.min(struct(~col("whole"), isnull("item_id"), "item_id")).alias("first"),
            (bool_or("whole") | is_eligible_line).alias("sought"),
        )
        .where("sought")
        .select(
            "first.item_id",
            explode(_split_evenly(config.max_passage_words)).alias("words"),
        )
    )
    passages_df = materialize(
        passages_df.withColumn("passage", monotonically_increasing_id()), "passages"
    )
    shingles = posexplode(_shingles(config.shingle_words)).alias("place", "shingle")
    ordered_weights = sort_array(collect_list(struct("place", "weight")))
    passage_weights_df = (
        passages_df.select("passage", shingles)
        .join(weights_df, "shingle")
        .groupBy("passage")
        .agg(ordered_weights["weight"].alias("weights"))
    )
    return passages_df.join(passage_weights_df, "passage").select(
        "item_id", "words", "weights"
    )


def _shingles(size: int) -> Column:
    starts = sequence(lit(1), greatest(array_size("words") - size + 1, lit(1)))
    return transform(
        starts, lambda start: array_join(F.slice("words", start, size), " ")
    )


def _split_evenly(most: int) -> Column:
    n_words = array_size("words")
    n_chunks = greatest(ceil(n_words / most), lit(1))

    def slice_chunk(chunk: Column) -> Column:
        start, end = (
            floor(bound * n_words / n_chunks).cast("int")
            for bound in (chunk - 1, chunk)
        )
        return F.slice("words", start + 1, end - start)

    return transform(sequence(lit(1), n_chunks), slice_chunk)


def _with_passage_matches(
    docs_df: DataFrame, output_col: str, benchmark_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Add an array column with one match for each benchmark passage found in the text."""
    # Sort by length so that each scan only has to check a few window sizes.
    passages_df = benchmark_passages(benchmark_df, config).orderBy(array_size("words"))
    passage_iter = map(tuple, passages_df.toLocalIterator(prefetchPartitions=True))
    batches = iter(lambda: list(islice(passage_iter, config.passages_per_scan)), [])
    docs_df = docs_df.withColumn(
        output_col, array().cast(from_arrow_type(_MATCHES_TYPE))
    )
    for batch_idx, batch in enumerate(batches):
        if batch_idx:
            docs_df = materialize(docs_df, "partly-searched")
        matches = _match_passages(
            docs_df.sparkSession.sparkContext.broadcast(batch), config
        )
        docs_df = docs_df.withColumn(output_col, concat(output_col, matches))
    return docs_df


def _match_passages(broadcast_passages: Broadcast, config: MatchConfig) -> Column:
    def search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = [_Passage(*passage) for passage in broadcast_passages.value]
        indexes = _index_by_size(passages, config.radius)
        # Pad with tokens that cannot occur in normalised text, so that a document slightly shorter
        # than the window can still match.
        n_padding_words = int((max(indexes) + 1) * (1 - config.min_similarity))
        padding = " ".join(f"#{i}" for i in range(n_padding_words))
        for batch in batches:
            matches = [[] for _ in range(len(batch))]
            for rows, texts in iter_text_blocks(batch, _TEXT_BLOCK_BYTES):
                words = split_words(
                    pc.binary_join_element_wise(_normalise(texts), padding, " ")
                )
                best_windows = _find_best_windows(words, indexes, passages, config)
                for (doc_idx, passage_idx), (similarity, start) in best_windows.items():
                    item_id, passage, _ = passages[passage_idx]
                    first_word = start - int(np.searchsorted(words.owners, doc_idx))
                    matches[rows.start + doc_idx].append(
                        (item_id, similarity, len(passage), first_word)
                    )
            yield pa.array(matches, _MATCHES_TYPE)

    return arrow_udf(search_batches, from_arrow_type(_MATCHES_TYPE))("text")


def _index_by_size(
    passages: Sequence[_Passage], radius: int
) -> dict[int, tuple[HammingIndex, list[int]]]:
    """Map each bigram count to a Hamming index of its passages and their input positions."""
    words = split_words(pa.array([" ".join(passage.words) for passage in passages]))
    starts = np.searchsorted(words.owners, np.arange(len(passages)))
    positions_by_size = defaultdict(list)
    for passage_idx, passage in enumerate(passages):
        positions_by_size[len(passage.words) - 1].append(passage_idx)
    return {
        size: (
            HammingIndex(fingerprints[starts[positions_by_size[size]]], radius),
            positions_by_size[size],
        )
        for size, fingerprints in window_fingerprints(
            _pair_hashes(words), max(positions_by_size)
        )
        if size in positions_by_size
    }


def _find_best_windows(
    words: TokenizedWords,
    indexes: dict[int, tuple[HammingIndex, list[int]]],
    passages: Sequence[_Passage],
    config: MatchConfig,
) -> dict[tuple[int, int], tuple[float, int]]:
    """Map each matching (document, passage) pair to its best window's similarity and start."""
    hashes = _pair_hashes(words)
    max_size = max(indexes)
    best_windows = {}
    for offset in range(0, len(hashes), _WINDOW_BATCH_SIZE):
        candidates = set()
        batch_hashes = hashes[offset : offset + _WINDOW_BATCH_SIZE + max_size - 1]
        for size, fingerprints in window_fingerprints(batch_hashes, max_size):
            if size in indexes:
                index, passage_positions = indexes[size]
                hits = index.search(fingerprints[:_WINDOW_BATCH_SIZE])
                candidates.update(
                    (offset + start, passage_positions[i]) for start, i in hits
                )
        for start, passage_idx in sorted(candidates):
            _, passage, weights = passages[passage_idx]
            end = start + len(passage)
            match_key = (int(words.owners[start]), passage_idx)
            best_similarity = best_windows.get(match_key, (0.0,))[0]
            if best_similarity < 1 and words.owners[end - 1] == match_key[0]:
                window = words.distinct.take(words.codes[start:end]).to_numpy(
                    zero_copy_only=False
                )
                similarity = _similarity(window, passage, weights, config.shingle_words)
                if similarity >= config.min_similarity and similarity > best_similarity:
                    best_windows[match_key] = similarity, start
    return best_windows


def _similarity(
    window: Sequence[str],
    passage: Sequence[str],
    weights: Sequence[float],
    shingle_words: int,
) -> float:
    """Return the weighted fraction of the passage's shingles in the window, counting duplicates."""

    def iter_shingles(words: Sequence[str]) -> Iterator[tuple[str, ...]]:
        return zip(*(words[offset:] for offset in range(shingle_words)))

    remaining_counts = Counter(iter_shingles(window))
    matched_weight = 0.0
    for shingle, weight in zip(iter_shingles(passage), weights):
        if remaining_counts.get(shingle):
            remaining_counts[shingle] -= 1
            matched_weight += weight
    return round(matched_weight / sum(weights), 12)


def _normalise(texts: pa.Array) -> pa.Array:
    """Lowercase text and replace all but letters, combining marks and digits with spaces."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    offsets, data = to_string_buffers(pc.replace_substring(texts, "ß", "ss"))
    normalised_bytes = data.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACE)
    return from_string_buffers(np.frombuffer(normalised_bytes, np.uint8), offsets)


def _pair_hashes(words: TokenizedWords) -> np.ndarray:
    """Compute a 64-bit hash of each word bigram."""
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary))[
        words.codes
    ]
    mixed = hashes[:-1] * _GOLDEN_RATIO + hashes[1:]
    mixed = (mixed ^ (mixed >> 32)) * _GOLDEN_RATIO
    return mixed ^ (mixed >> 32)
