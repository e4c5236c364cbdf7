"""Language model scoring, marginalised over all subword segmentations of a text.

The unigram model draws pieces independently from an existing vocabulary until it draws the end
token. Pieces never span words, so a document's lattice is the concatenation of its word lattices
and the forward algorithm runs once per distinct word in the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
)

from stationlake.llm.arrays import split_words, iter_text_blocks
from stationlake.llm.lattice import Vocabulary, expected_pieces, log_likelihoods
from stationlake.sources.workspace import materialize

END = ""
COMMON_WORD_BYTES = 32
_TEXT_BLOCK_BYTES = 4 << 20
_SUM_COLUMNS = ("n_known", "base_score", "score")


class _Totals(NamedTuple):
    tokens: int
    distinct: int
    ends: int


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    training: Column,
    em_steps: int = 2,
    prior_pieces: float = 10_000.0,
    smoothing: float = 0.1,
    common_words: int = 2_000_000,
) -> DataFrame:
    """Fit the model on rows where ``training`` is true, then score every row.

    Each text is tokenized into ASCII-lowercased words plus an end token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and two
    log10 probabilities: ``score`` from the lattice, and ``base_score`` from a word-count baseline
    with additive ``smoothing``.

    Piece weights are initialised from the vocabulary's prior and re-estimated on all training words
    for ``em_steps`` EM iterations. The prior contributes ``prior_pieces`` pseudo-counts in total.

    Null or empty text has only the end token, and long words are never truncated. Rows where
    ``training`` is null are held out. Duplicate rows are each counted and returned. With no
    training rows, the prior weights are used.

    Only short words with a relative frequency of at least ``1 / common_words`` are broadcast, which
    caps the broadcast at ``common_words`` words. The rest are joined, so only long words can be
    frequent join keys.
    """
    texts = docs.select(
        "doc_id", "text", (~coalesce(training, lit(False))).alias("held_out")
    )
    counts = texts.drop("doc_id").mapInArrow(_count_tokens, "word string, count bigint")
    counts = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    totals = _compute_totals(counts)
    weights = _fit_weights(counts, totals, vocabulary, em_steps, prior_pieces)
    lexicon = materialize(
        _build_lexicon(counts, totals, vocabulary, weights, smoothing), "lexicon"
    )
    scored = _sum_over_tokens(
        texts, lexicon, max(1, math.ceil(totals.tokens / common_words))
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        col("n_known").cast("bigint"),
        lit(totals.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _compute_totals(counts: DataFrame) -> _Totals:
    count = col("count")
    aggregates = (
        F.sum(count),
        count_if(count > 0),
        F.sum(when(col("word") == END, count)),
    )
    return _Totals(*(value or 0 for value in counts.agg(*aggregates).first()))


def _fit_weights(
    counts: DataFrame,
    totals: _Totals,
    vocabulary: Vocabulary,
    em_steps: int,
    prior_pieces: float,
) -> np.ndarray:
    """Estimate each piece's natural log probability with EM. The last entry is the end token."""

    def to_log_probs(piece_counts: np.ndarray) -> np.ndarray:
        piece_counts = np.append(piece_counts, totals.ends + 1)
        return np.log(piece_counts / piece_counts.sum())

    train_words = counts.filter((col("count") > 0) & (col("word") != END))
    weights = to_log_probs(
        vocabulary.prior * (totals.tokens - totals.ends + prior_pieces)
    )
    for _ in range(em_steps):
        e_step = partial(_expected_piece_counts, vocabulary=vocabulary, weights=weights)
        expected = train_words.mapInArrow(e_step, "piece bigint, uses double")
        expected = expected.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        piece_counts = vocabulary.prior * prior_pieces
        piece_counts[expected["piece"].to_numpy()] += expected["uses"].to_numpy()
        weights = to_log_probs(piece_counts)
    return weights


def _build_lexicon(
    counts: DataFrame,
    totals: _Totals,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    smoothing: float,
) -> DataFrame:
    """Build a lookup table of each token's per-occurrence contribution to ``_SUM_COLUMNS``."""

    def log10_likelihoods(words: pa.Array) -> pa.Array:
        return pa.array(log_likelihoods(words, vocabulary, weights) / math.log(10))

    word, count = col("word"), col("count")
    word_score = arrow_udf(log10_likelihoods, "double")(word)
    smoothed_total = totals.tokens + smoothing * (totals.distinct + 1)
    return counts.withColumns(
        {
            "n_known": (count > 0).cast("double"),
            "base_score": log10((count + smoothing) / smoothed_total),
            "score": when(word == END, float(weights[-1] / math.log(10))).otherwise(
                word_score
            ),
        }
    )


def _sum_over_tokens(
    texts: DataFrame, lexicon: DataFrame, min_common_count: int
) -> DataFrame:
    is_common = (col("count") >= min_common_count) & (
        octet_length("word") <= COMMON_WORD_BYTES
    )
    is_common |= col("word") == END
    common = (
        lexicon.filter(is_common)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    score_common = partial(
        _score_common_words, common=texts.sparkSession.sparkContext.broadcast(common)
    )
    sums_ddl = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    schema = f"{texts.drop('text').schema.toDDL()}, n_tokens bigint, {sums_ddl}, rare array<string>"
    common_sums = texts.mapInArrow(score_common, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    common_sums = materialize(common_sums, "common-word-sums")
    rare_sums = (
        common_sums.select("row", explode("rare").alias("word"))
        .join(lexicon.filter(~is_common), "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS))
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0.0)) for name in _SUM_COLUMNS
    }
    return common_sums.join(rare_sums, "row", "left").withColumns(totals)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct tokens with their training counts, which may be zero."""
    for batch in batches:
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        for rows, texts in iter_text_blocks(batch["text"], _TEXT_BLOCK_BYTES):
            words = split_words(pc.ascii_lower(texts))
            train_codes = words.codes[is_training[rows][words.owners]]
            counts = np.bincount(train_codes, minlength=len(words.distinct))
            tokens = pa.concat_arrays([words.distinct, pa.array([END])])
            yield pa.record_batch(
                {"word": tokens, "count": np.append(counts, is_training[rows].sum())}
            )


def _expected_piece_counts(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(weights))
    for batch in batches:
        counts += expected_pieces(
            batch["word"], batch["count"].to_numpy(), vocabulary, weights
        )
    piece_ids = np.flatnonzero(counts)
    yield pa.record_batch({"piece": piece_ids, "uses": counts[piece_ids]})


def _score_common_words(
    batches: Iterator[pa.RecordBatch], common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of each text's common words and end token, and list the rest in ``rare``."""
    lookup = common.value
    for batch in batches:
        end_index = pc.index(lookup["word"], END).as_py()
        for rows, texts in iter_text_blocks(batch["text"], _TEXT_BLOCK_BYTES):
            words = split_words(pc.ascii_lower(texts))
            sum_by_doc = partial(np.bincount, minlength=len(texts))
            lookup_indices = (
                pc.index_in(words.distinct, lookup["word"])
                .fill_null(-1)
                .to_numpy()[words.codes]
            )
            is_rare = lookup_indices < 0
            doc_indices = words.owners[~is_rare]
            lookup_indices = lookup_indices[~is_rare]
            result = {name: batch[name][rows] for name in ("doc_id", "held_out")}
            result["n_tokens"] = sum_by_doc(words.owners) + 1
            for name in _SUM_COLUMNS:
                values = lookup[name].to_numpy()
                result[name] = (
                    sum_by_doc(doc_indices, values[lookup_indices]) + values[end_index]
                )
            offsets = np.append(0, np.cumsum(sum_by_doc(words.owners[is_rare]))).astype(
                np.int32
            )
            result["rare"] = pa.ListArray.from_arrays(
                offsets, words.distinct.take(words.codes[is_rare])
            )
            yield pa.record_batch(result)
