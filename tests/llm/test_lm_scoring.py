"""Tests for lattice scoring against a brute-force enumeration of all segmentations."""

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stationlake.llm import lattice, queries
from stationlake.llm.lattice import Vocabulary, read_piece_scores
from stationlake.llm.lm_scoring import score_documents
from stationlake.llm.tables import read_corpus_table, tokenizer_file
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_sorted_rows,
)

SCORES = {
    b" a": -1.0,
    b"ab": -1.5,
    b"a": -2.0,
    b"b": -2.5,
    b" ab": -3.0,
    "é".encode(): -4.0,
}
PIECES = [
    *SCORES,
    *(bytes([byte]) for byte in range(256) if bytes([byte]) not in SCORES),
]
PIECE_IDS = {piece: piece_id for piece_id, piece in enumerate(PIECES)}
VOCABULARY = Vocabulary.from_scores(SCORES)


def segmentations(word):
    data = f" {word}".encode()
    complete_paths = []
    stack = [(0, [])]
    while stack:
        start, path = stack.pop()
        complete_paths += [path] * (start == len(data))
        ends = [
            end
            for end in range(start + 1, min(start + 3, len(data)) + 1)
            if data[start:end] in PIECE_IDS
        ]
        stack += [(end, [*path, PIECE_IDS[data[start:end]]]) for end in ends]
    return complete_paths


def log_likelihood(word, weights):
    return np.logaddexp.reduce([weights[path].sum() for path in segmentations(word)])


def expected_piece_counts(word_counts, weights):
    piece_counts = np.zeros(len(PIECES))
    for word, count in word_counts.items():
        log_total = log_likelihood(word, weights)
        for path in segmentations(word):
            np.add.at(
                piece_counts, path, count * math.exp(weights[path].sum() - log_total)
            )
    return piece_counts


def reference_scores(rows, is_training):
    tokenized_docs = [
        samples.split_words(samples.ascii_lower(text)) for _, text in rows
    ]
    training_docs = [
        tokens
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if is_training(doc_id)
    ]
    word_counts = Counter(word for tokens in training_docs for word in tokens)
    eos_count = len(training_docs)
    piece_counts = VOCABULARY.prior * (word_counts.total() + 10)
    for _ in range(2):
        weights = np.log(piece_counts / (piece_counts.sum() + eos_count + 1))
        piece_counts = VOCABULARY.prior * 10 + expected_piece_counts(
            word_counts, weights
        )
    weights = np.log(
        np.append(piece_counts, eos_count + 1) / (piece_counts.sum() + eos_count + 1)
    )
    total_tokens = word_counts.total() + eos_count
    smoothed_total = total_tokens + 0.1 * (len(word_counts) + bool(eos_count) + 1)
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        frequencies = [*(word_counts[word] for word in tokens), eos_count]
        baseline_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
        score = (
            sum(log_likelihood(word, weights) for word in tokens) + weights[-1]
        ) / math.log(10)
        yield doc_id, not is_training(doc_id), len(frequencies), sum(
            map(bool, frequencies)
        ), total_tokens, baseline_score, score


def test_lattice_sums_over_all_segmentations():
    word_counts = {"ababab": 2, "a": 1, "éabé": 5, "zz": 3}
    words = pa.array(list(word_counts))
    weights = np.log(VOCABULARY.prior)
    assert lattice.log_likelihoods(words, VOCABULARY, weights) == pytest.approx(
        [log_likelihood(word, weights) for word in word_counts]
    )
    actual = lattice.expected_pieces(
        words, np.array(list(word_counts.values())), VOCABULARY, weights
    )
    assert actual == pytest.approx(expected_piece_counts(word_counts, weights))


def test_scores_multi_megabyte_word_with_bounded_memory():
    unit = "語abé"
    repeats = 400_000
    weights = np.log(VOCABULARY.prior)
    words = pa.array(["ab", unit * repeats, "ba"])
    single_score, double_score = (log_likelihood(unit * n, weights) for n in (1, 2))
    tracemalloc.start()
    try:
        actual = lattice.log_likelihoods(words, VOCABULARY, weights)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    long_word_score = single_score + (repeats - 1) * (double_score - single_score)
    short_word_scores = [log_likelihood(word, weights) for word in ("ab", "ba")]
    assert actual == pytest.approx(
        [short_word_scores[0], long_word_score, short_word_scores[1]], rel=1e-9
    )
    assert peak_bytes < 20 * words.nbytes


@pytest.mark.parametrize("common_words", [5, 10**9])
def test_edge_case_scores_match_reference_regardless_of_broadcast_size(
    spark, common_words
):
    rows = [
        (1, "AB abab\té ab"),
        (2, "ab ba"),
        (3, "ab unseen É"),
        (4, "ab a " * 3_000),
    ]
    rows += EDGE_CASE_DOCUMENTS[:9] + [(908, "x" * 3_000)]
    docs_df = samples.with_clashing_columns(documents(spark, rows), "held_out", "score")
    is_training = col("doc_id") % 3 != 0
    result_df = score_documents(
        docs_df, VOCABULARY, is_training, prior_pieces=10, common_words=common_words
    )
    expected = reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0
    )
    assert collect_sorted_rows(result_df) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_uses_vocabulary_prior_without_training_rows(spark):
    rows = [(1, "ab"), (2, None)]
    result_df = score_documents(
        documents(spark, rows), VOCABULARY, lit(False), prior_pieces=10
    )
    assert collect_sorted_rows(result_df) == [
        pytest.approx(row) for row in reference_scores(rows, lambda _: False)
    ]


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), VOCABULARY, lit(True)).count() == 0


def test_training_improves_held_out_likelihood(spark, small_dir):
    def get_score_per_token(scores_df):
        return (
            scores_df.filter("held_out")
            .agg(F.sum("score") / F.sum("n_tokens"))
            .first()[0]
        )

    trained_df = queries.lattice_lm_scores(spark, small_dir)
    vocabulary = Vocabulary.from_scores(
        read_piece_scores(tokenizer_file(queries.SCORING_VOCABULARY))
    )
    docs_df = read_corpus_table(spark, small_dir, "documents").join(
        trained_df, "doc_id"
    )
    untrained_df = score_documents(
        docs_df.filter("held_out"), vocabulary, lit(False), em_steps=0
    )
    assert get_score_per_token(untrained_df) + 1 < get_score_per_token(trained_df) < 0
