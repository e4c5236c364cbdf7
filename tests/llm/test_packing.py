"""Test tokenization against the tokenizer library and packing against a greedy reference."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stationlake.llm import queries
from stationlake.llm.packing import assemble_sequences, pack_sequences, plan_runs
from stationlake.llm.tables import read_corpus_table, tokenizer_file
from stationlake.llm.tokenization import Encoder, tokenize_in_pieces
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    sort_rows,
    prose,
    collect_sorted_rows,
    with_clashing_columns,
)


def reference_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidate_lengths := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            bins[-1].append(candidate_lengths[-1])
            large_lengths.remove(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def reference_pieces(rows, most):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, end in enumerate(range(len(ids), 0, -most)[::-1]):
            start = max(0, end - most)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def collect_sequence_lengths(packed_df):
    """Return the piece lengths in each sequence, asserting that the offsets are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return [sequences[sequence_id] for sequence_id in range(len(sequences))]


@settings(deadline=None, max_examples=400)
@given(st.integers(1, 30), st.data())
def test_histogram_plan_matches_greedy_reference(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    bins = defaultdict(list)
    for run in plan_runs(Counter(lengths), capacity):
        for piece_index in range(run.pieces):
            bins[run.first_sequence + piece_index // run.each].append(run.length)
    assert [bins[i] for i in range(len(bins))] == reference_packing(lengths, capacity)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    fragments = [
        *"    \n\n\t'sab1.é😀  　\x85\x1c\x00",
        "'ll",
        "<|endoftext|>",
        "the",
        "日本",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(8_000)
    ]
    blocks = Encoder(Path(tokenizer_file(name)).read_text("utf-8")).encode(
        pa.array(texts)
    )
    expected = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert pa.chunked_array(blocks).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_tokenization_preserves_doc_ids_across_blocks(spark):
    rows = [
        (doc_id, prose(20_000, doc_id) if doc_id % 3 else None) for doc_id in range(30)
    ]
    path = tokenizer_file(queries.PACKING_TOKENIZER)
    pieces = tokenize_in_pieces(documents(spark, rows).coalesce(1), path, 2, 5_000)
    assert collect_sorted_rows(pieces) == list(reference_pieces(rows, 5_000))


def test_query_packs_all_pieces_with_minimal_padding(spark, medium_dir):
    packed_df = queries.best_fit_packing(spark, medium_dir)
    docs = collect_sorted_rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    pieces = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(docs, 1024)
    ]
    assert collect_sorted_rows(packed_df.drop("sequence_id", "offset")) == pieces
    lengths = [piece[3] for piece in pieces]
    sequences = collect_sequence_lengths(packed_df)
    assert sequences == reference_packing(lengths, 1024)
    assert len(sequences) <= 1.01 * sum(lengths) / 1024


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [*EDGE_CASE_DOCUMENTS, *((size, " a" * size) for size in (98, 99, 100, 199))]
    docs = with_clashing_columns(documents(spark, rows), "length", "ids")
    pieces = tokenize_in_pieces(docs, tokenizer_file(queries.PACKING_TOKENIZER), 2, 100)
    packed_df = pack_sequences(with_clashing_columns(pieces, "offset"), 100, salts=4)
    expected = sort_rows(reference_pieces(rows, 100))
    assert collect_sorted_rows(packed_df, *pieces.columns) == expected
    assert collect_sequence_lengths(packed_df) == reference_packing(
        [piece[3] for piece in expected], 100
    )
    unpacked = [
        (doc_id, token_ids.tobytes())
        for ids, doc_ids, lengths in collect_sorted_rows(
            assemble_sequences(packed_df), "ids", "doc_ids", "lengths"
        )
        for doc_id, token_ids in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        )
    ]
    assert sort_rows(unpacked) == sort_rows((piece[0], piece[4]) for piece in expected)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_sequences(
            make_df(
                spark, [(1, 0, 5), (2, 0, length)], "doc_id long, piece int, length int"
            ),
            10,
        )


def test_empty_input_returns_no_sequences(spark):
    pieces = tokenize_in_pieces(
        documents(spark, []), tokenizer_file(queries.PACKING_TOKENIZER), 2, 8
    )
    assert pack_sequences(pieces, 8).count() == 0
