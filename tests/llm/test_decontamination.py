"""Tests for benchmark decontamination.

Window fingerprints and the Hamming index are checked against brute force. Detection is checked
by inserting synthetic benchmark items into documents.
"""

import numpy as np
import pytest

from stationlake.llm import queries
from stationlake.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contamination,
)
from stationlake.llm.hamming import HammingIndex, window_fingerprints
from stationlake.llm.tables import read_corpus_table
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    sort_rows,
    prose,
    collect_sorted_rows,
    words,
)


def make_items_df(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def collect_matched_items(spark, texts, items, config=MatchConfig()):
    flagged_df = flag_contamination(
        documents(spark, enumerate(texts)), make_items_df(spark, items), config
    )
    return [
        item_ids
        for _, item_ids in collect_sorted_rows(flagged_df, "doc_id", "matches.item_id")
    ]


@pytest.mark.parametrize("longest", [1, 2, 7, 8, 63, 64, 200])
def test_window_fingerprints_are_bitwise_majorities(longest):
    hashes = np.random.default_rng(longest).integers(0, 2**64, 150, np.uint64)
    hashes[70:] = hashes[70]
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    for size, fingerprints in window_fingerprints(hashes, longest):
        votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        assert np.array_equal(
            fingerprints, np.packbits(2 * votes > size).view(np.uint64)
        )
    assert size == min(longest, 150)


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 11, 12])
def test_hamming_index_matches_brute_force_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(rng.integers(0, 2**64, 20, np.uint64), 2)
    flip_masks = np.packbits(rng.random((4_000, 64)) < (radius + 1) / 64).view(
        np.uint64
    )
    probes = rng.choice(fingerprints, 4_000) ^ flip_masks
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(HammingIndex(fingerprints, radius).search(probes)) == set(
        map(tuple, expected)
    )


@pytest.mark.parametrize("passages_per_scan", [2, 10_000])
def test_detects_copies_regardless_of_position_and_formatting(spark, passages_per_scan):
    items = [
        (1, prose(15, 1)),
        (2, f"{prose(20, 2)}\n{prose(12, 3)}"),
        (3, prose(300, 4)),
    ]
    short_text, multiline_text, long_text = (text for _, text in items)
    cases = [
        (short_text, [1]),
        (f"{prose(40_000, 5)} {short_text}", [1]),
        (
            f"“{short_text.upper().replace(' ', ' -- ')}” {prose(30, 6)}\n{multiline_text}",
            [1, 2],
        ),
        (f"{prose(30, 7)} {prose(20, 2)} {prose(30, 8)}", [2]),
        (f"{prose(30, 7)} {prose(12, 3)} {prose(30, 8)}", []),
        (" ".join(long_text.split()[90:210]), [3]),
        (" ".join(short_text.split()[:8]), []),
        (" ".join(short_text.split()[8:]), []),
        (" ".join(reversed(multiline_text.split())), []),
    ]
    texts, expected = zip(*cases)
    config = MatchConfig(passages_per_scan=passages_per_scan)
    assert collect_matched_items(spark, texts, items, config) == list(expected)


def test_detects_most_edited_and_truncated_copies(spark):
    items = [words(40 + seed % 20, seed) for seed in range(100)]
    edited = [
        " ".join([*words(9, 500), *item[:20], "edit", *item[21:]]) for item in items
    ]
    truncated = [" ".join(item[1:]) for item in items]
    actual = collect_matched_items(
        spark, edited + truncated, enumerate(map(" ".join, items))
    )
    assert all(matches in ([], [doc_id % 100]) for doc_id, matches in enumerate(actual))
    assert min(sum(map(bool, actual[:100])), sum(map(bool, actual[100:]))) >= 95


def test_downweights_template_shared_by_items(spark):
    template = words(60, 1)
    items = [
        (item_id, " ".join(template + words(3, item_id))) for item_id in range(10, 30)
    ]
    texts = [" ".join(template + words(3, 99)), items[0][1]]
    assert collect_matched_items(spark, texts, items, MatchConfig(radius=15)) == [
        [],
        [10],
    ]
    assert collect_matched_items(spark, texts, items[:1], MatchConfig(radius=15)) == [
        [10],
        [10],
    ]


def test_handles_edge_case_documents_and_items(spark):
    item = prose(20, 1)
    items_df = make_items_df(
        spark, [(None, item), (5, item), (6, item), (7, None), (8, ""), (9, "no id")]
    )
    contaminated = [(1, f"a b {item}"), (1, f"a b {item}"), (None, f"a b {item}")]
    clean = [(1, "same id, other text"), *EDGE_CASE_DOCUMENTS]
    docs_df = samples.with_clashing_columns(
        documents(spark, contaminated + clean), "matches"
    )
    flagged_df = flag_contamination(docs_df, samples.with_clashing_columns(items_df))
    expected_match = {"item_id": 5, "similarity": 1.0, "n_words": 20, "first_word": 2}
    actual = collect_sorted_rows(flagged_df.filter("contaminated"), "matches")
    assert [[match.asDict() for match in matches] for (matches,) in actual] == [
        [expected_match]
    ] * 3
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean)


def test_handles_empty_inputs(spark):
    assert collect_matched_items(spark, ["some text"], []) == [[]]
    assert collect_matched_items(spark, [], [(1, prose(20, 1))]) == []


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = collect_sorted_rows(
        read_corpus_table(spark, medium_dir, "benchmark"), "text"
    )
    docs = collect_sorted_rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (i, any(item.upper() in text.upper() for (item,) in items)) for i, text in docs
    ]
    result_df = queries.benchmark_contamination(spark, medium_dir)
    assert collect_sorted_rows(result_df, "doc_id", "contaminated") == expected
