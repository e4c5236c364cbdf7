"""Test SimHash grouping against reference fingerprints and brute-force connected components."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from stationlake.llm import queries
from stationlake.llm.simhash import (
    GridConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    spanning_edges,
)
from stationlake.llm.tables import read_corpus_table
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_df,
    sort_rows,
    collect_sorted_rows,
)


def reference_fingerprint(text):
    words = samples.split_words(samples.ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_components(
        fingerprints, reference_near_duplicate_pairs(set(fingerprints), 3)
    )
    min_doc_ids = {}
    for doc_id, fingerprint in sort_rows(
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ):
        yield doc_id, fingerprint, min_doc_ids.setdefault(
            components[fingerprint], doc_id
        )


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(rows)
    ]
    assert (
        collect_sorted_rows(queries.simhash_near_duplicates(spark, small_dir))
        == expected
    )


def test_groups_near_duplicates_and_edge_case_documents(spark):
    original = samples.words(600, 1)
    edited_rows = [
        (i, " ".join([*original[: 15 * i], "edit", *original[15 * i :]]))
        for i in range(30)
    ]
    rows = [
        *edited_rows,
        *EDGE_CASE_DOCUMENTS,
        (50, "NO ID\tAT ALL"),
        (51, "one"),
        (52, "one two"),
    ]
    actual = collect_sorted_rows(
        near_duplicate_groups(samples.with_clashing_columns(documents(spark, rows)))
    )
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == list(reference_groups(rows))
    assert {(900, 0, 900), (901, 0, 900), (902, 0, 900)} <= set(actual)
    assert (
        len({fingerprint for _, fingerprint, group_id in actual if group_id == 0}) > 5
    )


@pytest.mark.parametrize(
    ("distance", "grids"),
    [
        (3, GridConfig()),
        (3, GridConfig(stripe_rows=7)),
        (2, GridConfig(8, 2)),
        (6, GridConfig(4, 1)),
        (0, GridConfig()),
    ],
)
def test_grid_join_components_match_brute_force(spark, distance, grids):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(40):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            fingerprints.add(fingerprint - 2**63)
    fingerprints |= {rng.getrandbits(11) << 20 for _ in range(60)}
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = collect_sorted_rows(spanning_edges(fingerprints_df, distance, grids))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, distance)
    )


def test_dense_component_produces_few_edges(spark):
    edges = spanning_edges(
        spark.range(2048).toDF("fingerprint"), 3, GridConfig(stripe_rows=512)
    )
    total_pairs = 2048 * (11 + 55 + 165) // 2
    assert 2047 <= edges.count() < total_pairs / 4


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (7, "a b c d"),
        (3, "A  b c d"),
        (3, "a b c d"),
        (None, "a b c d"),
        *EDGE_CASE_DOCUMENTS[:9],
    ]
    docs = samples.with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [
        doc_id
        for doc_id, sentinel in collect_sorted_rows(deduplicated_df, "doc_id", "_key")
        if sentinel == "mine"
    ]
    assert ids == [3, 900, 903, 904, 905, 905, None]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_grid_config_rejects_unsupported_distance():
    with pytest.raises(ValueError):
        GridConfig(segment_bits=16).masks(3)
