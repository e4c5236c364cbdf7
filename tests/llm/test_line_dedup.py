"""Tests for line deduplication against hand-computed results and reference SQL."""

from stationlake.llm import queries
from stationlake.llm.line_dedup import drop_common_lines
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_sorted_rows,
    with_clashing_columns,
)


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.line_dedup(spark, medium_dir), medium_dir, queries.LINE_DEDUP_SQL
    )


def test_drops_all_occurrences_of_line_at_document_threshold(spark):
    rows = [
        (1, "Menü\nfirst\n\nMENü \r\ntwice\nÉ"),
        (2, "\tmenü\n\ntwice\ntwice\né"),
        (3, "menü"),
        (4, "é\n\nMENÜ\n"),
    ]
    result_df = drop_common_lines(documents(spark, rows), min_documents=3)
    assert collect_sorted_rows(
        result_df, "doc_id", "kept_text", "n_lines", "n_dropped", "dropped_lines"
    ) == [
        (1, "first\n\ntwice\nÉ", 6, 2, [0, 3]),
        (2, "\ntwice\ntwice\né", 5, 1, [0]),
        (3, "", 1, 1, [0]),
        (4, "é\n\nMENÜ\n", 4, 0, []),
    ]


def test_keeps_lines_shorter_than_min_key_chars(spark):
    docs_df = documents(spark, [(1, "}\nend"), (2, " }\nend")])
    result_df = drop_common_lines(docs_df, min_documents=2, min_key_chars=2)
    assert collect_sorted_rows(result_df, "doc_id", "kept_text") == [
        (1, "}"),
        (2, " }"),
    ]


def test_preserves_text_and_columns_of_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (None, "shared\nown"),
        (1, "shared\n" * 50_000 + "end"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "n_lines", "DROPPED_LINES")
    result_df = drop_common_lines(docs_df, min_documents=2)
    expected = [(doc_id, text or "", 0, "mine") for doc_id, text in EDGE_CASE_DOCUMENTS]
    expected += [(None, "own", 1, "mine"), (1, "end", 50_000, "mine")]
    assert collect_sorted_rows(
        result_df, "doc_id", "kept_text", "n_dropped", "key"
    ) == sort_rows(expected)


def test_empty_input_returns_no_documents(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0
