"""Test line-level quality rules and document-level metrics. The low-quality lines are synthetic."""

from collections import Counter

from stationlake.llm import queries
from stationlake.llm.quality_rules import apply_quality_rules
from stationlake.llm.tables import read_corpus_table
from tests.compare import assert_matches_sql
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = samples.split_words(text)
    lines = [line for line in (text or "").split("\n") if samples.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_sql(spark, medium_dir):
    metrics_df = queries.quality_rules(spark, medium_dir).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_matches_sql(metrics_df, medium_dir, queries.TEXT_MEASURES_SQL)


def test_edge_case_metrics_match_reference(spark):
    texts = [
        "a b",
        "c a b",
        "c a b c",
        "a a a a",
        "a\n\n \n \na\na \n#<",
        prose(49, 1),
        prose(50, 1),
    ]
    texts += [" ".join(samples.words(n_words, 2) + ["x"] * 30) for n_words in (29, 30)]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    docs = samples.with_clashing_columns(
        documents(spark, rows).coalesce(1), "kept", "N_WORDS"
    )
    actual = collect_sorted_rows(
        apply_quality_rules(docs), "doc_id", *METRIC_COLUMNS, "_words"
    )
    assert actual == sort_rows(
        (doc_id, *reference_metrics(text), "mine") for doc_id, text in rows
    )


def test_each_rule_removes_matching_lines(spark):
    cases = {
        "Home | News | Sport": "navigation",
        "« Back to top": "navigation",
        "© 2024 Example. All rights reserved.": "boilerplate",
        "This site uses cookies.": "boilerplate",
        "cheap shoes best shoes buy shoes": "punctuation",
        "WIN!! NOW!! FREE$$$.": "punctuation",
        'She asked: "Is a > b?"': None,
        "Home.": None,
        "A sentence that is whole. And a tail": None,
        "Wow!": None,
        " ": None,
        f"{prose(40, 1)} Read the privacy policy.": None,
    }
    body = prose(200, 2)
    docs = documents(
        spark, [(doc_id, f"{body}\n{line}\nEnd.") for doc_id, line in enumerate(cases)]
    )
    actual = collect_sorted_rows(
        apply_quality_rules(docs), "doc_id", "removed_lines", "clean_text", "kept"
    )
    for (line, rule), (_, removed_lines, clean_text, is_kept) in zip(
        cases.items(), actual, strict=True
    ):
        assert +Counter(removed_lines.asDict()) == Counter([rule] if rule else []), line
        assert is_kept and clean_text == (
            f"{body}\nEnd." if rule else f"{body}\n{line}\nEnd."
        )


def test_rejects_document_when_too_much_text_is_removed(spark):
    body = prose(200, 1)[:599] + "."
    docs = documents(
        spark, [(size, f"{body}\n{'x' * size}") for size in (399, 400)] + [(0, None)]
    )
    actual = collect_sorted_rows(
        apply_quality_rules(docs), "doc_id", "base_failed", "kept"
    )
    assert actual == [(0, True, False), (399, False, True), (400, False, False)]


def test_filter_results_agree_with_quality_labels(spark, medium_dir):
    labels = read_corpus_table(spark, medium_dir, "labels")
    labelled_df = (
        queries.quality_rules(spark, medium_dir)
        .filter("n_words >= 50")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        collect_sorted_rows(
            labelled_df.selectExpr("quality", "int(kept) AS k")
            .groupBy("quality")
            .avg("k")
        )
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
