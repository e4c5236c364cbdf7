"""Test secret detection and weak-match linking against Python regex reference implementations.

All credentials, hosts and addresses in this module are fake.
"""

import hashlib
import random
import re

import pytest
import regex

from stationlake.llm import queries
from stationlake.llm.secret_scan import (
    CREDENTIAL_PATTERNS,
    PARAGRAPH_BREAK,
    SECRET,
    find_secrets,
)
from stationlake.llm.tables import read_corpus_table
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    collect_sorted_rows,
    with_clashing_columns,
)

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUp0/" * 5
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STRONG_PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "AKIA[A-Z0-9]+", 18),
    ("hex", "[0-9a-f]+", 16),
)


def reference_strong_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_chars in STRONG_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex or 0]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_linked_spans(text, max_distance):
    spans = [
        (kind, *match.span(), len(re.findall(PARAGRAPH_BREAK, text[: match.start()])))
        for kind in CREDENTIAL_PATTERNS
        for match in regex.finditer(kind.pattern, text, regex.ASCII)
        if kind.min_chars <= len(match[kind.value_group]) <= kind.max_chars
    ]
    for kind, start, end, paragraph in sorted(spans, key=lambda span: span[1]):
        gaps = [
            (max(other_start - end, start - other_end), other_start)
            for other_kind, other_start, other_end, other_paragraph in spans
            if other_paragraph == paragraph
            and (other_kind.role == SECRET) != (kind.role == SECRET)
        ]
        _, linked_start = min(
            (gap for gap in gaps if 0 <= gap[0] <= max_distance), default=(None, None)
        )
        if linked_start is not None or not kind.weak:
            yield start, end, kind.name, kind.role, kind.weak, linked_start


def test_query_reports_strong_spans(spark, medium_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    ):
        spans = reference_strong_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (
            sum(span[0] == kind for span in spans) for kind, _, _ in STRONG_PATTERNS
        )
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert (
        collect_sorted_rows(queries.secret_scan(spark, medium_dir).drop("spans"))
        == expected
    )


def test_weak_matches_require_nearby_counterpart_in_same_paragraph(spark):
    cases = {
        "user=ann password=abcd": ["account", "short"],
        "password=abcd": [],
        "password=abcd token=efgh": [],
        "user=ann host=db.example.com": [],
        "user=ann\n \npassword=abcd": [],
        "user=ann" + " " * 200 + "password=abcd": ["account", "short"],
        "user=ann" + " " * 201 + "password=abcd": [],
        f"{FAKE_SECRET_KEY} is a word": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": ["access", "opaque"],
        f"{FAKE_ACCESS_KEY} at https://example.com": ["access"],
        "token: abcdefghijkl for 192.0.2.7:5432": ["assign", "address"],
        "token=secret = abcdefghijkl": [],
    }
    result_df = find_secrets(documents(spark, enumerate(cases)))
    assert dict(collect_sorted_rows(result_df, "text", "spans.kind")) == cases


def test_parses_connection_string_components(spark):
    cases = {
        "mysql://ann:p%40ss@db.example.com:3306/shop": [
            "ann",
            "p%40ss",
            "db.example.com:3306",
        ],
        "jdbc:other://ann:a:b@example.com": ["ann", "a:b", "example.com"],
        "redis://:abcd@example.com": ["abcd", "example.com"],
        "ssh://ann@example.com": [],
        "ssh://ann@example.com password=abcd": ["ann", "example.com", "password=abcd"],
        "https://example.com:8080/ann@example.com": [],
        '["https://example.com:8080","ann@example.com"]': [],
        "mailto:ann@example.com password=abcd": [],
        "ftp://" + "a:" * 20_000: [],
    }
    actual = collect_sorted_rows(
        find_secrets(documents(spark, enumerate(cases))), "text", "spans"
    )
    assert {
        text: [text[s.start : s.end] for s in spans] for text, spans in actual
    } == cases


@pytest.mark.parametrize("reach", [0, 25])
def test_spans_match_brute_force_on_random_text(spark, reach):
    rng = random.Random(reach)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:17],
        FAKE_SECRET_KEY,
        "0a1b2c3d",
        "API_KEY",
        "ſecret",
        "token",
        "=",
        "':  \"",
    ]
    fragments += [
        " ",
        " ",
        "\n",
        "\n\n",
        "😀é",
        "login:x",
        "ssh://example.org",
        "192.0.2.1",
        "token=abcd",
    ]
    fragments += ["amqp://ann:abcd@example.org", ":", "@"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(400)]
    for text, spans in collect_sorted_rows(
        find_secrets(documents(spark, enumerate(texts)), reach=reach), "text", "spans"
    ):
        assert list(map(tuple, spans)) == list(reference_linked_spans(text, reach))
        assert [
            (s.kind, s.start, s.end) for s in spans if not s.weak
        ] == reference_strong_spans(text)


def test_edge_case_rows_are_scanned_independently(spark):
    rows = [
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, "clean"),
        (None, FAKE_ACCESS_KEY),
        (2, "user=a token=abcd " * 5_000),
    ]
    docs = with_clashing_columns(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), "spans", "start"
    )
    result_df = find_secrets(docs).selectExpr("doc_id", "size(spans)", "key")
    expected_counts = [
        (1, 1),
        (1, 1),
        (1, 0),
        (None, 1),
        (2, 10_000),
        *((i, 0) for i, _ in EDGE_CASE_DOCUMENTS),
    ]
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row, "mine") for row in expected_counts
    )


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).count() == 0
