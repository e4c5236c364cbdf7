"""Test the corpus operators' physical plans for properties that affect cluster performance."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from stationlake.llm.chat import format_conversations
from stationlake.llm.decontamination import drop_contaminated
from stationlake.llm.line_dedup import drop_common_lines
from stationlake.llm.quality_rules import apply_quality_rules
from stationlake.llm.secret_scan import find_secrets
from stationlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from stationlake.llm.tables import read_corpus_table
from tests.settings import session_settings
from tests.test_scaling import (
    NO_BROADCAST_SETTINGS,
    assert_uses_skew_join,
    get_executed_plan,
    with_hot_key,
)


@pytest.fixture
def docs(spark, small_dir):
    return read_corpus_table(spark, small_dir, "documents")


@pytest.mark.parametrize(
    ("operator", "table"),
    [
        (format_conversations, "conversations"),
        (drop_common_lines, "documents"),
        (find_secrets, "documents"),
    ],
)
def test_native_operators_use_no_python_udfs_in_any_step(
    spark, small_dir, monkeypatch, operator, table
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with session_settings(spark, NO_BROADCAST_SETTINGS):
        plans.append(
            get_executed_plan(operator(read_corpus_table(spark, small_dir, table)))
        )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|Broadcast|SinglePartition", "".join(plans)
    )


def test_filters_evaluate_text_once_without_shuffling(spark, small_dir, docs):
    benchmark = read_corpus_table(spark, small_dir, "benchmark")
    for filtered_df in (
        apply_quality_rules(docs).where("kept"),
        drop_contaminated(docs, benchmark),
    ):
        assert "Exchange" not in get_executed_plan(filtered_df)
        assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("operator", [drop_near_duplicates, drop_common_lines])
def test_deduplication_shuffles_each_join_side_once(docs, operator):
    assert get_executed_plan(operator(docs)).count("Exchange ") == 2


def test_large_duplicate_group_uses_skew_join(docs):
    truncated_df = docs.selectExpr("doc_id", "left(text, 80) AS text")
    assert_uses_skew_join(
        near_duplicate_groups(with_hot_key(truncated_df, "true", "doc_id"))
    )
