"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the standard
tables. All but the last preserve the input columns, recomputing ``n_chars`` when the text changes.
Every stage handles empty input, null values, duplicate rows and arbitrary extra columns.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from stationlake.llm.decontamination import drop_contaminated
from stationlake.llm.line_dedup import drop_common_lines
from stationlake.llm.packing import pack_sequences
from stationlake.llm.quality_rules import apply_quality_rules
from stationlake.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
)
from stationlake.llm.simhash import drop_near_duplicates
from stationlake.llm.tables import read_corpus_table, tokenizer_file
from stationlake.llm.tokenization import tokenize_in_pieces
from stationlake.sources.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove junk lines and drop documents that fail the rules, including null and empty ones."""
    evaluated_df = apply_quality_rules(_rename_passthrough_columns(docs))
    return _restore_columns_with_text(docs, evaluated_df.filter("kept"), "clean_text")


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents. Keep all rows, even those left with no text."""
    return _restore_columns_with_text(
        docs,
        drop_common_lines(_rename_passthrough_columns(docs), min_documents=10),
        "kept_text",
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and empty texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and packed position."""
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    chunks_df = tokenize_in_pieces(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    chunks_df = chunks_df.withColumn("ids_crc32", crc32("ids"))
    return pack_sequences(
        chunks_df, SEQUENCE_TOKENS, order_by=("doc_id", "piece", "ids_crc32")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns by position so that operator outputs cannot overwrite them."""
    input_cols = ("doc_id", "text")
    return docs.toDF(
        *(
            name if name in input_cols else f"c{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_columns_with_text(
    docs: DataFrame, result_df: DataFrame, text_col: str
) -> DataFrame:
    """Restore the original columns of ``docs`` in ``result_df``, using ``text_col`` as the text."""
    restored_df = result_df.withColumn("text", col(text_col)).select(
        *_rename_passthrough_columns(docs).columns
    )
    restored_df = restored_df.toDF(*docs.columns)
    if "n_chars" in docs.columns:
        return restored_df.withColumn("n_chars", length("text").cast("bigint"))
    return restored_df
