"""Test the corpus pipeline on synthetic documents, with one case targeting each stage."""

import numpy as np
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from stationlake.llm.queries import PACKING_TOKENIZER
from stationlake.llm.tables import SCHEMAS, tokenizer_file
from stationlake.sources.tables import write_table
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    make_df,
    prose,
    collect_sorted_rows,
    with_clashing_columns,
)

BENCHMARK_ITEM = prose(25, 100)


def write_corpus(spark, corpus_dir, rows):
    write_table(
        make_df(spark, [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]),
        f"{corpus_dir}/benchmark.parquet",
    )
    rows = [(doc_id, text, "en", None, len(text or "")) for doc_id, text in rows]
    return write_table(
        make_df(spark, rows, SCHEMAS["documents"]), f"{corpus_dir}/documents.parquet"
    )


def test_each_stage_applies_its_filter_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {doc_id: prose(70, doc_id) for doc_id in range(10)}
    rows = [
        (doc_id, f"{text}\nA line on every page.\nA | B | C")
        for doc_id, text in clean_texts.items()
    ]
    rows += [
        (20, clean_texts[3].replace(" ", "  ")),
        (21, f"{prose(60, 21)} {BENCHMARK_ITEM}"),
        (22, "BUY!! " * 80),
    ]
    rows += [rows[0], *EDGE_CASE_DOCUMENTS[:9]]
    docs = with_clashing_columns(
        write_corpus(spark, tmp_path, rows), "kept", "n_lines", "c3"
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        assert docs.columns == columns
        assert docs.filter(
            (length("text") != col("n_chars")) | (col("kept") != "mine")
        ).isEmpty()
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]
    assert ids_by_stage == {
        "quality_rules": [0, *clean_texts, 20, 21],
        "line_dedup": [0, *clean_texts, 20, 21],
        "simhash_near_dedup": [*clean_texts, 21],
        "benchmark_decontamination": [*clean_texts],
    }
    assert dict(collect_sorted_rows(docs, "doc_id", "text")) == clean_texts


def test_packed_token_ids_decode_to_original_text(spark, tmp_path):
    texts = {1: prose(3_000, 1), None: prose(60, 2)}
    write_corpus(spark, tmp_path, texts.items())
    pieces = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "piece", "ids"
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    for doc_id, text in texts.items():
        ids = np.frombuffer(
            b"".join(token_bytes for key, _, token_bytes in pieces if key == doc_id),
            "<u4",
        )
        assert (tokenizer.decode(ids[:-1].tolist()), ids[-1]) == (text, 2)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
