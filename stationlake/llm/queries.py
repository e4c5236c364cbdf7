"""Queries that run each operator on its standard input table, given ``(spark, data_dir)``.

Texts and token ids are hashed to keep results compact and easy to compare across runs. The
``*_SQL`` constants are DuckDB reference queries for the columns that can be reproduced exactly.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from stationlake.llm.decontamination import flag_contamination
from stationlake.llm.html_extraction import extract_main_text
from stationlake.llm.lattice import Vocabulary, read_piece_scores
from stationlake.llm.line_dedup import drop_common_lines
from stationlake.llm.lm_scoring import score_documents
from stationlake.llm.packing import pack_sequences
from stationlake.llm.quality_classifier import (
    fit_quality_model,
    quality_score,
    with_features,
)
from stationlake.llm.quality_rules import LINE_RULES, apply_quality_rules
from stationlake.llm.secret_scan import find_secrets
from stationlake.llm.simhash import near_duplicate_groups
from stationlake.llm.tables import read_corpus_table, tokenizer_file
from stationlake.llm.tokenization import tokenize_in_pieces
from stationlake.sources.workspace import materialize

SCORING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 1024


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group.

    Groups are connected components of fingerprints within a Hamming distance of 3.
    """
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents; return line counts and the cleaned text's hash."""
    cleaned = drop_common_lines(
        _read_documents(spark, data_dir), min_documents=10, min_key_chars=1
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

LINE_DEDUP_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_ASCII_LOWER}) AS k
    FROM lines),
common AS (SELECT k FROM keyed WHERE k <> '' GROUP BY k HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common.k) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (common.k IS NULL), ''))
           AS kept_sha256
FROM keyed LEFT JOIN common ON keyed.k = common.k
GROUP BY doc_id
"""


def lattice_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    vocabulary = Vocabulary.from_scores(
        read_piece_scores(tokenizer_file(SCORING_VOCABULARY))
    )
    return score_documents(
        _read_documents(spark, data_dir), vocabulary, training=_assign_fold(10) != 0
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans as ``kind:start:end``; count and hash strong matches."""

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return array_size(matching_spans).cast("bigint").alias(f"n_{kind}")

    strong_spans = F.filter("spans", lambda span: ~span["weak"])
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(strong_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the neighbouring page it was compared with."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "neighbour_path", "n_shared_lines"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = _assign_fold(3).eqNullSafe(1)
    features_df = with_features(_read_documents(spark, data_dir)).select(
        "doc_id", "features"
    )
    features_df = materialize(features_df, "quality-features")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    score = quality_score("features", fit_quality_model(features_df, train_labels))
    scored = features_df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed line counts and ``kept`` flag."""
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(col("removed_lines")[rule].alias(f"n_{rule}_lines") for rule in LINE_RULES),
    )


TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^ \t-\r]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, [word, lead(word) OVER onward, lead(word, 2) OVER onward] AS words
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, with matched items and maximum similarity."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        array_size("matches").cast("bigint").alias("n_items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        concat_ws(",", col("matches.item_id").cast("array<string>")).alias("items"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's sequence and offset."""
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    docs = _read_documents(spark, data_dir)
    pieces = tokenize_in_pieces(docs, tokenizer, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS)
    hashed_pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_sequences(
        hashed_pieces, SEQUENCE_TOKENS, order_by=("doc_id", "piece", "ids_crc32")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a deterministic fold in ``[0, n_folds)``, or null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
