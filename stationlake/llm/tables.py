"""The standard corpus tables, each stored as a Parquet file or directory named ``<name>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).

    Only the driver opens the file; its contents are shipped to the executors with the job.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)
