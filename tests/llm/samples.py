"""Synthetic text and DataFrame helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ko ri su ne ta lé mo vi dü pa zo".split()

# Names that operators use for their intermediate columns.
CLASHING_COLUMNS = (
    "key _key _match _result _words _lines _deleted _copy _rank _run _group _before line words "
    "row count position fingerprint word host path"
).split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate a single line of ``count`` words, grouped into ten-word sentences."""
    tokens = words(count, seed)
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "ÀB 😀 İx y z \x00 \x1c"),
    (904, "twice the same row"),
    (904, "twice the same row"),
    (905, "one id with this text"),
    (905, "and with another one"),
    (None, "no id at all"),
    (906, "x" * 20_000),
    (907, "\n".join(prose(40, seed) for seed in range(5_000, 6_500))),
]
