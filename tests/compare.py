"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query, returning the same Python types as ``DataFrame.toPandas``."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Row order is ignored and floats are compared within a tolerance.
    """
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert _summarise_columns(actual) == _summarise_columns(expected)
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-11, atol=2e-9
    )


def _summarise_columns(table: pa.Table) -> list[tuple[str, str, int]]:
    """Return each column's name, type and null count.

    The null counts distinguish null from NaN, which pandas does not.
    """

    def format_type(dtype: pa.DataType) -> str:
        return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)

    return [
        (field.name, format_type(field.type), table[field.name].null_count)
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    """Sort by the exact columns, then by floats rounded so numerical error cannot affect order."""
    pdf = table.to_pandas()
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    list_columns = [
        field.name for field in table.schema if pa.types.is_list(field.type)
    ]
    # The offset keeps values with few decimal places away from rounding boundaries.
    rounded = (pdf[float_columns] + 1.234e-7).round(5)
    sort_keys = pd.concat(
        [pdf.drop(columns=float_columns + list_columns), rounded], axis=1
    )
    return pdf.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )
