"""Schema, partitioning, join and aggregation helpers shared by the other operators."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
)
from pyspark.sql.types import StructType

ROWS_PER_TASK = 1_000_000


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name; missing columns and failed casts become null."""
    columns_by_name = {
        name.lower(): df[name] for name in df.columns if name.lower() in schema.names
    }
    return df.select(
        *(
            columns_by_name.get(field.name, lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def require_columns(df: DataFrame, required_cols: Sequence[str]) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(f"Required columns are absent: {', '.join(missing_cols)}")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Catalyst inlines a projected expression into every downstream filter that references it. A
    generator acts as an optimisation barrier, so parsing done inside one is never repeated.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    fields = struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select(*passthrough_cols, inline(array(fields)))


def repartition_for_reuse(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that all downstream branches of a query reuse one shuffle.

    Spark reuses an exchange only if the child plans are identical. The generator keeps them
    identical by blocking each branch's column pruning and pushdown of non-key filters. Add
    constant columns afterwards, since the optimiser drops them from only some branches.
    """
    non_key_cols = {name: col(name) for name in df.columns if name not in keys}
    return with_columns_evaluated_once(df.repartition(*keys), non_key_cols)


def estimate_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Estimate the partitions needed to sort ``row_count`` rows, with at least one per core.

    Adaptive query execution (AQE) sizes partitions by compressed shuffle bytes, which are a poor
    proxy for the memory needed to sort repetitive or exploded rows.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / rows_per_task)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join a lookup table that is unique on ``join_keys``, using null-safe equality.

    There is no broadcast hint. Spark broadcasts the lookup table if it is small enough, and
    otherwise shuffles both sides, which lets AQE split a skewed key across tasks.
    """
    return _null_safe_join(df, lookup_df, join_keys, "left")


def anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows with no matching key in ``other_df``. Skew is handled as in ``lookup_join``."""
    return _null_safe_join(df, other_df.select(*join_keys), join_keys, "left_anti")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Map-side aggregation limits key skew."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Map-side aggregation limits key skew."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def min_per_slot(value_col: str, slot_col: str, slots: range) -> Column:
    """Aggregate to an array of the minimum ``value_col`` per slot, with null for empty slots.

    Unlike ``collect_list``, the aggregation buffer has a fixed size regardless of group size.
    """
    min_exprs = (f"min(if({slot_col} = {slot}, {value_col}, NULL))" for slot in slots)
    return F.expr(f"array({', '.join(min_exprs)})")


def consecutive_run_id(*keys: str) -> Column:
    """Return an ID for each run of consecutive dates. Rows must be unique on ``keys`` and ``date``."""
    return unix_date("date") - row_number().over(
        Window.partitionBy(*keys).orderBy("date")
    )


def with_annual_rollup_rows(monthly_df: DataFrame) -> DataFrame:
    """Emit each row twice: with its own ``month``, and with month 0 for the annual rollup."""
    return monthly_df.withColumn("month", explode(array("month", lit(0))))


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {name: f"_other_{name}" for name in join_keys}
    join_conditions = [equal_null(name, alias) for name, alias in aliases.items()]
    return left_df.join(
        right_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*non_key_cols), struct(*order_by)).alias("_chosen")
    )
    return deduplicated_df.select(*keys, "_chosen.*").select(*df.columns)
