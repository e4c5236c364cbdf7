"""Load older lake files, infer dates from partition paths and normalise three record layouts.

* legacy rows hold ``datatype`` and ``value``, with temperatures in tenths of a degree Fahrenheit;
* long rows hold ``element`` and ``value_c``;
* wide rows hold any of ``tmax``, ``tmin`` and ``prcp``.

If a row matches multiple layouts, the first one listed takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    equal_null,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from stationlake.functions.numbers import (
    finite_or_null,
    is_finite,
    parse_integer,
    parse_truncated_integer,
    round_float_noise,
)
from stationlake.functions.units import (
    PUBLISHED_ELEMENTS,
    TEMPERATURE_ELEMENTS,
    celsius_from_tenths_fahrenheit,
)
from stationlake.operators.days import filter_valid_readings
from stationlake.operators.frames import (
    conform_to_schema,
    lookup_join,
    with_columns_evaluated_once,
)
from stationlake.schemas import INT, LAKE_ROWS, struct
from stationlake.sources.workspace import materialize

LAKE_SUFFIX = ".parquet"
LAYOUTS = ("legacy", "long", "wide", "empty")

_PARTITION_COLUMNS = ("year", "month")
_DATE_PARTS = (*_PARTITION_COLUMNS, "day")
_LOADED_SCHEMA = struct(
    **{
        field.name: INT if field.name in _DATE_PARTS else field.dataType
        for field in LAKE_ROWS
    }
)


def load_lake(lake_df: DataFrame, file_metrics: Observation | None = None) -> DataFrame:
    """Return the rows from ``.parquet`` files, with date parts parsed as integers.

    If a file's year is null in every row, it is taken from the partition path; the same applies to
    the month. Otherwise the file's own values are kept, including nulls.

    This can be decided per row unless a file mixes null and non-null values. A column-pruned first
    pass materialises the list of those files and reports the total ``files`` count to
    ``file_metrics``. Spark broadcasts the list if its measured size allows, which avoids shuffling
    the lake rows.
    """
    parquet_df = lake_df.filter(_is_parquet_file())
    mixed_null_checks = {
        f"mixed_{part}": count(part).between(1, count("*") - 1)
        for part in _PARTITION_COLUMNS
    }
    file_stats = parquet_df.groupBy("file_path").agg(
        *(check.alias(name) for name, check in mixed_null_checks.items())
    )
    if file_metrics is not None:
        file_stats = file_stats.observe(file_metrics, count("*").alias("files"))
    mixed_files = materialize(
        file_stats.filter(greatest(*mixed_null_checks)), "mixed-files"
    )
    date_exprs = {part: parse_truncated_integer(col(part)) for part in _DATE_PARTS}
    for part in _PARTITION_COLUMNS:
        use_partition_value = isnull(part) & ~equal_null(f"mixed_{part}", lit(True))
        date_exprs[part] = when(use_partition_value, _partition_value(part)).otherwise(
            date_exprs[part]
        )
    parsed_df = with_columns_evaluated_once(
        lookup_join(parquet_df, mixed_files, ["file_path"]), date_exprs
    )
    return parsed_df.select(*_LOADED_SCHEMA.names)


def normalize(
    loaded_df: DataFrame, *, convert_all: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert all layouts to one row per reading in a single pass, treating missing columns as null.

    ``convert_all`` applies the Fahrenheit conversion to every legacy datatype, not only temperatures.
    ``keep`` lists extra columns, in lower case, to pass through from the source row to each reading.
    """
    input_schema = StructType([*_LOADED_SCHEMA, *loaded_df.select(*keep).schema])
    candidates = conform_to_schema(loaded_df, input_schema).select(
        "file_path",
        "row_no",
        "station",
        *_DATE_PARTS,
        inline(_candidate_readings(convert_all)),
        finite_or_null(col("windspeed")).alias("windspeed"),
        *keep,
    )
    return candidates.filter(is_finite(col("value_c")))


def with_layout(loaded_df: DataFrame) -> DataFrame:
    """Add a ``layout`` column with each row's detected layout, one of ``LAYOUTS``."""
    return loaded_df.withColumn("layout", _layout())


def count_rows_by_stage(loaded_df: DataFrame) -> DataFrame:
    """Return one row counting files, loaded rows, normalised readings and those with all date parts."""
    wide_reading_count = sum(
        is_finite(col(element.lower())).cast("int") for element in PUBLISHED_ELEMENTS
    )
    reading_count = when(_is_legacy() | _is_long(), 1).otherwise(wide_reading_count)
    has_date_parts = (
        col("year").isNotNull() & col("month").isNotNull() & col("day").isNotNull()
    )
    file_counts = loaded_df.groupBy("file_path").agg(
        count("*").alias("rows_loaded"),
        F.sum(reading_count).alias("rows_normalized"),
        F.sum(when(has_date_parts, reading_count)).alias("rows_complete"),
    )
    return file_counts.agg(
        count("*").alias("files"),
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in file_counts.columns[1:]
        ),
    )


def build_element_inventory(normalized_df: DataFrame) -> DataFrame:
    """Return the reading count and distinct years for each station and element."""
    return normalized_df.groupBy("station", "element").agg(
        count("*").alias("readings"), sort_array(collect_set("year")).alias("years")
    )


def find_conflicts(normalized_df: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Find duplicate readings whose values differ by more than the unit-rounding ``tolerance``.

    The daily table silently averages these values. Each conflict reports the first file with the
    lowest value and the last file with the highest.
    """
    value_with_path = F.struct("value_c", "file_path")
    value_ranges = (
        filter_valid_readings(normalized_df)
        .groupBy("date", "station", "element")
        .agg(
            count("*").alias("readings"),
            F.min(value_with_path).alias("low"),
            F.max(value_with_path).alias("high"),
        )
    )
    return value_ranges.filter(
        round_float_noise(col("high.value_c") - col("low.value_c")) > tolerance
    ).select(
        "station",
        "date",
        "element",
        "readings",
        col("low.value_c").alias("low"),
        col("low.file_path").alias("low_file"),
        col("high.value_c").alias("high"),
        col("high.file_path").alias("high_file"),
    )


def audit_files(lake_df: DataFrame) -> DataFrame:
    """Report each file's row counts by layout, year source and count of partition year mismatches.

    Rows are pre-aggregated by raw year string, so parsing runs once per group instead of per row.
    """
    row_counts = with_layout(lake_df).groupBy("file_path", "layout", "year").count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    partition_year = _partition_value("year")
    year_source = (
        when(count("year") > 0, "file")
        .when(partition_year.isNotNull(), "path")
        .otherwise("none")
    )
    return row_counts.groupBy("file_path").agg(
        _is_parquet_file().alias("loaded"),
        *(
            count_rows_where(col("layout") == layout).alias(f"{layout}_rows")
            for layout in LAYOUTS
        ),
        year_source.alias("year_source"),
        count_rows_where(parse_truncated_integer(col("year")) != partition_year).alias(
            "misfiled_rows"
        ),
    )


def _is_parquet_file() -> Column:
    return col("file_path").endswith(LAKE_SUFFIX)


def _partition_value(partition_col: str) -> Column:
    """Parse the integer from the last ``<partition_col>=`` segment of the file path."""
    path = concat(lit("/"), "file_path")
    prefix = f"/{partition_col}="
    segment = substring_index(substring_index(path, prefix, -1), "/", 1)
    return parse_integer(segment)


def _is_legacy() -> Column:
    return col("datatype").isNotNull() & is_finite(col("value"))


def _is_long() -> Column:
    return col("element").isNotNull() & is_finite(col("value_c"))


def _layout() -> Column:
    is_wide = greatest(
        *(is_finite(col(element.lower())) for element in PUBLISHED_ELEMENTS)
    )
    layout = when(_is_legacy(), "legacy").when(_is_long(), "long").when(is_wide, "wide")
    return layout.otherwise("empty")


def _candidate_readings(convert_all: bool) -> Column:
    def build_reading(element: Column, value: Column) -> Column:
        return F.struct(element.alias("element"), value.alias("value_c"))

    datatype = col("datatype")
    value = col("value")
    needs_conversion = lit(convert_all) | datatype.isin(*TEMPERATURE_ELEMENTS)
    converted_value = when(
        needs_conversion, celsius_from_tenths_fahrenheit(value)
    ).otherwise(value)
    return (
        when(_is_legacy(), array(build_reading(datatype, converted_value)))
        .when(_is_long(), array(build_reading(col("element"), col("value_c"))))
        .otherwise(
            array(
                *(
                    build_reading(lit(code), col(code.lower()))
                    for code in PUBLISHED_ELEMENTS
                )
            )
        )
    )
