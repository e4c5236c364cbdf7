"""Parse fixed-width archive lines into one row per day slot.

A *record* is a well-formed line with its header parsed. Each record explodes into 31 day slots, so
all shuffles happen before ``expand_days``.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    posexplode,
    raise_error,
    substring,
    transform,
    trim,
    when,
)

from stationlake.functions import fixed_width
from stationlake.functions.units import scale_archive_value
from stationlake.operators.frames import last_per_key, with_columns_evaluated_once

OnMalformed = Literal["fail", "drop"]

RECORD_KEY = ("year", "month", "station", "element")
DELIVERY_ORDER = ("landed_at", "file_path", "line_no")

# In day-slot data, the column holding the raw line of a record not yet exploded into its 31 slots.
PENDING_LINE = "_line"


def parse_records(lines: DataFrame, on_malformed: OnMalformed = "fail") -> DataFrame:
    """Add the header fields to each line.

    A line with a non-integer year or month fails the job or is dropped, per ``on_malformed``.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    is_valid = _is_well_formed()
    if on_malformed == "fail":
        message = format_string(
            "Malformed archive line in %s: '%s'", "file_path", "line"
        )
        is_valid = when(is_valid, True).otherwise(raise_error(message))
    return _with_header(lines).filter(is_valid)


def with_slot_values(records: DataFrame) -> DataFrame:
    """Replace each record's raw line with ``values``, an array of 31 values in archive units."""
    values = transform(fixed_width.extract_slots(col("line")), fixed_width.slot_value)
    return records.withColumn("values", values).drop("line")


def expand_days(records: DataFrame) -> DataFrame:
    """Explode each record into 31 rows of ``day``, ``value`` and ``value_c``; keep invalid dates."""
    return (
        _with_slots(records)
        .withColumn("value", fixed_width.slot_value(col("slot")))
        .withColumn("value_c", scale_archive_value(col("element"), col("value")))
        .drop("slot")
    )


def get_latest_records(lines: DataFrame) -> DataFrame:
    """Return the last delivered record per station, month and element, dropping malformed lines."""
    return last_per_key(parse_records(lines, "drop"), RECORD_KEY, DELIVERY_ORDER)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_records`` rejects, unchanged, with a ``reason`` column."""
    reason = (
        when(trim("line") == "", "blank")
        .when(col("year").isNull(), "bad_year")
        .otherwise("bad_month")
    )
    malformed = _with_header(lines).filter(~_is_well_formed())
    return malformed.select(*lines.columns, reason.alias("reason"))


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's malformed and duplicate lines, and its well-formed lines' slots by status."""
    distinct_lines = _with_header(
        lines.groupBy("file_path", "line").agg(count("*").alias("copies"))
    )
    slots = _with_slots(distinct_lines).withColumn(
        "value", fixed_width.slot_value(col("slot"))
    )
    is_first_slot = col("day") == 1
    well_formed = _is_well_formed()
    has_value = col("value").isNotNull()
    is_missing = col("slot") == fixed_width.MISSING_VALUE

    def count_occurrences(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return slots.groupBy("file_path").agg(
        count_occurrences(is_first_slot).alias("lines"),
        count_occurrences(is_first_slot & ~well_formed).alias("malformed_lines"),
        (count_occurrences(is_first_slot) - count_if(is_first_slot)).alias(
            "repeated_lines"
        ),
        count_occurrences(well_formed & has_value).alias("value_slots"),
        count_occurrences(well_formed & is_missing).alias("missing_slots"),
        count_occurrences(well_formed & ~has_value & ~is_missing).alias(
            "unreadable_slots"
        ),
    )


def count_quality_flags(records: DataFrame) -> DataFrame:
    """Count provider-flagged values per station, element and year.

    Ingestion ignores these flags, so a value that failed the provider's own quality check is still
    included in the baselines, and trace precipitation is read as zero.
    """
    width = fixed_width.VALUE_WIDTH
    measurement_flag = substring("slot", width + 1, 1)
    quality_flag = substring("slot", width + 2, 1)
    return (
        _with_slots(records, fixed_width.SLOT_WIDTH)
        .filter(fixed_width.slot_value(substring("slot", 1, width)).isNotNull())
        .groupBy("station", "element", "year")
        .agg(
            count("*").alias("value_slots"),
            count_if(quality_flag != " ").alias("failed_slots"),
            count_if(measurement_flag == fixed_width.TRACE_MARK).alias("trace_slots"),
        )
    )


def _with_header(lines: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(lines, fixed_width.header_fields(col("line")))


def _with_slots(lines: DataFrame, width: int = fixed_width.VALUE_WIDTH) -> DataFrame:
    slots = posexplode(fixed_width.extract_slots(col("line"), width)).alias(
        "day", "slot"
    )
    return lines.select("*", slots).withColumn("day", col("day") + 1).drop("line")


def _is_well_formed() -> Column:
    return col("year").isNotNull() & col("month").isNotNull()
