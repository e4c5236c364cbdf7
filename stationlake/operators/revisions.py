"""Deduplication, version history, upserts and reconciliation for observations."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    equal_null,
    expr,
    hour,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    max_by,
    row_number,
    size,
    to_date,
    trunc,
    unix_date,
    when,
    xxhash64,
    year,
)

from stationlake.functions.dates import timestamp_literal
from stationlake.operators.archive import PENDING_LINE, RECORD_KEY, expand_days
from stationlake.operators.days import filter_valid_readings
from stationlake.operators.frames import (
    ROWS_PER_TASK,
    conform_to_schema,
    last_per_key,
    lookup_join,
    estimate_num_partitions,
    anti_join,
)
from stationlake.schemas import STRING, struct

# Date comes first because Spark sorts fastest when the leading column has high cardinality.
OBSERVATION_KEY = ("date", "station", "element")

_VALUE_TOLERANCE_C = 1e-6


def get_latest_values(readings: DataFrame) -> DataFrame:
    """Return the last loaded reading per station, date and element; break ties by lowest value."""
    projected = readings.select(*OBSERVATION_KEY, "value_c", "loaded_at")
    return last_per_key(projected, OBSERVATION_KEY, _precedence())


def deduplicate(
    observations: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return the latest value of each observation, with its row and distinct value counts.

    A first pass over the key columns counts rows, so that each task sorts about ``rows_per_task``.
    It also detects hot keys: station-element-months that would fill over a tenth of a task. Those
    are aggregated instead, so that map-side partial aggregation reduces the skew.
    """
    # Hash collisions are harmless because both paths produce the same rows.
    key_hash = xxhash64(*RECORD_KEY)
    key_counts = observations.groupBy(key_hash.alias("record")).count()
    hot_key_hash = when(col("count") > rows_per_task / 10, col("record"))
    row_count, hot_key_hashes = key_counts.agg(
        F.sum("count"), collect_list(hot_key_hash)
    ).first()
    num_partitions = estimate_num_partitions(
        observations.sparkSession, row_count or 0, rows_per_task
    )
    readings = filter_valid_readings(observations)
    is_hot_key = key_hash.isin(hot_key_hashes)
    non_skewed = _deduplicate_single_sort(readings.filter(~is_hot_key), num_partitions)
    return non_skewed.unionByName(_deduplicate_by_value(readings.filter(is_hot_key)))


def versions(observations: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Build SCD Type 2 history: one row per interval in which an observation's value was unchanged.

    Readings are shuffled and sorted once. Only hot keys, station-element-months with more than
    ``rows_per_task`` rows, are also partitioned by load time, which requires extra shuffles. There
    is at most one hot key per ``rows_per_task`` rows, so the set is small enough to broadcast.
    """
    key_counts = observations.groupBy(*RECORD_KEY).agg(count("*").alias("_crowd"))
    hot_keys = broadcast(key_counts.filter(col("_crowd") > rows_per_task))
    readings = lookup_join(filter_valid_readings(observations), hot_keys, RECORD_KEY)
    non_skewed = _build_versions_single_sort(readings.filter(isnull("_crowd")))
    return non_skewed.unionByName(
        _build_versions_by_hour(readings.filter(isnotnull("_crowd")))
    )


def filter_loaded_before(observations: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows loaded strictly before ``cutoff``."""
    return observations.filter(col("loaded_at") < timestamp_literal(cutoff))


def snapshot_as_of(observations: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the observations loaded before ``cutoff``.

    ``value_c`` is the mean of the observation's ``readings``, as published. ``latest_value_c`` is
    the version that was current at that time.
    """
    readings = filter_valid_readings(filter_loaded_before(observations, cutoff))
    return readings.groupBy("station", "date", "element").agg(
        avg("value_c").alias("value_c"),
        count("*").alias("readings"),
        max_by("value_c", F.struct(*_precedence())).alias("latest_value_c"),
    )


def summarise_late_arrivals(observations: DataFrame) -> DataFrame:
    """Summarise late-arriving readings per load month to show how much needs relabelling."""
    age_days = datediff(to_date("loaded_at"), "date")
    thresholds = {"week": 7, "month": 31, "year": 366}
    return (
        filter_valid_readings(observations)
        .groupBy(trunc(to_date("loaded_at"), "month").alias("load_month"))
        .agg(
            count("*").alias("readings"),
            count_if(age_days < 0).alias("postdated"),
            *(
                count_if(age_days > days).alias(f"over_a_{period}_old")
                for period, days in thresholds.items()
            ),
            F.min("date").alias("earliest_date"),
        )
    )


def replace_months(
    existing: DataFrame, records: DataFrame, *, expand: bool = True
) -> DataFrame:
    """Upsert ``records`` into the existing day slots, replacing whole station-element-months.

    If ``expand`` is false, each new month remains one row with a ``PENDING_LINE``, for the writer
    to expand after its own shuffle. A shuffle hash join avoids sorting the existing rows.
    """
    unchanged = anti_join(existing, records.hint("shuffle_hash"), RECORD_KEY)
    if expand:
        return unchanged.unionByName(
            conform_to_schema(expand_days(records), existing.schema)
        )
    schema = struct(existing.schema, **{PENDING_LINE: STRING})
    pending = conform_to_schema(records.withColumnRenamed("line", PENDING_LINE), schema)
    return unchanged.unionByName(pending, allowMissingColumns=True)


def reconcile(observations: DataFrame, records: DataFrame) -> DataFrame:
    """Count matching, changed, archive-only and store-only days per station, element and year."""

    def select_value_as(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*OBSERVATION_KEY, col("value_c").alias(alias))

    joined = select_value_as(
        get_latest_values(filter_valid_readings(observations)), "stored"
    ).join(
        select_value_as(filter_valid_readings(expand_days(records)), "delivered"),
        list(OBSERVATION_KEY),
        "full",
    )
    abs_diff = F.abs(col("stored") - col("delivered"))
    return joined.groupBy("station", "element", year("date").alias("year")).agg(
        count_if(abs_diff <= _VALUE_TOLERANCE_C).alias("same_days"),
        count_if(abs_diff > _VALUE_TOLERANCE_C).alias("changed_days"),
        count_if(col("stored").isNull()).alias("archive_only_days"),
        count_if(col("delivered").isNull()).alias("store_only_days"),
    )


def _deduplicate_single_sort(readings: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate in one sort, co-locating each month's rows for better shuffle compression."""
    # Adding zero normalises -0.0 to 0.0, consistent with grouping by value.
    value = (col("value_c") + 0.0).alias("value_c")
    month = trunc("date", "month")
    projected = readings.select("station", "date", "element", value, "loaded_at")
    repartitioned = projected.repartition(
        num_partitions, "station", "element", month
    ).withColumn("month", month)
    key_window = Window.partitionBy(*OBSERVATION_KEY, "month")
    latest_first = key_window.orderBy(desc("loaded_at"), "value_c")
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = repartitioned.withColumns(
        {
            "copies": count("*").over(full_window),
            "distinct_values": size(collect_set("value_c").over(full_window)).cast(
                "bigint"
            ),
            "place": row_number().over(latest_first),
        }
    )
    return ranked.filter(col("place") == 1).drop("month", "place")


def _deduplicate_by_value(readings: DataFrame) -> DataFrame:
    """Deduplicate in two stages, aggregating by value first to spread a hot key across tasks."""
    value_counts = readings.groupBy(*OBSERVATION_KEY, "value_c").agg(
        F.max("loaded_at").alias("loaded_at"), count("*").alias("copies")
    )
    return value_counts.groupBy(*OBSERVATION_KEY).agg(
        max_by("value_c", F.struct(*_precedence())).alias("value_c"),
        F.max("loaded_at").alias("loaded_at"),
        F.sum("copies").alias("copies"),
        count("*").alias("distinct_values"),
    )


def _build_versions_single_sort(readings: DataFrame) -> DataFrame:
    """Build versions in one sort, co-locating each month's rows for better shuffle compression."""
    month = trunc("date", "month").alias("month")
    projected = readings.select(*OBSERVATION_KEY, "loaded_at", month, "value_c")
    repartitioned = projected.repartition("station", "element", "month")
    load_window = Window.partitionBy(*OBSERVATION_KEY, "month").orderBy(
        "loaded_at", "value_c"
    )
    is_lowest_in_load = ~equal_null("loaded_at", lag("loaded_at").over(load_window))
    loads = repartitioned.withColumn("lowest", is_lowest_in_load).filter("lowest")
    return _filter_value_changes(loads, load_window).select(
        "station",
        "date",
        "element",
        row_number().over(load_window).alias("version"),
        "value_c",
        col("loaded_at").alias("valid_from"),
        lead("loaded_at").over(load_window).alias("valid_to"),
    )


def _build_versions_by_hour(readings: DataFrame) -> DataFrame:
    """Build versions for observations with too many loads for a single task.

    Changes are detected and numbered within each load hour. Only the first row of each hour is then
    compared across hours, to determine whether it is a change and compute the version offset. This
    distributes a frequently reloaded observation across many tasks.
    """
    loads = (
        readings.groupBy(*OBSERVATION_KEY, "loaded_at")
        .agg(F.min("value_c").alias("value_c"))
        .withColumn("hour", unix_date(to_date("loaded_at")) * 24 + hour("loaded_at"))
    )
    hour_key = [*OBSERVATION_KEY, "hour"]
    hour_window = Window.partitionBy(*hour_key).orderBy("loaded_at")
    full_hour_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = _filter_value_changes(loads, hour_window).withColumns(
        {
            "number": row_number().over(hour_window),
            "next_change": lead("loaded_at").over(hour_window),
            "changes": count("*").over(full_hour_window),
            "last_value": last("value_c").over(full_hour_window),
        }
    )

    key_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("hour")
    repeat_flag = col("repeats").cast("int")
    first_change_sql = "if(repeats, next_change, loaded_at)"
    first_per_hour = (
        changes.filter(col("number") == 1)
        .withColumn(
            "repeats", equal_null("value_c", lag("last_value").over(key_window))
        )
        .withColumn(
            "offset",
            F.sum(col("changes") - repeat_flag).over(key_window) - col("changes"),
        )
        .withColumn(
            "next_hour", expr(f"lead({first_change_sql}) IGNORE NULLS").over(key_window)
        )
    )
    multi_change_hours = first_per_hour.filter(col("changes") > 1).select(
        *hour_key, "offset", "next_hour"
    )
    later_changes = changes.filter(col("number") > 1).join(multi_change_hours, hour_key)
    return later_changes.unionByName(
        first_per_hour.filter(~col("repeats")).drop("repeats")
    ).select(
        "station",
        "date",
        "element",
        (col("offset") + col("number")).cast("int").alias("version"),
        "value_c",
        col("loaded_at").alias("valid_from"),
        coalesce("next_change", "next_hour").alias("valid_to"),
    )


def _filter_value_changes(loads: DataFrame, load_window: WindowSpec) -> DataFrame:
    with_previous = loads.withColumn("replaced", lag("value_c").over(load_window))
    return with_previous.filter(~equal_null("value_c", "replaced")).drop("replaced")


def _precedence() -> list[Column]:
    return [col("loaded_at"), -col("value_c")]
