"""Daily pipeline that combines history and live payloads into the published CSV table."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, lit

from stationlake.functions.dates import DEFAULT_ZONE, iana_zones
from stationlake.functions.flags import THRESHOLD_C
from stationlake.operators import layouts
from stationlake.operators.archive import OnMalformed
from stationlake.operators.daily_table import combine_daily, combine_days
from stationlake.operators.days import summarise_days
from stationlake.operators.frames import ROWS_PER_TASK
from stationlake.operators.live import get_latest_requests, prepare_live
from stationlake.operators.revisions import filter_loaded_before
from stationlake.plans.ingest import ingest_archive, long_table
from stationlake.schemas import BY_STATION
from stationlake.sources import filesystem
from stationlake.sources.daily_csv import PublishResult, write_daily_csv
from stationlake.sources.workspace import materialize

RUN_INTERVAL = timedelta(hours=24)


@dataclass(frozen=True)
class FlowOptions:
    """Options for building the daily table.

    Attributes:
        keys: The columns that identify a series; if empty, all rows form one series.
        zone: The IANA time zone used to derive the date of live readings.
        threshold: The maximum deviation from the mean, in degrees, for a day labelled Average.
        ordered: Whether to sort the published rows by date, live rows last.
    """

    keys: Sequence[str] = BY_STATION
    zone: str = DEFAULT_ZONE
    threshold: float = THRESHOLD_C
    ordered: bool = False

    def __post_init__(self):
        if self.zone not in iana_zones():
            raise ValueError(f"Not an IANA time zone: {self.zone}")


@dataclass(frozen=True)
class LakeRun(PublishResult):
    """A publish result with the ``layouts.count_rows_by_stage`` counts for the source lake."""

    files: int
    rows_loaded: int
    rows_normalized: int
    rows_complete: int


def publish_history(
    observations: DataFrame,
    payloads: DataFrame,
    output_path: str,
    options: FlowOptions = FlowOptions(),
    *,
    compressed: bool = False,
) -> PublishResult:
    """Replace ``output_path`` with the daily table from long-format history and live payloads."""
    live = prepare_live(payloads, options.zone)
    daily_table = combine_daily(observations, live, options.keys, options.threshold)
    return write_daily_csv(
        daily_table, output_path, ordered=options.ordered, compressed=compressed
    )


def publish_lake(
    lake_rows: DataFrame,
    payloads: DataFrame,
    output_path: str,
    options: FlowOptions = FlowOptions(),
    *,
    default_station: str | None = None,
    convert_all: bool = False,
) -> LakeRun:
    """Replace ``output_path`` with the daily table from mixed-layout files and live payloads.

    Rows with a null station are assigned ``default_station`` if set, or else form their own series.
    """
    file_metrics = Observation()
    load_metrics = Observation()
    history_metrics = Observation()
    loaded = layouts.load_lake(lake_rows, file_metrics)
    observed = loaded.observe(load_metrics, count("*").alias("rows_loaded"))
    history = layouts.normalize(observed, convert_all=convert_all).observe(
        history_metrics,
        count("*").alias("rows_normalized"),
        expr("count(year, month, day)").alias("rows_complete"),
    )
    if default_station is not None:
        history = history.fillna({"station": default_station})
    # Parsing the lake is expensive, so compute the baselines from materialized daily summaries.
    daily_summaries = materialize(
        summarise_days(history, keys=options.keys), "lake-days"
    )
    live = prepare_live(payloads, options.zone)
    daily_table = combine_days(daily_summaries, live, options.keys, options.threshold)
    result = write_daily_csv(daily_table, output_path, ordered=options.ordered)
    if result.records == result.live_rows:
        # Spark discards observed metrics for a stage that produces no rows, so recompute them.
        return LakeRun(
            **asdict(result), **layouts.count_rows_by_stage(loaded).first().asDict()
        )
    return LakeRun(
        **asdict(result), **file_metrics.get, **load_metrics.get, **history_metrics.get
    )


def summarise_run(spark: SparkSession, run: LakeRun) -> DataFrame:
    """Return one row with the per-stage counts and CSV output path of a ``publish_lake`` run."""
    count_fields = (
        "files",
        "rows_loaded",
        "rows_normalized",
        "rows_complete",
        "live_rows",
        "records",
    )
    return spark.range(1).select(
        *(lit(getattr(run, name)).cast("bigint").alias(name) for name in count_fields),
        lit(run.folder).alias("path"),
    )


def publish_archive(
    spark: SparkSession,
    archive_path: str,
    table_path: str,
    payloads: DataFrame,
    output_path: str,
    options: FlowOptions = FlowOptions(),
    *,
    on_malformed: OnMalformed = "fail",
    resume: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> PublishResult:
    """Ingest archive files into the long-format table, then publish the daily table from it.

    With ``resume``, ingestion is skipped if the table already has a ``_SUCCESS`` marker.
    Each ingestion task sorts and writes about ``rows_per_task`` day slots.
    """
    if not (resume and filesystem.exists(spark, f"{table_path}/_SUCCESS")):
        ingest_archive(spark, archive_path, table_path, on_malformed, rows_per_task)
    return publish_history(
        long_table(spark, table_path).read(), payloads, output_path, options
    )


def republish(
    observations: DataFrame,
    payloads: DataFrame,
    root: str,
    run_at: datetime,
    options: FlowOptions = FlowOptions(),
    *,
    compressed: bool = True,
) -> PublishResult:
    """Publish the daily table as of ``run_at`` (UTC) for one scheduled run.

    The table contains the history loaded before ``run_at`` and each station's latest request since
    the previous run. Readers of ``root`` see the previous release until this one is complete. Every
    run rewrites the full history, so the CSV part files are gzipped unless ``compressed`` is false.
    """
    latest_requests = get_latest_requests(payloads, run_at, RUN_INTERVAL)
    history = filter_loaded_before(observations, run_at)
    return publish_history(
        history, latest_requests, root, options, compressed=compressed
    )
