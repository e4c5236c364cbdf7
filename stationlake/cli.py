"""Run weather-station jobs on Spark. Each command prints a one-line JSON summary of its output."""

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from stationlake import queries
from stationlake.operators.dashboard import WHOLE_YEAR
from stationlake.operators.frames import empty_dataframe
from stationlake.plans import daily_flow, history_store, ingest, live_store, polling
from stationlake.plans.baseline_store import BaselineStore
from stationlake.plans.dashboard_refresh import refresh_dashboard
from stationlake.plans.mirror import ArchiveMirror
from stationlake.schemas import BY_STATION, LIVE_PAYLOADS
from stationlake.session import build_session
from stationlake.sources.archive_files import read_deliveries
from stationlake.sources.archive_provider import HttpIndexProvider
from stationlake.sources.filesystem import validate_no_overlap
from stationlake.sources.lake_files import read_lake_files
from stationlake.sources.partitioned import ROWS_PER_FILE
from stationlake.sources.tables import read_with_schema, stream_with_schema
from stationlake.sources.weather_service import HttpTransport, RetryPolicy
from stationlake.sources.workspace import new_scratch_path
from stationlake.streaming.archive_ingest import ArchiveIngest
from stationlake.streaming.baseline_revisions import BaselineRevisions
from stationlake.streaming.daily_extremes import DailyExtremes
from stationlake.streaming.feed_outages import FeedOutages
from stationlake.streaming.flag_alerts import FlagAlerts
from stationlake.streaming.live_scoring import LatestReading, LiveScoring, ScoringJob

STREAM_JOBS = {
    "ingest-archive": ArchiveIngest,
    "score-live": LiveScoring,
    "latest-reading": LatestReading,
    "flag-alerts": FlagAlerts,
    "daily-extremes": DailyExtremes,
    "feed-outages": FeedOutages,
    "baseline-revisions": BaselineRevisions,
}

Option = Callable[[ArgumentParser], object]
Runner = Callable[[SparkSession, Namespace], dict]

# Options whose values are paths.
_INPUTS = (
    "archive",
    "lake",
    "locations",
    "observations",
    "payloads",
    "published",
    "data",
)
_OUTPUTS = ("table", "output", "store", "accepted", "refused", "raw", "manifest")

_COMMANDS: dict[str, tuple[Runner, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="stationlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    args = parser.parse_args(argv)
    spark = build_session(f"stationlake {args.command}")
    try:
        _validate_no_path_overlap(spark, args)
        print(json.dumps(args.run(spark, args)))
    except ValueError as exc:
        parser.error(str(exc))


def _validate_no_path_overlap(spark: SparkSession, args: Namespace) -> None:
    paths = {
        name: path for name in _INPUTS + _OUTPUTS if (path := getattr(args, name, None))
    }
    for option, other_option in permutations(paths, 2):
        if option in _OUTPUTS:
            validate_no_overlap(spark, paths[option], paths[other_option])


def _command(name: str, *options: Option) -> Callable[[Runner], Runner]:
    def register(handler: Runner) -> Runner:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(flag: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def _required_option(flag: str, help_text: str, **kwargs) -> Option:
    return _option(flag, help_text, required=True, **kwargs)


def _option_with_default(
    flag: str, help_text: str, default: str | float, **kwargs
) -> Option:
    help_text = f"{help_text} (default: {default})"
    return _option(flag, help_text, default=default, type=type(default), **kwargs)


def _flag_option(flag: str, help_text: str) -> Option:
    return _option(flag, help_text, action="store_true")


_ARCHIVE = _required_option(
    "--archive", "fixed-width files: a file, a pattern or a folder"
)
_LAKE = _required_option(
    "--lake", "folder tree of Parquet files in any of the three layouts"
)
_LONG_TABLE = _required_option("--table", "long table to write")
_OBSERVATIONS = _required_option("--observations", "Parquet table of long observations")
_PAYLOADS = _required_option("--payloads", "Parquet table of landed service answers")
_ON_MALFORMED = _option_with_default(
    "--on-malformed",
    "for lines with an unreadable year or month",
    "fail",
    choices=("fail", "drop"),
)
_FLOW = (
    _required_option("--output", "where the CSV table is published"),
    _option("--payloads", "Parquet table of landed service answers, for the live rows"),
    _option_with_default(
        "--zone", "wall clock of the live rows", daily_flow.FlowOptions.zone
    ),
    _option_with_default(
        "--threshold",
        "degrees that are still Average",
        daily_flow.FlowOptions.threshold,
    ),
    _flag_option("--pooled", "treat all stations as one series"),
    _flag_option("--ordered", "sort by date, live rows last"),
)
_LAKE_HISTORY = (
    _LAKE,
    _option("--default-station", "station of the rows that name none"),
    _flag_option(
        "--convert-all", "read every legacy value as Fahrenheit, not only temperatures"
    ),
)
_POLLING = (
    _required_option("--locations", "Parquet table of places"),
    _required_option("--endpoint", "URL of the current-weather service"),
    _option_with_default("--tries", "tries per location", RetryPolicy.tries),
    _option_with_default(
        "--wait-seconds", "pause between tries", RetryPolicy.wait_seconds
    ),
    _option(
        "--tasks",
        "number of tasks that ask the service (default: one per core)",
        type=int,
    ),
)


@_command(
    "mirror",
    _required_option("--index", "URL of the provider's page of links"),
    _required_option("--raw", "folder of raw archive files to keep in step"),
    _required_option("--manifest", "table of what each run did"),
    _required_option(
        "--run-date", "day of the run; repeat it after a stop", type=date.fromisoformat
    ),
    _option_with_default(
        "--suffix", "ending of the files to fetch", HttpIndexProvider.suffix
    ),
    _option("--tasks", "number of tasks that fetch (default: one per core)", type=int),
)
def _mirror(spark: SparkSession, args: Namespace) -> dict:
    """Fetch a provider's archive files, and replace those that changed."""
    mirror = ArchiveMirror(spark, args.raw, args.manifest)
    manifest_df = mirror.run(
        HttpIndexProvider(args.index, args.suffix), args.run_date, args.tasks
    )
    return {"path": args.raw, **dict(manifest_df.groupBy("action").count().collect())}


@_command("ingest", _ARCHIVE, _LONG_TABLE, _ON_MALFORMED)
def _ingest(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite a long-format table with the contents of archive files."""
    return {
        "path": ingest.ingest_archive(
            spark, args.archive, args.table, args.on_malformed
        ).path
    }


@_command(
    "land-archive", _ARCHIVE, _required_option("--lines", "table of lines to append to")
)
def _land_archive(spark: SparkSession, args: Namespace) -> dict:
    """Append delivered archive files to a table of numbered lines."""
    read_deliveries(spark, args.archive).write.mode("append").parquet(args.lines)
    return {"path": args.lines}


@_command("poll", *_POLLING, _PAYLOADS)
def _poll(spark: SparkSession, args: Namespace) -> dict:
    """Fetch current conditions for every location and store the raw responses."""
    _poll_locations(spark, args)
    return {"path": args.payloads}


@_command("publish", *_LAKE_HISTORY, *_FLOW)
def _publish(spark: SparkSession, args: Namespace) -> dict:
    """Publish the flagged daily table as CSV from lake data and live payloads."""
    return _publish_lake(spark, args, _read_payloads(spark, args))


@_command("daily", *_LAKE_HISTORY, *_POLLING, *_FLOW)
def _daily(spark: SparkSession, args: Namespace) -> dict:
    """Poll every location and publish the daily table from lake data and the new readings."""
    return _publish_lake(spark, args, _poll_locations(spark, args))


def _poll_locations(spark: SparkSession, args: Namespace) -> DataFrame:
    locations = read_with_schema(spark, "locations", args.locations)
    landing_path = args.payloads or new_scratch_path(spark, "landed-answers")
    policy = RetryPolicy(args.tries, args.wait_seconds)
    return polling.poll(
        locations, HttpTransport(args.endpoint), landing_path, policy, args.tasks
    )


def _publish_lake(spark: SparkSession, args: Namespace, payloads: DataFrame) -> dict:
    published = daily_flow.publish_lake(
        read_lake_files(spark, args.lake),
        payloads,
        args.output,
        _flow_options(args),
        default_station=args.default_station,
        convert_all=args.convert_all,
    )
    return asdict(published)


@_command(
    "publish-archive",
    _ARCHIVE,
    _LONG_TABLE,
    *_FLOW,
    _ON_MALFORMED,
    _flag_option("--resume", "reuse the long table if an earlier run finished it"),
)
def _publish_archive(spark: SparkSession, args: Namespace) -> dict:
    """Ingest archive files, then publish the daily table."""
    published = daily_flow.publish_archive(
        spark,
        args.archive,
        args.table,
        _read_payloads(spark, args),
        args.output,
        _flow_options(args),
        on_malformed=args.on_malformed,
        resume=args.resume,
    )
    return asdict(published)


@_command(
    "republish",
    _OBSERVATIONS,
    _required_option(
        "--run-at",
        "ISO time of the run, UTC unless stated",
        type=datetime.fromisoformat,
    ),
    *_FLOW,
)
def _republish(spark: SparkSession, args: Namespace) -> dict:
    """Publish the daily table as of a run time while the previous version stays readable."""
    history = read_with_schema(spark, "observations", args.observations)
    payloads = _read_payloads(spark, args)
    options = _flow_options(args)
    return asdict(
        daily_flow.republish(history, payloads, args.output, args.run_at, options)
    )


@_command(
    "dashboard",
    _required_option("--published", "the published CSV table"),
    _required_option("--output", "folder for the datasets"),
    _required_option("--year", "year to show", type=int),
    _option_with_default(
        "--month",
        "month to show, or 0 for the whole year",
        WHOLE_YEAR,
        choices=range(13),
    ),
)
def _dashboard(spark: SparkSession, args: Namespace) -> dict:
    """Write the dashboard's datasets for a year and month."""
    datasets = refresh_dashboard(
        spark, args.published, args.output, args.year, args.month
    )
    return {"path": args.output, "datasets": list(datasets)}


@_command(
    "compact",
    _required_option("--store", "store of observations"),
    _option_with_default("--max-rows", "most rows in a file", ROWS_PER_FILE),
)
def _compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact the small files that repeated loads leave in a store's partitions."""
    store = history_store.observation_store(spark, args.store)
    if not store.exists():
        raise ValueError(f"There is no store at {args.store}.")
    store.with_stored_columns().compact(args.max_rows)
    return {"path": store.path, "files": store.files().count()}


@_command("upsert", _ARCHIVE, _required_option("--store", "store of observations"))
def _upsert(spark: SparkSession, args: Namespace) -> dict:
    """Upsert newly delivered archive months into an observation store."""
    store = history_store.observation_store(spark, args.store)
    history_store.upsert_deliveries(store, read_deliveries(spark, args.archive))
    return {"path": store.path}


@_command(
    "deduplicate",
    _OBSERVATIONS,
    _required_option("--store", "store of readings to replace"),
)
def _deduplicate(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite a reading store with the current value of every observation."""
    store = history_store.reading_store(spark, args.store)
    history_store.store_current_readings(
        store, read_with_schema(spark, "observations", args.observations)
    )
    return {"path": store.path}


@_command(
    "backfill",
    _LAKE,
    _required_option("--store", "store of readings"),
    _required_option("--default-station", "station of the rows that name none"),
)
def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Backfill missing readings from a lake into a reading store."""
    store = history_store.reading_store(spark, args.store)
    history_store.backfill_from_lake(
        store, read_lake_files(spark, args.lake), args.default_station
    )
    return {"path": store.path}


@_command(
    "quarantine",
    _OBSERVATIONS,
    _required_option("--accepted", "table for the sound rows"),
    _required_option("--refused", "table for the other rows"),
)
def _quarantine(spark: SparkSession, args: Namespace) -> dict:
    """Split observations into accepted and rejected rows, recording each rejection reason."""
    history_store.quarantine(
        spark.read.parquet(args.observations), args.accepted, args.refused
    )
    return {"accepted": args.accepted, "refused": args.refused}


@_command(
    "merge-live", _PAYLOADS, _required_option("--store", "table of live readings")
)
def _merge_live(spark: SparkSession, args: Namespace) -> dict:
    """Merge landed payloads into the table of live readings."""
    live_store.merge_payloads(
        live_store.open_live_store(spark, args.store), _read_payloads(spark, args)
    )
    return {"path": args.store}


@_command(
    "baselines",
    _OBSERVATIONS,
    _required_option("--store", "baseline store"),
    _required_option(
        "--batch", "number of this load, which must rise from load to load", type=int
    ),
)
def _update_baselines(spark: SparkSession, args: Namespace) -> dict:
    """Incrementally update stored baselines with a numbered batch of observations."""
    batch_df = read_with_schema(spark, "observations", args.observations)
    applied = BaselineStore(spark, args.store).fold_in(args.batch, batch_df)
    return {"path": args.store, "applied": applied}


@_command(
    "stream",
    _option("job", "the job to run", choices=STREAM_JOBS),
    _required_option("--landing", "folder in which the job's Parquet files land"),
    _required_option("--root", "folder for the job's tables and checkpoint"),
    _option("--baselines", "baseline store, for the jobs that score readings"),
    _option("--every", "keep running at this interval, such as '5 minutes'"),
    _option("--files-per-batch", "most files in one micro-batch", type=int),
)
def _stream(spark: SparkSession, args: Namespace) -> dict:
    """Run a streaming job until it has caught up, or indefinitely with --every."""
    job_cls = STREAM_JOBS[args.job]
    baselines = []
    if issubclass(job_cls, ScoringJob):
        if args.baselines is None:
            raise ValueError(f"The {args.job} stream needs --baselines.")
        baselines.append(BaselineStore(spark, args.baselines))
    job = job_cls(spark, args.root, *baselines)
    stream_df = stream_with_schema(spark, job.reads, args.landing, args.files_per_batch)
    job.start(stream_df, args.every).awaitTermination()
    return {"path": args.root}


@_command(
    "query",
    _option(
        "name",
        "one of: %(choices)s",
        choices=sorted(queries.catalogue()),
        metavar="name",
    ),
    _required_option("--data", "folder of the standard tables"),
    _required_option("--output", "folder to replace with the result"),
)
def _query(spark: SparkSession, args: Namespace) -> dict:
    """Run a predefined query and write the result as Parquet."""
    queries.catalogue()[args.name](spark, args.data).write.mode("overwrite").parquet(
        args.output
    )
    return {"path": args.output}


def _read_payloads(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.payloads is None:
        return empty_dataframe(spark, LIVE_PAYLOADS)
    return read_with_schema(spark, "live_payloads", args.payloads)


def _flow_options(args: Namespace) -> daily_flow.FlowOptions:
    keys = () if args.pooled else BY_STATION
    return daily_flow.FlowOptions(keys, args.zone, args.threshold, args.ordered)
