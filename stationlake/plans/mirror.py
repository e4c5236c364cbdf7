"""Mirror job: sync raw archive files from a provider to a directory."""

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

from stationlake.operators.frames import lookup_join, anti_join
from stationlake.schemas import BIGINT, DATE, STRING, struct
from stationlake.sources.archive_provider import BLOCK_BYTES, ArchiveProvider
from stationlake.sources.filesystem import resolve_executor_filesystem, qualify_path
from stationlake.sources.partitioned import PartitionedTable
from stationlake.sources.workspace import materialize

NEW = "new"
REPLACED = "replaced"
UNCHANGED = "unchanged"
FAILED = "failed"

_OUTCOME_SCHEMA = struct(
    file_name=STRING, action=STRING, size_bytes=BIGINT, sha256=STRING, error=STRING
)
_TRANSFER_SCHEMA = struct(_OUTCOME_SCHEMA, staged=STRING)
_MANIFEST_KEY = ("run_date", "file_name")


@dataclass(frozen=True)
class ArchiveMirror:
    """A mirror of a provider's text files, with a manifest of each run's results.

    Executors stream files in blocks to a staging directory that readers ignore. A file is committed
    only if its download completed and it differs from the existing copy. Files that the provider
    no longer lists are retained. Concurrent writers are not supported.
    """

    spark: SparkSession
    raw_folder: str
    manifest_path: str

    @property
    def manifest(self) -> PartitionedTable:
        """Table of the ``action``, ``error`` and resulting size and checksum per run and file."""
        schema = struct(_OUTCOME_SCHEMA, run_date=DATE)
        return PartitionedTable(
            self.spark, self.manifest_path, schema, ["run_date"], ["file_name"]
        )

    def run(
        self, provider: ArchiveProvider, run_date: date, tasks: int | None = None
    ) -> DataFrame:
        """Download all listed files in ``tasks`` Spark tasks and return the run's manifest rows.

        The manifest is written before any file is committed. Retrying an interrupted run with the
        same date therefore completes it and still reports committed files as new or replaced.
        """
        folder = qualify_path(self.spark, self.raw_folder)
        tasks = tasks or self.spark.sparkContext.defaultParallelism
        listing_df = provider.listing(self.spark).repartition(tasks, "file_name")
        transfers_df = listing_df.mapInArrow(
            partial(_stage_files, provider, folder), _TRANSFER_SCHEMA
        )
        transfers_df = materialize(transfers_df, "transfers")
        self.manifest.merge(
            transfers_df.withColumn("run_date", lit(run_date)), _upsert_manifest_rows
        )
        staged_df = transfers_df.where(col("staged").isNotNull()).repartition(
            tasks, "file_name"
        )
        staged_df.mapInArrow(
            partial(_commit_staged_files, folder), _TRANSFER_SCHEMA
        ).count()
        return self.manifest.read().where(col("run_date") == run_date)


def escape_file_name(file_name: str) -> str:
    """Percent-encode a file name to prevent path traversal and Spark treating it as hidden."""
    escaped = quote(file_name, safe="") or "%"
    return re.sub("^[._]", lambda match: f"%{ord(match[0]):X}", escaped)


def _stage_files(
    provider: ArchiveProvider, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_executor_filesystem(folder)
    fs.create_dir(f"{root}/_incoming")
    for batch in batches:
        transfers = [
            _stage_file(provider, entry, fs, root) for entry in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(transfers, to_arrow_schema(_TRANSFER_SCHEMA))


def _stage_file(
    provider: ArchiveProvider, entry: Mapping[str, Any], fs: FileSystem, root: str
) -> dict:
    name = entry["file_name"]
    staging_path = f"{root}/_incoming/{uuid.uuid4().hex}"
    existing_metadata = _get_file_metadata(fs, f"{root}/{escape_file_name(name)}")
    error = None
    with fs.open_output_stream(staging_path) as file:
        try:
            for block in provider.fetch(entry):
                file.write(block)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
    if (
        error
        or (staged_metadata := _get_file_metadata(fs, staging_path))
        == existing_metadata
    ):
        fs.delete_file(staging_path)
        return {
            "file_name": name,
            "action": FAILED if error else UNCHANGED,
            "error": error,
            **existing_metadata,
        }
    return {
        "file_name": name,
        "action": REPLACED if existing_metadata else NEW,
        "staged": staging_path,
        **staged_metadata,
    }


def _get_file_metadata(fs: FileSystem, path: str) -> dict:
    """Return a file's ``size_bytes`` and ``sha256``, or an empty dict if it does not exist."""
    if not fs.get_file_info(path).is_file:
        return {}
    digest = hashlib.sha256()
    with fs.open_input_file(path) as file:
        while block := file.read(BLOCK_BYTES):
            digest.update(block)
        return {"size_bytes": file.size(), "sha256": digest.hexdigest()}


def _commit_staged_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = resolve_executor_filesystem(folder)
    for batch in batches:
        for transfer in batch.to_pylist():
            # A previous attempt of this task may have already moved the file.
            if fs.get_file_info(transfer["staged"]).is_file:
                fs.move(
                    transfer["staged"],
                    f"{root}/{escape_file_name(transfer['file_name'])}",
                )
        yield batch


def _upsert_manifest_rows(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Upsert manifest rows, preserving NEW or REPLACED when a rerun finds the file unchanged."""
    join_keys = [*_MANIFEST_KEY, "sha256"]
    changes_df = stored.where(col("action").isin(NEW, REPLACED))
    rows = lookup_join(
        rows, changes_df.select(*join_keys, col("action").alias("recorded")), join_keys
    )
    preserved_action = when(col("action") == UNCHANGED, col("recorded"))
    rows = rows.withColumn("action", coalesce(preserved_action, "action")).select(
        *stored.columns
    )
    return anti_join(stored, rows, _MANIFEST_KEY).unionByName(rows)
