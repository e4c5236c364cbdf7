"""Reader for a directory tree of Parquet files with inconsistent columns and column types."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from urllib.parse import unquote

import pandas as pd
import pyarrow.parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnan,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructField

from stationlake.operators.frames import empty_dataframe
from stationlake.operators.layouts import LAKE_SUFFIX
from stationlake.schemas import LAKE_ROWS, STRING
from stationlake.sources.filesystem import (
    find_hidden_paths,
    escape_glob,
    resolve_executor_filesystem,
)
from stationlake.sources.workspace import cached

_RECURSIVE_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": f"*{LAKE_SUFFIX}",
}
_UNKNOWN_TYPES = "unknown"
# Staging and metadata directories, whose files are uncommitted or are not table data.
_STAGING_DIR_PATTERN = re.compile(
    r"/(?:_journal|_temporary|_spark_metadata|_delta_log|\.\w+-staging[^/]*)$"
)
_STORED_FIELDS = [
    field for field in LAKE_ROWS if field.name not in ("file_path", "row_no")
]


def read_lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all ``.parquet`` files under ``root`` into a DataFrame with the ``LAKE_ROWS`` schema.

    Spark cannot merge conflicting types, such as a string and an integer ``year``. Executors
    therefore read the footers, files with the same column types share one native scan, and the
    scans are cast and unioned. Missing columns are null. ``load_lake`` parses directory names.

    Hidden directories are included, except for staging directories. Spark cannot read a file whose
    name starts with ``_`` or ``.``, so such files are reported in a ``ValueError``.
    On a file system that Arrow cannot open, files may differ in their columns but not in types.
    """
    file_listing = (
        spark.read.format("binaryFile")
        .options(**_RECURSIVE_READ_OPTIONS)
        .load(_find_scan_roots(spark, root))
    )
    uris = file_listing.select(col("_metadata.file_path").alias("uri"))
    with cached(
        uris.mapInPandas(_with_column_types, "uri string, types string")
    ) as files:
        paths_by_types = _group_paths_by_schema(files)
    scans = (
        _scan_parquet(spark, paths, merge_schemas=types == _UNKNOWN_TYPES)
        for types, paths in paths_by_types.items()
    )
    return reduce(DataFrame.unionByName, scans, empty_dataframe(spark, LAKE_ROWS))


def _find_scan_roots(spark: SparkSession, root: str) -> list[str]:
    """Return the root and its hidden subdirectories, which Spark skips unless passed explicitly."""
    roots, hidden_files = [root], []
    for folder in roots:
        for path, is_directory in find_hidden_paths(spark, folder):
            if is_directory and not _STAGING_DIR_PATTERN.search(path):
                roots.append(escape_glob(path))
            elif not is_directory and path.endswith(LAKE_SUFFIX):
                hidden_files.append(path)
    if hidden_files:
        sample_paths = ", ".join(hidden_files[:20])
        raise ValueError(
            f"Rename the {len(hidden_files)} files that Spark takes as hidden: {sample_paths}"
        )
    return roots


def _group_paths_by_schema(files: DataFrame) -> dict[str, list[str]]:
    """Group paths by schema, collapsing each single-schema leaf directory into one path."""
    files = files.withColumn("folder", regexp_replace("uri", "/[^/]*$", ""))
    schemas_by_dir = defaultdict(list)
    for folder, types in files.select("folder", "types").distinct().collect():
        schemas_by_dir[folder].append(types)
    parent_dirs = {
        folder[: slash.start()]
        for folder in schemas_by_dir
        for slash in re.finditer("/", folder)
    }
    mixed_dirs = {
        folder
        for folder, schemas in schemas_by_dir.items()
        if len(schemas) > 1 or folder in parent_dirs
    }
    scan_targets = [
        (folder, schemas[0])
        for folder, schemas in schemas_by_dir.items()
        if folder not in mixed_dirs
    ]
    scan_targets += (
        files.where(col("folder").isin(mixed_dirs)).select("uri", "types").collect()
    )
    paths_by_types = defaultdict(list)
    for uri, types in scan_targets:
        paths_by_types[types].append(escape_glob(unquote(uri)))
    return paths_by_types


def _with_column_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(types=batch["uri"].map(_read_column_types))


def _read_column_types(uri: str) -> str:
    try:
        filesystem, path = resolve_executor_filesystem(unquote(uri))
    except (pyarrow.ArrowException, OSError):
        return _UNKNOWN_TYPES
    file_schema = pyarrow.parquet.read_schema(path, filesystem=filesystem)
    types = {column.name.lower(): str(column.type) for column in file_schema}
    return json.dumps([types.get(field.name) for field in _STORED_FIELDS])


def _scan_parquet(
    spark: SparkSession, paths: list[str], *, merge_schemas: bool
) -> DataFrame:
    df = spark.read.options(
        **_RECURSIVE_READ_OPTIONS, mergeSchema=merge_schemas
    ).parquet(*paths)
    source_fields = {field.name.lower(): field for field in df.schema}
    # Escape literal plus signs in the path, which URL decoding would turn into spaces.
    encoded_path = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    return df.select(
        url_decode(encoded_path).alias("file_path"),
        (col("_metadata.row_index") + 1).alias("row_no"),
        *(
            _cast_to_declared_type(field, source_fields.get(field.name))
            for field in _STORED_FIELDS
        ),
    )


def _cast_to_declared_type(
    target_field: StructField, source_field: StructField | None
) -> Column:
    value = col(source_field.name) if source_field else lit(None)
    if (
        source_field
        and target_field.dataType == STRING
        and source_field.dataType.typeName() in ("float", "double")
    ):
        value = when(~isnan(value), value)
    return value.try_cast(target_field.dataType).alias(target_field.name)
