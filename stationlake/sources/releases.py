"""Versioned datasets that are replaced atomically while readers use the previous version."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationlake.operators.frames import empty_dataframe
from stationlake.sources import filesystem


@dataclass(frozen=True)
class Release:
    """A committed version of a dataset."""

    number: int
    folder: str


@dataclass(frozen=True)
class ReleaseManager:
    """Manages blue-green publishing under a root path. Assumes one writer at a time.

    A new release overwrites whichever of the two directories is inactive, and is then committed
    with an empty marker file. A run that stops before the commit leaves the current release
    untouched. Nothing is renamed, so this is also safe on object stores.
    """

    spark: SparkSession
    root: str

    def current(self) -> Release | None:
        """Return the latest committed release, if any."""
        markers = filesystem.list_names(self.spark, f"{self.root}/_releases")
        parts = (marker.split(".") for marker in markers)
        releases = [
            Release(int(number), f"{self.root}/{colour}") for number, colour in parts
        ]
        return max(releases, key=lambda release: release.number, default=None)

    @contextmanager
    def publishing(self, number: int | None = None) -> Iterator[str]:
        """Yield the directory to overwrite, and commit the release if the block succeeds."""
        current = self.current()
        if number is None:
            number = current.number + 1 if current else 1
        elif current and number <= current.number:
            raise ValueError(
                f"Release {number} does not follow release {current.number}."
            )
        colour = "green" if current and current.folder.endswith("/blue") else "blue"
        yield f"{self.root}/{colour}"
        filesystem.touch(self.spark, f"{self.root}/_releases/{number}.{colour}")


@dataclass(frozen=True)
class SnapshotTable:
    """A Parquet table that publishes each write as a new release."""

    spark: SparkSession
    root: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame before the first write."""
        current = ReleaseManager(self.spark, self.root).current()
        if current is None:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(current.folder)

    def replace(self, df: DataFrame) -> None:
        """Publish ``df`` as the new snapshot."""
        with ReleaseManager(self.spark, self.root).publishing() as folder:
            df.select(*self.schema.names).write.mode("overwrite").parquet(folder)
