"""Versioned outputs with atomic replacement.

Every write goes to a new ``version=N`` directory and is committed by writing a marker file. A job
that fails midway leaves the previous version current, and nothing is ever overwritten or deleted.
Each output supports only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from homeworth.operators.ranking import first_per_group
from homeworth.session import map_concurrently
from homeworth.sources import files

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"
_FULL_SNAPSHOT_MARKER = "_WHOLE"


def _parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def list_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of an output's published versions, oldest first."""
    return [
        _parent_path(marker)
        for marker in files.glob_paths(spark, folder, f"version=*/{_PUBLISHED_MARKER}")
    ]


def get_current_version(spark: SparkSession, folder: str) -> str:
    versions = list_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return versions[-1]


def publish(spark: SparkSession, folder: str, write_fn: Callable[[str], object]) -> str:
    """Write the next version of an output with ``write_fn``, commit it, and return its path."""
    version_numbers = [
        int(path.rpartition("=")[2])
        for path in files.glob_paths(spark, folder, "version=*")
    ]
    path = f"{folder}/version={max(version_numbers, default=0) + 1:08d}"
    write_fn(path)
    files.write_json(spark, f"{path}/{_PUBLISHED_MARKER}", {})
    log.info("Published %s", path)
    return path


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as the new version of the table in ``folder`` and return the stored table."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        publish(spark, folder, df.write.parquet)
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(get_current_version(spark, folder))


def publish_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Build independent reports concurrently and publish each to ``{folder}/{name}``."""
    map_concurrently(
        spark, lambda name: publish_table(reports[name](), f"{folder}/{name}"), reports
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table of named partitions. Rewriting a partition replaces only that partition."""

    spark: SparkSession
    folder: str

    def put(self, partition: str, rows: DataFrame) -> DataFrame:
        """Publish one partition and return its stored rows."""
        return publish_table(rows, f"{self.folder}/part={quote(partition, safe='')}")

    def read(self) -> DataFrame:
        """Read the latest version of every partition, merging schemas. Missing columns are filled with null."""
        versions = [
            _parent_path(marker)
            for marker in files.glob_paths(
                self.spark, self.folder, f"part=*/version=*/{_PUBLISHED_MARKER}"
            )
        ]
        latest_by_partition = {_parent_path(version): version for version in versions}
        if not latest_by_partition:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}")
        return self.spark.read.option("mergeSchema", True).parquet(
            *latest_by_partition.values()
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Upserts write only the changed rows, and reads return the latest row for each key.

    The table is compacted whenever a read would have to merge more than ``max_versions`` versions.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    max_versions: int = 32

    def exists(self) -> bool:
        return bool(list_versions(self.spark, self.folder))

    def upsert(self, updates_df: DataFrame) -> None:
        publish(self.spark, self.folder, updates_df.write.parquet)
        if len(self.live_versions()) > self.max_versions:
            self.compact()

    def live_versions(self) -> list[str]:
        """Return the versions that a read must merge: the latest full snapshot and all later versions."""
        versions = list_versions(self.spark, self.folder)
        snapshots = {
            _parent_path(marker)
            for marker in files.glob_paths(
                self.spark, self.folder, f"version=*/{_FULL_SNAPSHOT_MARKER}"
            )
        }
        return versions[
            max(
                (i for i, version in enumerate(versions) if version in snapshots),
                default=0,
            ) :
        ]

    def read(self) -> DataFrame:
        versions = self.live_versions()
        if len(versions) <= 1:
            return read_published(self.spark, self.folder)
        rows = self.spark.read.option("basePath", _parent_path(versions[0])).parquet(
            *versions
        )
        return first_per_group(rows, self.keys, [desc("version")]).drop("version")

    def compact(self) -> None:
        """Merge the live versions into a full snapshot, so that reads can skip earlier versions."""
        merged_df = self.read()

        def write_snapshot(path: str) -> None:
            merged_df.write.parquet(path)
            files.write_json(self.spark, f"{path}/{_FULL_SNAPSHOT_MARKER}", {})

        publish(self.spark, self.folder, write_snapshot)
