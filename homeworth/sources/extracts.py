"""Ingestion of quarterly listing extracts: directories of gzipped CSV files with a leading index column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homeworth.session import map_concurrently
from homeworth.sources.catalog import GZIP_SUFFIX, SEPARATOR
from homeworth.sources.delimited import read_by_name
from homeworth.sources.manifest import Manifest
from homeworth.sources.schemas import LISTINGS, COLUMN_RENAMES
from homeworth.sources.task_files import list_files
from homeworth.sources.versioned import PartitionedTable

EXPECTED_HEADER = ("", *LISTINGS.names)


def normalize_listing_columns(listings: DataFrame) -> DataFrame:
    """Rename the source columns to their normalized names and drop the two redundant label columns."""
    return listings.select(*COLUMN_RENAMES).toDF(*COLUMN_RENAMES.values())


def ingest_extracts(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """Ingest the extracts under ``root`` into one partitioned table and return it.

    An extract is identified by its directory name; reloading it overwrites only its own partition. Nothing is
    written unless every file has the expected header. ``read_ingestion_manifest`` lists the source files.
    """
    manifest = Manifest.of(list_files(spark, root, f"*{GZIP_SUFFIX}"), SEPARATOR)
    headers_by_extract = manifest.headers()
    if not headers_by_extract:
        raise FileNotFoundError(f"There are no extracts under {root}")
    for file_headers in headers_by_extract.values():
        for path, header in file_headers.items():
            if header != EXPECTED_HEADER:
                raise ValueError(
                    f"{path} has an unexpected header: {SEPARATOR.join(header)}"
                )

    table = PartitionedTable(spark, table_dir)

    def write_extract(name: str) -> None:
        table.put(
            name,
            normalize_listing_columns(
                read_by_name(spark, headers_by_extract[name], LISTINGS, SEPARATOR)
            ),
        )
        _get_manifest_table(spark, table_dir).put(
            name, manifest.table.filter(col("folder") == name)
        )

    map_concurrently(spark, write_extract, headers_by_extract)
    return table.read()


def read_ingestion_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the manifest of source files from the latest load of each extract."""
    return _get_manifest_table(spark, table_dir).read()


def _get_manifest_table(spark: SparkSession, table_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{table_dir}/manifest")
