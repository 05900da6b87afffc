"""Catalog of the five raw input datasets, each stored in any number of directories named after it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from homeworth.functions.columns import any_of
from homeworth.sources import schemas
from homeworth.sources.delimited import read_by_name
from homeworth.sources.manifest import Manifest
from homeworth.sources.tables import nan_to_null
from homeworth.sources.task_files import list_files

SEPARATOR = ";"
GZIP_SUFFIX = ".csv.gz"


@dataclass(frozen=True)
class Dataset:
    table: str
    schema: StructType
    is_gzip: bool = True


# Keyed by the name of the directories that contain the dataset.
DATASETS = {
    "assets": Dataset("listings", schemas.LISTINGS),
    "ine": Dataset("census_sections", schemas.CENSUS_SECTIONS),
    "osm": Dataset("map_points", schemas.MAP_POINTS),
    "pois": Dataset("landmarks", schemas.LANDMARKS, is_gzip=False),
    "polygons": Dataset("zones", schemas.ZONES),
}


def build_catalog_manifest(
    spark: SparkSession, root: str, names: Iterable[str] = DATASETS
) -> Manifest:
    """Build a manifest of the files under ``root`` that match a dataset's directory name and compression."""
    is_gzip = col("path").endswith(GZIP_SUFFIX)
    is_dataset_file = any_of(
        (col("folder") == name) & (is_gzip == DATASETS[name].is_gzip) for name in names
    )
    return Manifest.of(list_files(spark, root).filter(is_dataset_file), SEPARATOR)


def load_catalog(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = DATASETS,
    aliases: Mapping[str, str] | None = None,
    number_rows: bool = False,
    **csv_options: object,
) -> dict[str, DataFrame]:
    """Load each dataset from all directories named after it under ``root``, skipping files with the wrong compression.

    ``aliases`` maps alternative lowercase header names to schema column names. For extracts without a ``row_id``,
    ``number_rows`` generates one from file and line order. ``csv_options`` are passed to Spark's CSV reader.
    """
    datasets = {name: DATASETS[name] for name in names}
    headers = build_catalog_manifest(spark, root, datasets).headers()
    distinct_headers = {
        header for file_headers in headers.values() for header in file_headers.values()
    }
    resolved_headers = {
        header: tuple((aliases or {}).get(c, c) for c in header)
        for header in distinct_headers
    }

    # multiLine costs no parallelism here: the only uncompressed files are a few small landmark files.
    catalog = {}
    csv_options = {"multiLine": True, **csv_options}
    for name, dataset in datasets.items():
        file_headers = {
            path: resolved_headers[header]
            for path, header in headers.get(name, {}).items()
        }
        if not file_headers:
            compression = "gzip" if dataset.is_gzip else "plain"
            raise FileNotFoundError(
                f"No folder named {name!r} under {root} holds a {compression} file"
            )
        row_id_column = (
            "row_id" if number_rows and "row_id" in dataset.schema.names else None
        )
        catalog[name] = nan_to_null(
            read_by_name(
                spark,
                file_headers,
                dataset.schema,
                SEPARATOR,
                row_id_column,
                **csv_options,
            )
        )
    return catalog
