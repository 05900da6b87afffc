"""File listing and access for tasks that copy files or read part of each, such as a header line or archive member."""

from __future__ import annotations

import re
import shutil
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession

from homeworth.sources import files

_COPY_CHUNK_BYTES = 8 << 20


def list_files(spark: SparkSession, root: str, name_pattern: str = "*") -> DataFrame:
    """Recursively list the files under ``root`` that match ``name_pattern``, without reading their contents.

    The result is partitioned by file size and has the columns ``path``, ``folder`` (the parent directory name),
    ``n_bytes`` and ``modified``.
    """
    if not files.exists(spark, root):
        raise FileNotFoundError(f"The folder {root} does not exist")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return reader.load(root).selectExpr(
        "path",
        "split_part(path, '/', -2) AS folder",
        "length AS n_bytes",
        "modificationTime AS modified",
    )


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and the path within it."""
    uri = quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
    return fs.FileSystem.from_uri(f"file:{uri}" if uri.startswith("/") else uri)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access from within a task."""
    filesystem, arrow_path = file_system(path)
    return filesystem.open_input_file(arrow_path)


def copy_table(spark: SparkSession, source: str, destination: str) -> None:
    """Copy a flat directory of Parquet files to a new path. Tasks copy raw bytes to avoid re-encoding rows.

    Falls back to a Spark read and write if Arrow cannot access the file system.
    """
    if files.exists(spark, destination):
        raise FileExistsError(f"{destination} exists already")
    source, destination = _qualify_path(spark, source), _qualify_path(
        spark, destination
    )
    files.make_folder(spark, parent_dir := destination.rpartition("/")[0])
    if not (_is_accessible_dir(source) and _is_accessible_dir(parent_dir)):
        spark.read.parquet(source).write.parquet(destination)
        return

    def copy_file(file: Row) -> None:
        filesystem, arrow_path = file_system(
            f"{destination}/{file.path.rpartition('/')[2]}"
        )
        with open_file(file.path) as src, filesystem.open_output_stream(
            arrow_path, compression=None
        ) as dst:
            shutil.copyfileobj(src, dst, _COPY_CHUNK_BYTES)

    files.make_folder(spark, destination)
    list_files(spark, source, "*.parquet").foreach(copy_file)


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically in every process."""
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _is_accessible_dir(path: str) -> bool:
    try:
        filesystem, arrow_path = file_system(path)
        return filesystem.get_file_info(arrow_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False
