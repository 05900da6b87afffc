"""Helpers for directory listings and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a new JSON file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=indent, ensure_ascii=False).encode())
    finally:
        stream.close()


def write_json_atomic(
    spark: SparkSession, directory: str, name: str, document: Any
) -> None:
    """Write a new single-line JSON file via a hidden temporary file, so readers never see a partial write."""
    write_json(spark, f"{directory}/_{name}", document, indent=None)
    fs, temp_path = resolve_hadoop_path(spark, f"{directory}/_{name}")
    if not fs.rename(temp_path, resolve_hadoop_path(spark, f"{directory}/{name}")[1]):
        raise OSError(f"{name} could not be added to {directory}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
