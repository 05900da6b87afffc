"""Persisted manifest of delimited input files, used to ensure that none is silently skipped."""

from __future__ import annotations

import csv
import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, to_json
from pyspark.sql.types import ArrayType, StringType, StructType

from homeworth.session import run_concurrently
from homeworth.sources.delimited import Header
from homeworth.sources.scratch import stage
from homeworth.sources.task_files import open_file


class IncompleteManifestError(OSError):
    """Raised when listed files are missing from the manifest, so a load would silently drop their rows."""


@dataclass(frozen=True)
class Manifest:
    """A persisted ``table`` of ``n_files`` rows: ``path``, ``folder``, ``n_bytes``, ``modified`` and ``header``.

    Header names are lowercased. An empty file has an empty header.
    """

    table: DataFrame
    n_files: int

    @classmethod
    def of(cls, files_df: DataFrame, sep: str) -> Manifest:
        """Build a manifest from a ``list_files`` DataFrame. Tasks read only the first line of each file."""
        schema = StructType([*files_df.schema]).add("header", ArrayType(StringType()))
        with_headers = files_df.mapInArrow(partial(_append_header_column, sep), schema)
        staged, n_listed = run_concurrently(
            files_df.sparkSession, lambda: stage(with_headers), files_df.count
        )
        _validate_file_count(staged.rows, n_listed)
        return cls(staged.table, n_listed)

    def headers(self) -> dict[str, dict[str, Header]]:
        """Return ``{folder: {path: header}}`` for all non-empty files, sorted by folder and path.

        Paths are collected because Spark needs them to plan a scan. Each distinct header is collected only once.
        """
        hashed = self.table.withColumn("layout", sha2(to_json("header"), 256))
        headers_by_hash = {
            header_hash: tuple(names)
            for header_hash, names in hashed.select("layout", "header")
            .distinct()
            .collect()
        }
        entries = hashed.select("folder", "path", "layout").collect()
        _validate_file_count(len({entry.path for entry in entries}), self.n_files)
        headers_by_folder = {}
        for folder, path, header_hash in sorted(entries):
            if headers_by_hash[header_hash]:
                headers_by_folder.setdefault(folder, {})[path] = headers_by_hash[
                    header_hash
                ]
        return headers_by_folder


def _validate_file_count(n_found: int, n_listed: int) -> None:
    if n_found != n_listed:
        raise IncompleteManifestError(
            f"{n_listed} files were listed, but the manifest has {n_found}"
        )


def _append_header_column(
    sep: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = [_read_header(path, sep) for path in batch["path"].to_pylist()]
        yield batch.append_column("header", pa.array(headers, pa.list_(pa.string())))


def _read_header(path: str, sep: str) -> list[str]:
    with open_file(path) as stream:
        text_stream = io.TextIOWrapper(
            gzip.open(stream) if path.endswith(".gz") else stream,
            "utf-8-sig",
            newline="",
        )
        return [
            name.lower() for name in next(csv.reader(text_stream, delimiter=sep), [])
        ]
