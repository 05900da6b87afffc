"""Readers for CSV files inside ZIP archives, which Spark does not support natively."""

from __future__ import annotations

import csv
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from homeworth.sources.schemas import ADDRESSES
from homeworth.sources.task_files import list_files, open_file

REGISTER_MEMBER = "register/addresses.csv"
REGISTER_ENCODING = "ISO-8859-1"
REGISTER_COLUMNS = (
    "cod_ndp",
    "via_clase",
    "via_nombre",
    "numero",
    "distrito",
    "barrio",
    "latitud",
    "longitud",
)


def read_zipped_csv(
    spark: SparkSession,
    directory: str,
    member: str,
    schema: StructType,
    sep: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read the ``schema`` columns from ``member`` of every archive in a directory. Empty strings become null.

    Tasks stream the member in blocks, so no archive has to fit in memory, and other members are not read.
    """
    archives = list_files(spark, directory, "*.{zip,ZIP}").select("path")
    arrow_schema = to_arrow_schema(schema)

    def is_member_missing(path: str) -> bool:
        with open_file(path) as stream, zipfile.ZipFile(stream) as archive:
            return member not in archive.namelist()

    def find_invalid_archives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                [is_member_missing(path) for path in batch["path"].to_pylist()]
            )

    def read_archive(path: str) -> Iterator[pa.RecordBatch]:
        with open_file(path) as stream, zipfile.ZipFile(
            stream
        ) as archive, archive.open(member) as csv_file:
            header = next(
                csv.reader(
                    [csv_file.readline().decode(encoding).lstrip("\ufeff").lower()],
                    delimiter=sep,
                )
            )
            if csv_file.peek(1):
                yield from arrow_csv.open_csv(
                    csv_file,
                    arrow_csv.ReadOptions(
                        column_names=header, encoding=encoding, use_threads=False
                    ),
                    arrow_csv.ParseOptions(delimiter=sep, newlines_in_values=True),
                    arrow_csv.ConvertOptions(
                        column_types=arrow_schema,
                        include_columns=arrow_schema.names,
                        null_values=[""],
                        strings_can_be_null=True,
                    ),
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from read_archive(path)

    n_invalid, example_path = (
        archives.mapInArrow(find_invalid_archives, "path string")
        .agg(count("*"), F.min("path"))
        .first()
    )
    if n_invalid:
        raise FileNotFoundError(
            f"{n_invalid} archives lack the member {member}, such as {example_path}"
        )
    return archives.mapInArrow(read_partition, schema)


def read_address_archives(
    spark: SparkSession, directory: str, member: str = REGISTER_MEMBER
) -> DataFrame:
    """Read the city's raw street register, selecting only the columns that jobs use."""
    schema = StructType([ADDRESSES[name] for name in REGISTER_COLUMNS])
    return read_zipped_csv(spark, directory, member, schema, ";", REGISTER_ENCODING)
