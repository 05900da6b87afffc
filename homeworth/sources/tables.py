"""Helpers for reading the Parquet tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from homeworth.functions.columns import quoted


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns. Spark orders NaN above every number, so it passes ``> 0``."""
    return df.selectExpr(
        *[
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        ]
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, where: Column | str | None = None
) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``, replacing NaN with null.

    ``where`` must be a predicate that rejects missing values. It is also applied before the replacement,
    which allows predicate pushdown to the Parquet scan.
    """
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return (
        nan_to_null(raw_df)
        if where is None
        else nan_to_null(raw_df.where(where)).where(where)
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows held on the driver, such as fitted statistics."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def get_cpu_partition_count(df: DataFrame) -> int:
    """Return the partition count for CPU-bound work on a table scan: the current count, but at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a table scan to one partition per core for CPU-bound work, if it would use at most half the cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
