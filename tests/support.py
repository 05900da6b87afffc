"""Helpers shared by the tests."""

from __future__ import annotations

import os
import tracemalloc
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from homeworth.plans.registry import get_reports
from homeworth.session import BROADCAST_ROWS, TASK_ROWS

TABLES = (
    "listings",
    "zones",
    "census_sections",
    "addresses",
    "map_points",
    "street_segments",
    "valuations",
    "class_predictions",
    "landmarks",
    "districts",
    "official_areas",
)


def get_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against views of the test tables that convert NaN to null."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            columns = [
                (
                    f"if(isnan({f.name}), NULL, {f.name}) AS {f.name}"
                    if pa.types.is_floating(f.type)
                    else f.name
                )
                for f in pq.read_schema(path)
            ]
            conn.execute(
                f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM '{path}'"
            )
        return conn.sql(query).to_arrow_table()


def run_sql_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def run_reports(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Run reports concurrently and return their futures, so each result or error surfaces in that report's own test."""
    reports = get_reports()
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda report: report(spark, data_dir).toArrow(), reports[name]
            )
            for name in names
        }


def copy_data_with_overrides(data_dir: str, output_dir: Path, **overrides: str) -> str:
    """Copy a data directory, replacing each table in ``overrides`` with the result of its SQL query on the original data."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        original = pq.read_table(Path(data_dir) / f"{name}.parquet")
        table = (
            run_sql(overrides[name], data_dir).cast(original.schema)
            if name in overrides
            else original
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_table_mode(spark: SparkSession, task_rows: int = 60):
    """Lower the size thresholds so that small tables exercise the salted and multi-pass code paths used for large ones."""
    return settings(
        spark,
        {
            TASK_ROWS: task_rows,
            BROADCAST_ROWS: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    )


def measure_peak_memory(func: Callable[[], object]) -> tuple:
    """Call ``func`` and return its result and peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _sort_table(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(
        types_mapper=lambda arrow_type: (
            pd.Int64Dtype() if pa.types.is_integer(arrow_type) else None
        )
    )
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    return pdf.sort_values(sort_columns, ignore_index=True)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Doubles use a tolerance, as summation order can vary."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    actual_pdf = _sort_table(actual)
    expected_pdf = _sort_table(expected)
    for name in expected_pdf:
        if expected_pdf[name].dtype == float:
            abs_tolerance = 1e-11 * np.nanmax(
                np.abs(expected_pdf[name].to_numpy()), initial=0.0
            )
            np.testing.assert_allclose(
                actual_pdf[name],
                expected_pdf[name],
                rtol=1e-8,
                atol=abs_tolerance,
                err_msg=name,
            )
        else:
            pd.testing.assert_series_equal(actual_pdf[name], expected_pdf[name])
