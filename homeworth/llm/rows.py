"""Helpers for preserving input rows through an operator, regardless of column names or duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from homeworth.functions.columns import alias_columns, as_column
from homeworth.operators.joins import join_lookup
from homeworth.sources.scratch import StagedTable, stage


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add the given working columns."""
    return df.select(
        struct(*map(as_column, df.columns)).alias("row"), *alias_columns(columns)
    )


def unpack_row(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, which replace any fields with the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in input_columns], *result_columns
    )


def document_key() -> Column:
    """Return the key for joining results back to a document, even if its id is null or shared with another text."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    ).alias("identity")


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, used as the join key for results that depend only on the text."""
    return unhex(sha2("text", 256)).alias("digest")


def drop_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``identity`` is not in ``rejected_df``."""
    keys_df = rejected_df.select("identity").distinct()
    return unpack_row(
        join_lookup(
            packed(docs, identity=document_key()), keys_df, ["identity"], "left_anti"
        )
    )


def stage_with_row_ids(df: DataFrame, **metrics: Column) -> StagedTable:
    """Stage ``df`` with a unique row id in ``serial``. Once written, the ids are stable across retries."""
    return stage(df.withColumn("serial", monotonically_increasing_id()), **metrics)


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, ignoring nulls and dropping documents with conflicting labels."""
    valid_df = (
        labels.select("doc_id", as_column(column).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    label_bounds_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_bounds_df.filter("label = highest").drop("highest")


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a pseudorandom number in the open interval (0, 1), deterministic across retries."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)
