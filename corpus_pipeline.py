"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Every stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and read back as the
next stage's ``docs``, so losing an executor recomputes at most part of one stage. All stages except the last preserve
the input schema. Empty input produces empty output; nulls and duplicate rows are handled as documented by each
operator.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from homeworth.llm.decontamination import drop_contaminated
from homeworth.llm.mixing import SOURCE_WEIGHTS, mix_sources, build_ramp_schedules
from homeworth.llm.near_duplicates import drop_near_duplicates
from homeworth.llm.quality_rules import drop_low_quality
from homeworth.llm.sharding import shard_in_stored_order, write_shards
from homeworth.session import build_session
from homeworth.sources.scratch import clear_scratch, stage, temporary_scratch
from homeworth.sources.tables import read_table, repartition_to_cores


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(
        repartition_to_cores(docs), read_table(spark, sf_dir, "labels")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(repartition_to_cores(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    return drop_contaminated(
        repartition_to_cores(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero, one or two times according to the curriculum."""
    return mix_sources(docs, build_ramp_schedules(docs, SOURCE_WEIGHTS)).sequence(
        annotated=False
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the ordered documents into 16 shards of similar byte size, adding ``shard`` and ``slot`` columns."""
    return shard_in_stored_order(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the last stage's output remains on disk."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage_fn in STAGES:
        with temporary_scratch(spark) as retain:
            stage_output = retain(stage(stage_fn(spark, docs, sf_dir)))
        if previous_output:
            previous_output.discard()
        docs = stage_output.table
        previous_output = stage_output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="holds documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the shards"
    )
    args, spark = parser.parse_args(), build_session()
    try:
        write_shards(
            run(spark, args.input).repartitionByRange("shard", "slot"), args.output
        )
    finally:
        clear_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
