"""Test that sharding assigns each row exactly once, preserves order and balances shard sizes in bytes."""

from __future__ import annotations

from pyspark.sql.functions import expr, xxhash64

from homeworth.llm.sharding import (
    record_size,
    shard_documents,
    shard_in_stored_order,
    write_shards,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)


def assert_balanced(sharded_df, num_shards):
    layout_pdf = sharded_df.select(
        "doc_id", "text", "shard", "slot", record_size().alias("bytes")
    ).toPandas()
    shard_sizes = layout_pdf.groupby("shard").bytes.sum()
    assert (
        shard_sizes.index.tolist() == list(range(num_shards))
        and layout_pdf.shard.is_monotonic_increasing
    )
    assert (
        shard_sizes - shard_sizes.mean()
    ).abs().max() <= 0.01 * shard_sizes.mean() + layout_pdf.bytes.max()
    assert (layout_pdf.slot == layout_pdf.groupby("shard").cumcount()).all()
    return layout_pdf


def test_colocates_small_groups_and_splits_hot_keys(spark, either_route):
    rows = with_edge_case_rows(
        [generate_text(i // 3, 10 + i // 3 % 30) for i in range(1200)]
        + ["hot " * 50] * 900
    )
    rows += [(7, "one row, many times " * 10)] * 900
    docs_df = make_documents_df(spark, rows)
    sharded_df = shard_documents(docs_df, 8)
    layout_pdf = assert_balanced(sharded_df, 8)
    assert sharded_df.dtypes == [*docs_df.dtypes, ("shard", "int"), ("slot", "bigint")]
    assert sort_rows(sharded_df.select("doc_id", "text").collect()) == sort_rows(rows)
    shards_per_text = layout_pdf.groupby("text").shard.nunique()
    assert {text[:4] for text in shards_per_text.index[shards_per_text > 1]} == {
        "hot ",
        "one ",
    }
    assert not any(
        keyword in sharded_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )


def test_written_shards_preserve_stored_row_order(spark, tmp_path):
    source_df = spark.range(3000).select(
        xxhash64("id").alias("doc_id"), expr("repeat('w', int(id % 40))").alias("text")
    )
    source_df.coalesce(4).write.parquet(str(tmp_path / "sorted"))
    sharded_df = shard_in_stored_order(spark.read.parquet(str(tmp_path / "sorted")), 5)
    expected = [row.doc_id for row in source_df.collect()]
    assert assert_balanced(sharded_df, 5).doc_id.tolist() == expected

    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(f"{tmp_path}/shards").orderBy(
        "shard", "_metadata.file_name", "_metadata.row_index"
    )
    assert [row.doc_id for row in written_df.collect()] == expected


def test_fewer_rows_than_shards(spark):
    sharded_df = shard_documents(
        make_documents_df(spark, [(1, None, "old"), (1, None, "old")], "SHARD string"),
        order="doc_id",
    )
    assert sort_rows(sharded_df.select("shard", "slot").collect()) == [(12, 0), (4, 0)]
