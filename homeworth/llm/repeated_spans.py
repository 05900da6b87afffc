"""Exact substring deduplication: use suffix sorting to remove spans that occur in an earlier document.

A suffix array of the whole corpus does not fit in one task, so the corpus is partitioned into collections that can be
indexed independently. Each byte window has an anchor (its minimizer: the smallest hash among its n-grams), and
consecutive windows with the same anchor form a chunk. Identical windows have identical anchors, so matches only occur
between chunks that share an anchor.

1. Deduplicate identical texts, chunk the first copy, and drop chunks whose anchor occurs in no other document.
2. Deduplicate the remaining chunks and partition them into collections by anchor.
3. Build the Burrows-Wheeler transform and longest common prefix (LCP) array of each collection. Adjacent suffixes that
   share a full window form a run, and the run's smallest document id identifies that window's first occurrence.
4. Join the windows that first occur in another document back to their documents and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from homeworth.llm.burrows_wheeler import CollectionIndex
from homeworth.llm.exchange import Entries, find_shared_keys
from homeworth.llm.rows import document_key, packed, unpack_row
from homeworth.llm.text import (
    TextBatch,
    distinct,
    sliding_uint64_view,
    enumerate_groups,
    iter_text_batches,
    mark_run_starts,
    mix64,
    sliding_minimum,
)
from homeworth.operators.joins import join_lookup
from homeworth.session import SHUFFLE_PARTITIONS
from homeworth.sources import files
from homeworth.sources.scratch import StagedTable, lean_scratch, new_scratch_path, stage

MIN_WINDOW_BYTES = 8

_COLLECTION_BYTES = 8 << 20
# Below this size, the fixed overhead of the indexing passes outweighs the cost of processing the data.
_MIN_COLLECTION_BYTES = 1 << 20
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
# Chunks are keyed by anchor and digest. A chunk's windows overlap, so those seen before ``first`` form a single span.
_CHUNK_MATCH_SCHEMA = "anchor long, digest long, first long, seen_from int, seen_to int"


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, external: bool = True, crowded_pieces: int = 4096
) -> DataFrame:
    """Add ``removed``, the duplicate ``(start, end)`` spans as UTF-8 byte offsets, and ``kept_bytes``, the remainder.

    A byte is removed if it falls within ``window`` consecutive bytes that also occur in the original text of a
    document with a smaller id. A span boundary may split a character; use ``make_valid_utf8`` to decode the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, so duplicate rows get
    the same result. Null ids sort last. Existing columns with the output names are replaced. Empty input produces empty
    output. Each task must fit its longest text in memory, plus one hash per byte.

    :param external: whether the indexing passes spill to files in the shared directory instead of running in memory.
        The directory must be accessible to PyArrow.
    :param crowded_pieces: skew threshold. An anchor with more distinct chunks than this, such as one at the boundary
        of a common footer, would make its collection too large. Its chunks are exploded into single windows and
        matched individually instead. This does not affect the results.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"A window needs at least {MIN_WINDOW_BYTES} bytes")
    spark = docs.sparkSession
    with lean_scratch():
        texts_df = docs.filter(octet_length("text") >= window).select(
            document_key(), "text"
        )
        digests_df = texts_df.selectExpr(
            "identity",
            "unhex(sha2(text, 256)) AS digest",
            "bigint(octet_length(text)) AS n",
        )
        digests = stage(digests_df, bytes=F.sum("n"))
        duplicates = stage(_find_exact_duplicates(digests.table))
        chunks = _stage_shared_chunks(
            texts_df, duplicates, window, digests.measures["bytes"] or 0
        )
        spill_dir = (
            files.make_folder(spark, new_scratch_path(spark, "suffixes"))
            if external
            else None
        )
        matches = _stage_chunk_matches(chunks.table, window, spill_dir, crowded_pieces)
        spans = stage(
            _merge_removed_spans(chunks.table, matches).union(duplicates.table),
            spans=F.sum(size("removed")),
        )
        for intermediate in (digests, duplicates, chunks, matches):
            intermediate.discard()

    encoded_df = packed(
        docs, identity=document_key(), bytes=coalesce("text", lit("")).cast("binary")
    )
    result_df = join_lookup(
        encoded_df, spans.table, ["identity"], "left", size=spans.measures["spans"] or 0
    )
    kept_bytes_sql = """binary(array_join(zip_with(
                  array_prepend(removed.end, 0L), array_append(removed.start, bigint(length(bytes))),
                  (opening, closing) -> string(substring(bytes, int(opening) + 1, int(closing - opening)))), ''))"""
    result_df = result_df.withColumn(
        "removed", coalesce("removed", array())
    ).withColumn("kept_bytes", expr(kept_bytes_sql))
    return unpack_row(result_df, "removed", "kept_bytes")


def _document_rank() -> Column:
    return coalesce("identity.doc_id", lit(_NULL_ID_SENTINEL))


class _Chunks(NamedTuple):
    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def _chunk_texts(texts: TextBatch, window: int) -> _Chunks:
    """Split texts into overlapping chunks so that each window belongs to exactly one chunk."""
    joined, bounds = texts.joined()
    ngram_size = max(window // 2, MIN_WINDOW_BYTES)
    blocks = sliding_uint64_view(np.frombuffer(joined + bytes(window), np.uint8)).copy()
    ngram_hashes = np.zeros(len(blocks) - ngram_size, np.uint64)
    for block_offset in [*range(0, ngram_size - 8, 8), ngram_size - 8]:
        ngram_hashes ^= ngram_hashes >> 29
        ngram_hashes += blocks[block_offset : block_offset + len(ngram_hashes)]
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
    anchors = sliding_minimum(ngram_hashes, window - ngram_size + 1)[: bounds[-1]]

    # A run of windows ends where the anchor changes, or where no further window fits in the text.
    stops = np.maximum(bounds[1:] - window, bounds[:-1])
    is_run_start = mark_run_starts(anchors)
    is_run_start[bounds[:-1]] = is_run_start[stops] = True
    run_starts = np.flatnonzero(is_run_start)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(run_starts, bounds))
    )
    window_counts = np.diff(run_starts, append=len(anchors)) * (
        run_starts < stops[text_idx]
    )
    # The anchor never changes in periodic text, so split long runs to bound the chunk size.
    run_idx, split_idx = enumerate_groups(-(-window_counts // window))
    lengths = (
        np.minimum(window_counts[run_idx] - split_idx * window, window) + window - 1
    )
    offsets = run_starts[run_idx] - bounds[text_idx[run_idx]] + split_idx * window
    return _Chunks(
        text_idx[run_idx],
        offsets,
        lengths,
        mix64(anchors[run_starts[run_idx]]).view(np.int64),
    )


def _anchor_entries(batch: pa.RecordBatch, window: int) -> Iterator[Entries]:
    for rows, texts in iter_text_batches(batch["text"]):
        chunks = _chunk_texts(texts, window)
        yield batch["owner"][rows].to_numpy()[chunks.text], chunks.anchor


def _find_exact_duplicates(digests_df: DataFrame) -> DataFrame:
    """Return the ``identity`` of each exact duplicate of an earlier document, with ``removed`` spanning its full text."""
    ranked_df = digests_df.withColumn("rank", _document_rank())
    rank_bounds_df = ranked_df.groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    duplicates_df = join_lookup(
        ranked_df, rank_bounds_df.filter("first < last"), ["digest"]
    ).filter("rank > first")
    return duplicates_df.selectExpr(
        "identity", "array(named_struct('start', 0L, 'end', n)) AS removed"
    ).distinct()


def _stage_shared_chunks(
    texts_df: DataFrame, duplicates: StagedTable, window: int, total_bytes: int
) -> StagedTable:
    """Stage each chunk (``piece``) whose ``anchor`` occurs in another document, with its ``identity`` and ``offset``."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"]):
                chunks, encoded = (
                    _chunk_texts(texts, window),
                    texts.strings.cast(pa.large_binary()).to_pylist(),
                )
                is_shared = np.asarray(
                    pc.is_in(chunks.anchor, batch["keys"][rows].flatten())
                )
                text_idx, offset, length, anchor = (
                    column[is_shared] for column in chunks
                )
                byte_ranges = zip(
                    text_idx.tolist(), offset.tolist(), (offset + length).tolist()
                )
                content = pa.array(
                    [encoded[i][start:end] for i, start, end in byte_ranges],
                    pa.binary(),
                )
                columns = [
                    batch["identity"][rows].take(text_idx),
                    offset,
                    anchor,
                    content,
                ]
                yield pa.record_batch(
                    columns, ["identity", "offset", "anchor", "piece"]
                )

    texts_df = texts_df.withColumn("owner", xxhash64("identity"))
    deduplicated_df = join_lookup(
        texts_df, duplicates.table, ["identity"], "left_anti", size=duplicates.rows
    ).select("owner", "text")
    # The size estimate assumes a new chunk starts about every quarter of a window.
    anchors_df = find_shared_keys(
        deduplicated_df,
        partial(_anchor_entries, window=window),
        total_bytes * 4 // window,
    )
    shared_anchors = stage(anchors_df, keys=F.sum(size("keys")))
    matched_df = join_lookup(
        texts_df,
        shared_anchors.table,
        ["owner"],
        size=shared_anchors.measures["keys"] or 0,
    )
    schema = "identity struct<doc_id: long, hash: long>, offset long, anchor long, piece binary"
    shared_chunks = stage(matched_df.mapInArrow(extract_chunks, schema))
    shared_anchors.discard()
    return shared_chunks


def _stage_chunk_matches(
    chunks_df: DataFrame, window: int, spill_dir: str | None, crowded_pieces: int
) -> StagedTable:
    """For each distinct chunk, stage the ``first`` document containing it and the span found in earlier documents."""
    unique_chunks = stage(
        chunks_df.groupBy("anchor", "piece").agg(
            F.min(_document_rank()).alias("first")
        ),
        bytes=F.sum(F.length("piece")),
    )
    skewed_anchors = stage(
        unique_chunks.table.groupBy("anchor")
        .count()
        .filter(col("count") > crowded_pieces)
        .select("anchor")
    )
    hashed_df = unique_chunks.table.withColumn("digest", xxhash64("piece"))

    def join_skewed_anchors(how: str) -> DataFrame:
        return join_lookup(
            hashed_df,
            skewed_anchors.table,
            ["anchor"],
            how,
            size=skewed_anchors.rows,
            spread_by=["digest"],
        )

    total_bytes = unique_chunks.measures["bytes"] or 0
    num_partitions = int(chunks_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    num_collections = max(
        total_bytes // _COLLECTION_BYTES + 1,
        min(total_bytes // _MIN_COLLECTION_BYTES, num_partitions),
    )
    bucketed_df = join_skewed_anchors("left_anti").withColumn(
        "collection", pmod("anchor", lit(num_collections)).cast("int")
    )
    # Assign collections to partitions round-robin rather than by hash to balance these expensive groups across tasks.
    partitioned_df = bucketed_df.repartitionById(
        min(num_collections, num_partitions), "collection"
    )
    matches_df = partitioned_df.groupBy("collection").applyInArrow(
        lambda table: _match_chunks_in_collection(table, window, spill_dir),
        _CHUNK_MATCH_SCHEMA,
    )
    matches = stage(
        matches_df.unionByName(
            _match_chunks_by_window(join_skewed_anchors("left_semi"), window)
        )
        if skewed_anchors.rows
        else matches_df
    )
    unique_chunks.discard()
    skewed_anchors.discard()
    return matches


def _match_chunks_in_collection(
    chunks: pa.Table, window: int, spill_dir: str | None
) -> pa.Table:
    # Skip indexing chunks whose anchor is shared only by exact duplicates: there is no other chunk to match against.
    _, anchor_ids = distinct(chunks["anchor"].to_numpy())
    has_candidates = np.bincount(anchor_ids)[anchor_ids] > 1
    seen_spans = np.zeros((2, len(chunks)), np.int32)
    if has_candidates.any():
        seen_spans[:, has_candidates] = _find_seen_spans(
            chunks.filter(has_candidates), window, spill_dir
        )
    passthrough_columns = {name: chunks[name] for name in ("anchor", "digest", "first")}
    return pa.table(
        {**passthrough_columns, "seen_from": seen_spans[0], "seen_to": seen_spans[1]}
    )


def _find_seen_spans(
    chunks: pa.Table, window: int, spill_dir: str | None
) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.binary_length(chunks["piece"]).to_numpy()
    first_doc_ids = chunks["first"].to_numpy()
    index = CollectionIndex.build(
        np.frombuffer(b"".join(chunks["piece"].to_pylist()), np.uint8),
        lengths,
        spill_dir,
    )
    run_ids = np.cumsum(index.common_prefixes < window, dtype=np.int32)
    windows = [
        (string_ids, lengths[string_ids] - n, run_ids[rows])
        for n, string_ids, rows in index.suffix_rows()
        if n >= window
    ]
    chunk_idx, offset, run_idx = map(np.concatenate, zip(*windows))

    run_ids, run_idx = np.unique_inverse(run_idx)
    min_doc_ids = np.full(len(run_ids), _NULL_ID_SENTINEL)
    np.minimum.at(min_doc_ids, run_idx, first_doc_ids[chunk_idx])
    is_seen = min_doc_ids[run_idx] < first_doc_ids[chunk_idx]
    seen_from = lengths.astype(np.int32)
    seen_to = np.zeros(len(lengths), np.int32)
    np.minimum.at(seen_from, chunk_idx[is_seen], offset[is_seen])
    np.maximum.at(seen_to, chunk_idx[is_seen], offset[is_seen] + window)
    return seen_from, seen_to


def _match_chunks_by_window(chunks_df: DataFrame, window: int) -> DataFrame:
    starts = explode(sequence(lit(0), F.length("piece") - window))
    windows_df = chunks_df.withColumn("at", starts).withColumn(
        "piece", expr(f"substring(piece, at + 1, {window})")
    )
    rank_bounds_df = windows_df.groupBy("piece").agg(
        F.min("first").alias("earliest"), F.max("first").alias("latest")
    )
    repeated_df = rank_bounds_df.filter("earliest < latest").drop("latest")
    seen_offset = when(col("earliest") < col("first"), col("at"))
    joined_df = join_lookup(
        windows_df, repeated_df, ["piece"], "left", spread_by=["digest"]
    )
    by_chunk = joined_df.groupBy("anchor", "digest", "first")
    return by_chunk.agg(
        F.min(seen_offset).alias("seen_from"),
        (F.max(seen_offset) + window).alias("seen_to"),
    )


def _merge_removed_spans(chunks_df: DataFrame, matches: StagedTable) -> DataFrame:
    """Merge overlapping and adjacent spans into a ``removed`` array for each ``identity`` that has any."""
    positions_df = chunks_df.select(
        "identity",
        "offset",
        "anchor",
        xxhash64("piece").alias("digest"),
        F.length("piece").alias("length"),
    )
    joined_df = join_lookup(
        positions_df, matches.table, ["anchor", "digest"], size=matches.rows
    )
    is_duplicate = _document_rank() > col("first")
    start = col("offset") + when(is_duplicate, 0).otherwise(col("seen_from"))
    end = col("offset") + when(is_duplicate, col("length")).otherwise(col("seen_to"))
    spans = sort_array(collect_set(struct(start.alias("start"), end.alias("end"))))
    # Spans are never nested, so a merged span ends wherever the next span starts after the current one's end.
    merge_spans_sql = """zip_with(
                  filter(spans, (span, i) -> i = 0 OR span.start > spans[i - 1].end),
                  filter(spans, (span, i) -> i = size(spans) - 1 OR spans[i + 1].start > span.end),
                  (opening, closing) -> named_struct('start', opening.start, 'end', closing.end))"""
    spans_df = (
        joined_df.filter(start < end).groupBy("identity").agg(spans.alias("spans"))
    )
    return spans_df.select("identity", expr(merge_spans_sql).alias("removed"))
