"""Near-duplicate detection with bottom-k sketches from one hash function.

1. Sketch every text, and collapse rows with identical shingle sets into one node.
2. Build posting lists from the sketch values, with prefix filtering. Similar sketches overlap enough that they still
   share a list after each is dropped from its longest lists, which come from boilerplate.
3. Pick the most representative member of each list as its leader, and merge each leader's lists into a candidate group.
4. Within a candidate group, filter pairs by their union-sketch estimates and verify the rest on full shingle sets.
   Large groups are first searched block by block. Only nodes still not connected to the leader are then compared with
   the other blocks, so a million copies cost a million comparisons.
5. Pages that share a template can have similar sketches without being duplicates. If many nodes remain unconnected,
   split their group using posting lists of full shingle sets, whose exact bounds prune the template's lists.
6. Compute the connected components of the verified edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from homeworth.llm.exchange import Entries, find_shared_keys
from homeworth.llm.rows import document_key, packed, stage_with_row_ids, unpack_row
from homeworth.llm.sketches import SimilarityConfig
from homeworth.llm.text import TextBatch, to_list_array, to_struct_array, make_text_udf
from homeworth.operators.components import connected_components
from homeworth.operators.joins import join_lookup
from homeworth.operators.ranking import first_per_group
from homeworth.sources.scratch import StagedTable, lean_scratch, materialize, stage

_BLOCK_SHINGLES = 500_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_docs: int = 256,
    tiled_blocks: int = 16,
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` marks the rows with that id.
    ``identity`` and ``group`` are keys for joining the result back; ``group`` is null for rows without duplicates.

    Texts are split on ASCII whitespace, with A-Z lowercased. Null texts and texts without words have no shingles and
    no edges. Identical rows are duplicates of each other and get the same result. A null id is chosen only if the
    group has no other id. Other columns are ignored, and empty input produces empty output. Each task must fit the
    shingles of its longest text in memory.

    :param block_docs: approximate number of documents per block. Affects speed and memory, never results.
    :param tiled_blocks: a candidate group is split if the nodes not connected to its leader fill more than this many
        blocks. Affects only speed.
    """
    with lean_scratch():
        sketch_udf = make_text_udf(
            partial(_compute_sketches, similarity),
            "n_shingles long, digest binary, sketch array<long>",
        )
        sketches_df = docs.select(
            document_key(), sketch_udf("text").alias("set")
        ).select("identity", "set.*")
        staged_sketches = stage_with_row_ids(
            sketches_df, values=F.sum(least("n_shingles", lit(similarity.sketch_size)))
        )
        rows = materialize(_assign_node_ids(staged_sketches.table))
        candidates = stage(
            _build_candidate_groups(
                _build_sketch_postings(staged_sketches, rows, similarity), block_docs
            )
        )
        staged_sketches.discard()
        shingle_sets = stage(
            _compute_shingle_sets(docs, rows, candidates.table, similarity),
            shingles=F.sum("n_shingles"),
        )
        components_df = _find_components(
            candidates.table, shingle_sets, similarity, block_docs, tiled_blocks
        )

        labeled_df = join_lookup(rows, components_df, ["node"], "left").withColumn(
            "group", coalesce("component", "node")
        )
        group_stats_df = labeled_df.groupBy("group").agg(
            F.min("identity.doc_id").alias("first"), count("*").alias("size")
        )
        grouped_df = join_lookup(
            labeled_df, group_stats_df.filter("size > 1"), ["group"], "left"
        )
        shingle_sets.discard()
    component_id = coalesce("first", "identity.doc_id")
    return grouped_df.select(
        "identity.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("identity.doc_id")).alias("kept"),
        coalesce("size", lit(1)).alias("group_size"),
        "identity",
        when(col("size") > 1, col("group")).alias("group"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping exactly one row per group: the one with the smallest id. Columns are unchanged."""
    groups_df = (
        find_near_duplicate_groups(docs, similarity)
        .filter("group_size > 1")
        .select("identity", "group", "kept")
    )
    labeled_df = join_lookup(
        packed(docs, identity=document_key()),
        groups_df.distinct(),
        ["identity"],
        "left",
    )
    canonical_df = first_per_group(
        labeled_df.filter("kept"), ["group"], [xxhash64(to_json("row"))]
    )
    return unpack_row(labeled_df.filter("group IS NULL").unionByName(canonical_df))


def _compute_sketches(similarity: SimilarityConfig, texts: TextBatch) -> pa.Array:
    shingle_sets = similarity.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    sketch_values = np.concatenate(
        [
            np.empty(0, np.int64),
            *[shingles[: similarity.sketch_size] for shingles in shingle_sets],
        ]
    )
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [blake2b(shingles, digest_size=16).digest() for shingles in shingle_sets],
            pa.binary(),
        ),
        sketch=to_list_array(sketch_values, np.minimum(sizes, similarity.sketch_size)),
    )


def _assign_node_ids(sketches_df: DataFrame) -> DataFrame:
    """Assign each row a ``node``: the smallest ``serial`` with the same shingle set, or its own if the set is empty."""
    by_digest = sketches_df.filter("n_shingles > 0").groupBy("digest")
    duplicates_df = (
        by_digest.agg(F.min("serial").alias("node"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    rows = join_lookup(sketches_df, duplicates_df, ["digest"], "left")
    return rows.select(
        "serial", "identity", "n_shingles", coalesce("node", "serial").alias("node")
    )


def _sketch_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
    sketches = batch["sketch"]
    yield np.repeat(
        batch["serial"].to_numpy(), sketches.value_lengths().to_numpy()
    ), sketches.flatten().to_numpy()


def _set_entries(batch: pa.RecordBatch) -> Iterator[Entries]:
    for node, encoded in zip(batch["node"].to_numpy(), batch["shingles"]):
        shingles = np.frombuffer(encoded.as_py(), np.int64)
        yield np.full(len(shingles), node), shingles


def _build_sketch_postings(
    staged_sketches: StagedTable, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build posting lists of sketch values such that any two similar nodes share at least one list."""
    nodes = join_lookup(
        staged_sketches.table,
        rows.filter("serial <> node").select("serial"),
        ["serial"],
        "left_anti",
    )
    shared_keys_df = find_shared_keys(
        nodes.select("serial", "sketch"),
        _sketch_entries,
        staged_sketches.measures["values"] or 0,
    )
    min_overlap = least(
        ceil(col("n_shingles") * similarity.percent / 100),
        lit(similarity.least_overlap),
    )
    postings_df = _build_prefix_postings(
        shared_keys_df.join(rows, shared_keys_df["owner"] == rows["serial"]),
        min_overlap,
    )
    return materialize(postings_df.drop("place"))


def _build_exact_postings(
    nodes: DataFrame, shingle_sets: StagedTable, similarity: SimilarityConfig
) -> DataFrame:
    """Build posting lists of full shingle sets such that any two similar ``nodes`` share at least one list.

    This applies positional filtering. The rank (``place``) of two sets' rarest shared shingle in either set is an upper
    bound on their overlap. A node is therefore dropped from every list where that bound is too low to match even the
    list's smallest set.
    """
    candidate_sets_df = join_lookup(
        shingle_sets.table, nodes.select("node").distinct(), ["node"], "left_semi"
    )
    shared_keys_df = find_shared_keys(
        candidate_sets_df.select("node", "shingles"),
        _set_entries,
        shingle_sets.measures["shingles"],
    )
    with_sizes_df = shared_keys_df.withColumnRenamed("owner", "node").join(
        shingle_sets.table.select("node", "n_shingles"), "node"
    )
    size = col("n_shingles")
    percent = similarity.percent
    postings_df = materialize(
        _build_prefix_postings(with_sizes_df, ceil(size * percent / 100))
    )
    min_sizes_df = postings_df.groupBy("value").agg(F.min(size).alias("smallest"))
    can_meet_threshold = (100 + percent) * col("place").cast("long") >= percent * (
        size + col("smallest")
    )
    # Normalize by size: among pages sharing a template, the one with the least unique text matches the most others.
    leader_score = col("typical") / size
    return (
        join_lookup(postings_df, min_sizes_df, ["value"], spread_by=["node"])
        .filter(can_meet_threshold)
        .withColumn("typical", leader_score)
    )


def _build_prefix_postings(shared_keys_df: DataFrame, min_overlap: Column) -> DataFrame:
    """Explode each node's rarer shared ``keys`` into ``value`` rows, ranked by descending frequency as ``place``.

    Prefix filtering: two nodes that share ``min_overlap`` values must share one that is not among the
    ``min_overlap - 1`` most frequent values of either.
    """
    node_values_df = shared_keys_df.select(
        "node", "n_shingles", min_overlap.alias("needed"), col("keys").alias("values")
    )
    eligible_df = materialize(node_values_df.filter("size(values) >= needed"))
    postings_df = eligible_df.withColumn("value", explode("values")).drop("values")
    list_lengths_df = postings_df.groupBy("value").agg(count("*").alias("length"))
    node_window = Window.partitionBy("node")
    frequency_rank = row_number().over(node_window.orderBy(desc("length"), "value"))
    # The original of many edited copies appears in more long lists than any copy, and matches the most nodes.
    leader_score = F.sum(log("length")).over(node_window)
    with_lengths_df = join_lookup(
        postings_df, list_lengths_df, ["value"], spread_by=["node"]
    )
    ranked_df = with_lengths_df.withColumns(
        {"place": frequency_rank, "typical": leader_score}
    )
    return ranked_df.filter("place >= needed AND length > 1").select(
        "value", "node", "n_shingles", "typical", "place"
    )


def _build_candidate_groups(postings_df: DataFrame, block_docs: int) -> DataFrame:
    """Pair each ``leader`` with every ``node`` in its posting lists, and the node's ``load`` as a block fraction."""
    leader = max_by("node", struct("typical", "node"))
    leaders_df = (
        postings_df.groupBy("value")
        .agg(leader.alias("leader"), count("*").alias("length"))
        .filter("length > 1")
    )
    load = greatest(
        lit(1 / block_docs), least(col("n_shingles") / _BLOCK_SHINGLES, lit(1.0))
    )
    with_leaders_df = join_lookup(
        postings_df, leaders_df.drop("length"), ["value"], spread_by=["node"]
    )
    return with_leaders_df.select("leader", "node", load.alias("load")).distinct()


def _compute_shingle_sets(
    docs: DataFrame,
    rows: DataFrame,
    candidates_df: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    def encode_shingles(texts: TextBatch) -> pa.Array:
        return pa.array(
            [shingles.tobytes() for shingles in similarity.shingle_sets(texts)],
            pa.binary(),
        )

    candidate_rows_df = join_lookup(
        rows.filter("serial = node"),
        candidates_df.select("node").distinct(),
        ["node"],
        "left_semi",
    )
    texts = join_lookup(
        docs.select(document_key(), "text"), candidate_rows_df, ["identity"]
    ).dropDuplicates(["node"])
    return texts.select(
        "node",
        "n_shingles",
        make_text_udf(encode_shingles, "binary")("text").alias("shingles"),
    )


def _find_components(
    candidates_df: DataFrame,
    shingle_sets: StagedTable,
    similarity: SimilarityConfig,
    block_docs: int,
    tiled_blocks: float = math.inf,
) -> DataFrame:
    """Verify the candidates and return the connected ``component`` of every ``node`` that has an edge."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        shingles = [
            np.frombuffer(encoded, np.int64) for encoded in tile["shingles"].to_pylist()
        ]
        endpoints = np.array(
            [*similarity.spanning_links(shingles, tile["component"].to_numpy())],
            np.intp,
        ).reshape(-1, 2)
        return pa.table({"a": nodes[endpoints[:, 0]], "b": nodes[endpoints[:, 1]]})

    def find_edges(members: DataFrame) -> DataFrame:
        with_shingles_df = join_lookup(
            members,
            shingle_sets.table,
            ["node"],
            size=shingle_sets.measures["shingles"] or 0,
            spread_by=["tile"],
        )
        tiles = with_shingles_df.select(
            "leader", "tile", "node", "component", "shingles"
        ).groupBy("leader", "tile")
        return tiles.applyInArrow(find_tile_edges, "a long, b long")

    large_groups = stage(
        candidates_df.groupBy("leader")
        .agg(ceil(F.sum("load")).alias("blocks"))
        .filter("blocks > 1")
    )
    with_block_counts_df = join_lookup(
        candidates_df, large_groups.table, ["leader"], "left", size=large_groups.rows
    )
    blocks_df = with_block_counts_df.select(
        "leader",
        pmod(xxhash64("node"), coalesce("blocks", lit(1))).alias("tile"),
        "node",
    )
    with_leaders_df = blocks_df.union(
        blocks_df.select("leader", "tile", "leader")
    ).distinct()
    initial_edges_df = materialize(
        find_edges(with_leaders_df.withColumn("component", col("node")))
    )
    components_df = connected_components(initial_edges_df)
    if not large_groups.rows:
        return components_df

    is_oversized = col("outer") > tiled_blocks
    unresolved = stage(
        _find_unresolved_groups(
            with_block_counts_df.filter("blocks > 1"), components_df
        ),
        crowded=count_if(is_oversized),
    )
    if not unresolved.rows:
        return components_df
    edges_df = initial_edges_df.union(
        find_edges(_tiles(unresolved.table.filter(~is_oversized)))
    )
    if unresolved.measures["crowded"]:
        subgroups_df = _build_candidate_groups(
            _build_exact_postings(
                unresolved.table.filter(is_oversized), shingle_sets, similarity
            ),
            block_docs,
        )
        edges_df = edges_df.union(
            _find_components(
                materialize(subgroups_df), shingle_sets, similarity, block_docs
            )
        )
    return connected_components(edges_df)


def _find_unresolved_groups(
    candidates_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return all members of the candidate groups that still have nodes not connected to the leader (``apart``).

    ``outer`` is the number of blocks needed for the unconnected nodes, and ``inner`` the number for the rest.
    """
    labeled_df = join_lookup(candidates_df, components_df, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
    leaders_df = labeled_df.filter("node = leader").select(
        "leader", col("component").alias("main")
    )
    members = join_lookup(labeled_df, leaders_df, ["leader"]).withColumn(
        "apart", col("component") != col("main")
    )
    is_unconnected = col("apart")
    block_counts_df = members.groupBy("leader").agg(
        ceil(F.sum(when(is_unconnected, col("load")))).alias("outer"),
        ceil(F.sum(when(~is_unconnected, col("load")))).alias("inner"),
    )
    projected_df = members.select("leader", "node", "component", "apart")
    return join_lookup(
        projected_df, block_counts_df.filter(col("outer") > 0), ["leader"]
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Assign tiles (block pairs) so that each node not connected to its leader is compared with its whole group."""
    is_unconnected = col("apart")
    outer_blocks = col("outer")
    inner_blocks = col("inner")
    node_hash = xxhash64("node")
    block = when(is_unconnected, pmod(node_hash, outer_blocks)).otherwise(
        outer_blocks + pmod(node_hash, inner_blocks)
    )
    partner_blocks = sequence(
        lit(0),
        when(is_unconnected, outer_blocks + inner_blocks).otherwise(outer_blocks) - 1,
    )
    paired_df = members.withColumn("partner", explode(partner_blocks))
    return paired_df.select(
        "leader", sort_array(array(block, "partner")).alias("tile"), "node", "component"
    )
