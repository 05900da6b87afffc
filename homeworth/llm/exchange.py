"""Detection of keys shared between documents, where each document has hundreds of keys and nearly all are unique."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homeworth.llm.text import to_list_array, mark_run_starts, mix64
from homeworth.session import SHUFFLE_PARTITIONS

# Owner ids and their keys, as two parallel arrays of 64-bit integers.
Entries = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_ENTRIES = 1 << 20
_BUCKET_SCHEMA = "bucket long, owners array<long>, keys array<long>"


def find_shared_keys(
    rows: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Entries]],
    expected_entries: int,
) -> DataFrame:
    """Return, for each ``owner``, the sorted distinct ``keys`` that it shares with another owner.

    Entries are shuffled by key and then by owner, packed into one array per bucket, which is much cheaper than one row
    per entry. A key that repeats within a task sends only one entry to its hash bucket, so frequent keys do not cause
    skew.

    :param expected_entries: estimated number of entries, used only to choose the number of buckets.
    """
    num_buckets = max(
        expected_entries // _MAX_BUFFERED_ENTRIES,
        int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
    )

    def bucket_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owners, keys in _chunk_entries(
            entries for batch in batches for entries in extract_entries(batch)
        ):
            first_indices, shared_indices = map(
                np.flatnonzero, _mark_shared_keys(owners, keys)
            )
            # Salt keys already known to be shared, so their entries stay together in a bucket that varies by chunk.
            indices = np.concatenate([first_indices, shared_indices])
            partition_keys = np.concatenate(
                [keys[first_indices], keys[shared_indices] ^ owners.sum()]
            )
            yield _pack_buckets(
                owners[indices], keys[indices], partition_keys, num_buckets
            )

    def bucket_shared_by_owner(bucket: pa.Table) -> pa.Table:
        owners, keys = _unpack_bucket(bucket)
        _, is_shared = _mark_shared_keys(owners, keys)
        return pa.table(
            _pack_buckets(
                owners[is_shared], keys[is_shared], owners[is_shared], num_buckets
            )
        )

    owner_buckets = (
        rows.mapInArrow(bucket_by_key, _BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(bucket_shared_by_owner, _BUCKET_SCHEMA)
    )
    return owner_buckets.groupBy("bucket").applyInArrow(
        _group_keys_by_owner, "owner long, keys array<long>"
    )


def _chunk_entries(entries: Iterable[Entries]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for owners, keys in entries:
        buffer.append((owners, keys))
        num_buffered += len(keys)
        if num_buffered >= _MAX_BUFFERED_ENTRIES:
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _mark_shared_keys(
    owners: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one entry per distinct key, and all entries whose key has more than one owner."""
    order = np.argsort(keys)
    is_run_start = mark_run_starts(keys[order])
    run_ids = np.cumsum(is_run_start) - 1
    has_multiple_owners = np.zeros(len(keys), bool)
    has_multiple_owners[run_ids[mark_run_starts(owners[order]) & ~is_run_start]] = True
    is_first, is_shared = np.empty((2, len(keys)), bool)
    is_first[order], is_shared[order] = is_run_start, has_multiple_owners[run_ids]
    return is_first, is_shared


def _pack_buckets(
    owners: np.ndarray, keys: np.ndarray, partition_keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    bucket = (mix64(partition_keys.view(np.uint64)) % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(mark_run_starts(bucket[order]))
    sizes = np.diff(starts, append=len(order))
    columns = [
        bucket[order[starts]].astype(np.int64),
        to_list_array(owners[order], sizes),
        to_list_array(keys[order], sizes),
    ]
    return pa.record_batch(columns, ["bucket", "owners", "keys"])


def _unpack_bucket(bucket: pa.Table) -> Entries:
    return tuple(
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("owners", "keys")
    )


def _group_keys_by_owner(bucket: pa.Table) -> pa.Table:
    owners, keys = _unpack_bucket(bucket)
    order = np.lexsort((keys, owners))
    order = order[mark_run_starts(owners[order]) | mark_run_starts(keys[order])]
    unique_owners, sizes = np.unique_counts(owners[order])
    return pa.table({"owner": unique_owners, "keys": to_list_array(keys[order], sizes)})
