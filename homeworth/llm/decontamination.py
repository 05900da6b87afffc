"""Benchmark contamination detection in training text using winnowing (Schleimer, Wilkerson and Aiken 2003).

Each window of words is represented by a fingerprint, the minimum hash of its k-grams. Identical windows have identical
fingerprints, so joining documents to the benchmark on the fingerprint produces no false negatives. Each candidate match
is then extended word by word in both directions, and is confirmed if it is at least one window long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from homeworth.llm.rows import document_key, drop_rejected
from homeworth.llm.text import (
    ALPHANUMERIC_LOWER_TABLE,
    TextBatch,
    WordBatch,
    to_list_array,
    to_struct_array,
    hash_ngrams,
    iter_text_batches,
    sliding_minimum,
    make_text_udf,
)
from homeworth.operators.joins import join_lookup
from homeworth.sources.scratch import StagedTable, materialize, stage

# A seed is a fingerprinted k-gram at offset ``at`` in ``words``, the item's words that can share a window with it.
_SEED_TYPE = pa.struct(
    {
        "fingerprint": pa.int64(),
        "window": pa.int32(),
        "at": pa.int32(),
        "words": pa.binary(),
    }
)
_SEEDS_SCHEMA = "array<struct<fingerprint: long, window: int, at: int, words: binary>>"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CONTAMINATION_TYPE = pa.struct(
    {"n_hit": pa.int64(), "spans": pa.list_(_SPAN_TYPE), "seeds": pa.list_(_SEED_TYPE)}
)
_CONTAMINATION_SCHEMA = (
    f"n_hit long, spans array<struct<start: long, end: long>>, seeds {_SEEDS_SCHEMA}"
)
# Approximate size of one seed, measured in rows of a typical lookup table.
_ROWS_PER_SEED = 4
# The bitmap filter has one 64-bit cell per seed, capped at 16 MB. The cap adds false positives, never false negatives.
_MAX_BITMAP_SIZE = 1 << 21


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return one row per input row, describing its word overlap with ``benchmark(item_id, text)``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word matches if it is part
    of an occurrence of ``window`` consecutive words of an item, or of the entire item if that is shorter. The output
    columns are ``doc_id``, ``identity``, ``n_words``, ``n_hit``, ``spans`` (the matched word ranges, end exclusive)
    and ``items`` (the matched item ids, as sorted strings).

    Null texts have no words, in either input. The result depends only on the text, so duplicate rows get the same
    result and ids may be null. Item ids are deduplicated, and a null item id is omitted although its words still match.
    An empty benchmark matches nothing. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    seeds_udf = make_text_udf(partial(_extract_seeds, window=window), _SEEDS_SCHEMA)
    item_seeds = stage(
        benchmark.select(
            col("item_id").cast("string"), inline(seeds_udf("text"))
        ).distinct()
    )
    # Items generated from the same template share seeds. Deduplicate so that each is joined and extended only once.
    seeds = stage(
        item_seeds.table.drop("item_id").distinct(), windows=collect_set("window")
    )

    fingerprint_fn = partial(
        _compute_fingerprints,
        windows=seeds.measures["windows"],
        sieve=_build_bitmap_filter(seeds),
    )
    fingerprinted = docs.select(
        document_key(),
        make_text_udf(fingerprint_fn, "n_words long, prints array<long>")("text").alias(
            "found"
        ),
    )
    scanned = materialize(fingerprinted.select("identity", "found.*"))

    fingerprints = scanned.select("identity", explode("prints").alias("fingerprint"))
    hits = join_lookup(
        fingerprints,
        seeds.table,
        ["fingerprint"],
        size=seeds.rows * _ROWS_PER_SEED,
        spread_by=["identity"],
    )
    seeds_by_doc = hits.groupBy("identity").agg(
        collect_set(struct(*_SEED_TYPE.names)).alias("seeds")
    )
    candidates = stage(seeds_by_doc, seeds=F.sum(F.size("seeds")))
    size = (candidates.measures["seeds"] or 0) * _ROWS_PER_SEED
    texts = join_lookup(
        docs.select(document_key(), "text"), candidates.table, ["identity"], size=size
    )
    extended = texts.select(
        "identity",
        arrow_udf(_match_seeds_batch, _CONTAMINATION_SCHEMA)("text", "seeds").alias(
            "leak"
        ),
    )
    matches = materialize(
        extended.dropDuplicates(["identity"]).select("identity", "leak.*")
    )

    return join_lookup(
        scanned, _attach_benchmark_items(matches, item_seeds), ["identity"], "left"
    ).select(
        "identity.doc_id",
        "identity",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` in which ``find_contamination`` matches no words, with their columns unchanged."""
    return drop_rejected(
        docs, find_contamination(docs, benchmark, window).filter("n_hit > 0")
    )


def _attach_benchmark_items(matches: DataFrame, item_seeds: StagedTable) -> DataFrame:
    """Keep the documents with a confirmed seed, and add the benchmark ``items`` that contain those seeds."""
    confirmed = matches.select("identity", inline("seeds"))
    size = item_seeds.rows * _ROWS_PER_SEED
    matched_items = join_lookup(
        confirmed, item_seeds.table, _SEED_TYPE.names, size=size, spread_by=["identity"]
    )
    items = matched_items.groupBy("identity").agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    return matches.drop("seeds").join(items, "identity")


def _ngram_size(window: int) -> int:
    return window // 2 + 1


def _winnow(words: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and fingerprint of every window."""
    ngram_size = _ngram_size(window)
    starts = words.run_positions(window)
    return (
        words.owners[starts],
        sliding_minimum(
            _hash_ngrams(words.hashes, ngram_size), window - ngram_size + 1
        )[starts],
    )


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    return hash_ngrams(word_hashes, ngram_size).view(np.int64)


def _iter_tokenized_texts(texts: TextBatch) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Yield the words and word hashes of each text."""
    words = texts.words(ALPHANUMERIC_LOWER_TABLE)
    for text, hashes in zip(
        texts.strings.to_pylist(), np.split(words.hashes, words.bounds[1:])
    ):
        yield text.encode().translate(ALPHANUMERIC_LOWER_TABLE).split(), hashes


def _extract_seeds(texts: TextBatch, window: int) -> pa.Array:
    def iter_item_seeds(words: list[bytes], hashes: np.ndarray) -> Iterator[tuple]:
        length = min(window, len(words))
        ngram_size = _ngram_size(length)
        ngram_hashes = _hash_ngrams(hashes, ngram_size)
        for pos in np.flatnonzero(
            np.isin(
                ngram_hashes, sliding_minimum(ngram_hashes, length - ngram_size + 1)
            )
        ).tolist():
            start = max(pos + ngram_size - length, 0)
            yield ngram_hashes[pos], length, pos - start, b" ".join(
                words[start : pos + length]
            )

    return pa.array(
        [list(iter_item_seeds(*item)) for item in _iter_tokenized_texts(texts)],
        pa.list_(_SEED_TYPE),
    )


def _build_bitmap_filter(seeds: StagedTable) -> np.ndarray:
    """Build a bitmap of the benchmark fingerprints, used to drop nearly all non-matching ones before the join."""
    bitmap = np.zeros(min(1 << seeds.rows.bit_length(), _MAX_BITMAP_SIZE), np.int64)
    cells = seeds.table.groupBy(
        expr(f"shiftright(fingerprint, 6) & {len(bitmap) - 1}").alias("cell")
    )
    cell_bits = cells.agg(
        expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
    ).toArrow()
    bitmap[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return bitmap


def _compute_fingerprints(
    texts: TextBatch, windows: Sequence[int], sieve: np.ndarray
) -> pa.Array:
    words = texts.words(ALPHANUMERIC_LOWER_TABLE)
    candidates = [np.empty((2, 0), np.int64)]
    for window in windows:
        text_indices, fingerprints = _winnow(words, window)
        selected = np.flatnonzero(
            sieve[(fingerprints >> 6) & (len(sieve) - 1)] >> (fingerprints & 63) & 1
        )
        candidates.append((text_indices[selected], fingerprints[selected]))
    text_indices, fingerprints = np.unique(np.hstack(candidates), axis=1)
    return to_struct_array(
        n_words=words.counts,
        prints=to_list_array(
            fingerprints.copy(), np.bincount(text_indices, minlength=len(texts))
        ),
    )


def _match_seeds_batch(strings: pa.Array, seeds: pa.Array) -> pa.Array:
    documents = (
        document
        for _, texts in iter_text_batches(strings)
        for document in _iter_tokenized_texts(texts)
    )
    return pa.array(
        [
            _match_seeds(*document, doc_seeds.as_py())
            for document, doc_seeds in zip(documents, seeds)
        ],
        _CONTAMINATION_TYPE,
    )


def _match_seeds(words: list[bytes], hashes: np.ndarray, seeds: list[dict]) -> tuple:
    positions = _locate_fingerprints(hashes, seeds)
    is_hit = np.zeros(len(words) + 1, bool)
    confirmed = []
    for seed in seeds:
        window, item_words = seed["window"], seed["words"].split()
        extended = (
            _extend_match(words, pos, item_words, seed["at"])
            for pos in positions[window, seed["fingerprint"]]
        )
        if matches := [
            (start, end) for start, end in extended if end - start >= window
        ]:
            confirmed.append(seed)
        for start, end in matches:
            is_hit[start:end] = True
    spans = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2)
    return is_hit.sum(), list(map(tuple, spans.tolist())), confirmed


def _locate_fingerprints(
    hashes: np.ndarray, seeds: list[dict]
) -> dict[tuple[int, int], list[int]]:
    """Map each ``(window, fingerprint)`` to its positions in a text, using one pass per window length for all seeds."""
    positions = defaultdict(list)
    fingerprints = [seed["fingerprint"] for seed in seeds]
    for window in {seed["window"] for seed in seeds}:
        ngram_hashes = _hash_ngrams(hashes, _ngram_size(window))
        for pos in np.flatnonzero(np.isin(ngram_hashes, fingerprints)).tolist():
            positions[window, int(ngram_hashes[pos])].append(pos)
    return positions


def _extend_match(
    words: list[bytes], pos: int, item_words: list[bytes], item_pos: int
) -> tuple[int, int]:
    """Return the longest span of ``words`` around ``pos`` that matches ``item_words`` around ``item_pos``."""
    shift, start, end = item_pos - pos, pos, pos
    while (
        end < len(words)
        and end + shift < len(item_words)
        and words[end] == item_words[end + shift]
    ):
        end += 1
    while (
        min(start, start + shift) > 0
        and words[start - 1] == item_words[start + shift - 1]
    ):
        start -= 1
    return start, end
