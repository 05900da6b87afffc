"""Group a corpus's spelling variants by linking each word, one edit at a time, to a much more frequent form.

Near words (edit distance 1) are found by composing the vocabulary's minimal acceptor with a one-edit transducer and
with itself. A large vocabulary's acceptor does not fit in one task, so the composition is partitioned by edit
position. Two words whose edit falls within a window share the prefix before it and the suffix after it. Each such
context is a partition with its own initial state, from which the acceptor reads only the substring in the window. A
window starts as half of a word, and is halved again wherever its partition would be oversized. Every pair of near
words belongs to exactly one partition.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from homeworth.llm.automata import BLANK, Acceptor, find_accepted_pairs
from homeworth.llm.text import distinct, enumerate_groups, mark_run_starts
from homeworth.operators.joins import join_lookup, union_by_name
from homeworth.session import SHUFFLE_PARTITIONS
from homeworth.sources.scratch import StagedTable, lean_scratch, stage

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_PARTITION_COLUMNS = ["before", "after", "width", "length"]
_MAX_WINDOW_WIDTH = 32
_WORDS_PER_TASK = 100_000
_PAIR_SCHEMA = "word string, n long, other string, other_n long"
# Terminates every word, so that appending a letter is handled like any other insertion.
_END_OF_WORD = 0


def extract_word_occurrences(
    docs: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return a ``(doc_id, word)`` row for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Null and empty texts produce no rows, and duplicate rows are not removed. A task holds the words of one text in
    memory at a time.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0)
    return docs.select("doc_id", explode(tokens).alias("word")).withColumn(
        "word", _lower_ascii(col("word"))
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each distinct ``word`` that meets the length and count thresholds, with its occurrence count ``n``."""
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    return counts.filter((length("word") >= min_length) & (col("n") >= min_count))


def group_variants(
    vocabulary: DataFrame, ratio: float = 2, partition_words: int = 10_000
) -> DataFrame:
    """Return one row per ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Words are near if they differ by one inserted, deleted or substituted code point. A word's form is its most
    frequent near word, with ties broken by code-point order, provided that it is at least ``ratio`` times as frequent;
    otherwise it is null. The root is the last word in the chain of forms, so words that share a root are a group of
    variants.

    Counts of duplicate words are summed. Null words, null or non-positive counts, and other columns are ignored. An
    empty vocabulary returns no rows. Words may be of any length.

    :param partition_words: the maximum number of words per partition. Affects speed and memory, but not results.
    """
    if ratio <= 1:
        raise ValueError("The ratio must exceed 1, or forms could lead in a circle")
    with lean_scratch():
        words = _stage_vocabulary(vocabulary)
        both_directions = "struct(word, n, other, other_n), struct(other AS word, other_n AS n, word AS other, n AS other_n)"
        edges = _compute_near_pairs(words, partition_words).selectExpr(
            f"inline(array({both_directions}))"
        )
        candidate_form = when(
            col("other_n") >= ratio * col("n"),
            struct((-col("other_n")).alias("rarity"), "other"),
        )
        neighbor_stats = edges.groupBy("word").agg(
            count("*").alias("n_near"), F.min(candidate_form).alias("best")
        )
        with_forms = words.table.join(neighbor_stats, "word", "left").selectExpr(
            "word",
            "best.other AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "-best.rarity AS form_n",
        )
        variants = stage(with_forms).table
        words.discard()
        roots = _resolve_roots(variants.filter("form IS NOT NULL"))
    with_roots = variants.join(roots, "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_near_pairs(vocabulary: DataFrame, partition_words: int = 10_000) -> DataFrame:
    """Return each pair of near words once, as ``word`` with count ``n`` and ``other`` with count ``other_n``.

    ``other`` is the longer word, or the greater one if their lengths are equal. The vocabulary is filtered and
    aggregated as in ``group_variants``.
    """
    return _compute_near_pairs(_stage_vocabulary(vocabulary), partition_words)


def _lower_ascii(word: Column) -> Column:
    # ``lower`` is much faster, but would also change non-ASCII letters.
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def _stage_vocabulary(vocabulary: DataFrame) -> StagedTable:
    valid_words = vocabulary.filter("word IS NOT NULL AND n > 0")
    return stage(
        valid_words.groupBy("word").agg(F.sum(col("n").cast("long")).alias("n"))
    )


def _compute_near_pairs(words: StagedTable, partition_words: int) -> DataFrame:
    # Compare each word with words of the same length and, as the longer of a pair, with words one letter shorter.
    full_windows = words.table.selectExpr(
        "word", "n", "explode(array(0, 1)) AS extra"
    ).selectExpr(
        "*",
        "length(word) - extra AS length",
        "0 AS start",
        "length(word) - extra + 1 AS width",
    )
    size, width = col("count"), col("width")
    is_oversized = ((size > partition_words) & (width > 1)) | (
        (size > 1) & (width > _MAX_WINDOW_WIDTH)
    )
    pending = _split_windows(full_windows)
    finalized = []
    num_members = 4 * words.rows
    while (
        oversized := stage(
            pending.groupBy(*_PARTITION_COLUMNS).count().filter(is_oversized)
        )
    ).rows:
        finalized.append(
            join_lookup(
                pending,
                oversized.table,
                _PARTITION_COLUMNS,
                "left_anti",
                size=oversized.rows,
            )
        )
        halves = stage(
            _split_windows(
                join_lookup(
                    pending,
                    oversized.table,
                    _PARTITION_COLUMNS,
                    "left_semi",
                    size=oversized.rows,
                )
            )
        )
        pending = halves.table
        num_members = num_members + halves.rows
    # Any window still over the width limit has only one word in its partition, so it cannot produce a pair.
    members = union_by_name([*finalized, pending]).filter(width <= _MAX_WINDOW_WIDTH)

    num_tasks = max(
        num_members // _WORDS_PER_TASK,
        int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
    )
    with_task_ids = members.selectExpr(
        "concat_ws(' ', length, start, width, before, after) AS partition",
        "substring(word, start + 1, width + extra) AS filling",
        "width + extra AS height",
        "extra",
        "word",
        "n",
    ).withColumn("task", pmod(xxhash64("partition"), lit(num_tasks)).cast("int"))
    return (
        with_task_ids.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(_enumerate_pairs, _PAIR_SCHEMA)
    )


def _split_windows(members: DataFrame) -> DataFrame:
    """Emit a row for each half of a member's window, with the letters ``before`` and ``after`` that half."""
    half_width = "int(width div 2)"
    halves = f"struct(start, {half_width} AS width), struct(start + {half_width} AS start, width - {half_width} AS width)"
    windows = members.selectExpr(
        "word", "n", "extra", "length", f"inline(array({halves}))"
    ).filter("width > 0")
    return windows.selectExpr(
        "*",
        "left(word, start) AS before",
        "substring(word, start + width + extra + 1) AS after",
    )


def _enumerate_pairs(members: pa.Table) -> pa.Table:
    """Find the near pairs in the partitions assigned to one task.

    Each partition has two groups of words: those of the partition's length, which both transducer tapes read, and
    those one letter longer, which only the lower tape reads.
    """
    group_ids = (
        2 * distinct(members["partition"].combine_chunks())[1]
        + members["extra"].to_numpy()
    )
    letters = _encode_letters(members["filling"], members["height"].to_numpy())
    order = np.lexsort((*letters.T[::-1], group_ids))
    acceptor, initial_states = Acceptor.minimal(group_ids[order], letters[order])

    group_starts = np.flatnonzero(mark_run_starts(group_ids[order]))
    unique_groups = group_ids[order[group_starts]]
    same_length = np.flatnonzero(
        (unique_groups % 2 == 0) & (np.diff(group_starts, append=len(order)) > 1)
    )
    longer = np.flatnonzero(~mark_run_starts(unique_groups // 2))
    start_pairs = np.column_stack(
        [
            group_starts[np.concatenate([same_length, longer - 1])],
            group_starts[np.concatenate([same_length, longer])],
        ]
    )
    start_indices, ranks = find_accepted_pairs(acceptor, *initial_states[start_pairs].T)
    left, right = (
        members.select(["word", "n"]).take(rows)
        for rows in order[start_pairs[start_indices] + ranks].T
    )
    return pa.table([*left.columns, *right.columns], ["word", "n", "other", "other_n"])


def _encode_letters(substrings: pa.ChunkedArray, widths: np.ndarray) -> np.ndarray:
    """Encode substrings as right-aligned rows of code points plus one. One shorter than its width ends its word."""
    num_columns = widths.max()
    letters = np.where(
        np.arange(num_columns) < num_columns - widths[:, None], BLANK, _END_OF_WORD
    )
    rows, positions = enumerate_groups(pc.utf8_length(substrings).to_numpy())
    code_points = np.frombuffer(
        "".join(substrings.to_pylist()).encode("utf-32-le"), "<u4"
    )
    letters[rows, num_columns - widths[rows] + positions] = code_points + 1
    return letters


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the distance on each pass."""
    unresolved_count = count_if(~col("arrived"))
    pointers = stage(
        variants.selectExpr("word", "form AS root", "false AS arrived"),
        moving=unresolved_count,
    )
    while pointers.measures["moving"]:
        next_hops = pointers.table.selectExpr(
            "word AS root", "root AS further", "arrived AS is_last"
        )
        joined = join_lookup(
            pointers.table,
            next_hops,
            ["root"],
            "left",
            size=pointers.rows,
            spread_by=["word"],
        )
        updated = joined.selectExpr(
            "word",
            "coalesce(further, root) AS root",
            "coalesce(is_last, true) AS arrived",
        )
        previous = pointers
        pointers = stage(updated, moving=unresolved_count)
        previous.discard()
    return pointers.table.drop("arrived")
