"""Detect credentials in text using pattern matching and password strength estimation."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substr,
    when,
)

from homeworth.llm.guessing import (
    COMMON_WORDS,
    MAX_PATTERN_LENGTH,
    MIN_PATTERN_LENGTH,
    estimate_guess_bits,
    iter_candidate_words,
)
from homeworth.llm.rows import packed, stage_with_row_ids, text_digest, unpack_row
from homeworth.llm.text import (
    ALPHANUMERIC_LOWER_TABLE,
    TextBatch,
    iter_text_batches,
    make_text_udf,
)
from homeworth.operators.joins import join_lookup
from homeworth.operators.ranking import number_rows
from homeworth.sources.scratch import stage, temporary_scratch
from homeworth.sources.tables import create_small_table, repartition_to_cores

# These kinds are detected by format alone. Spans with the same start offset are listed in this order.
FORMAT_KINDS = ("assign", "access", "hex")
CREDENTIAL_KIND = "credential"

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 12
# Credential contexts: a setting or sentence with one of these keywords, a command-line flag, a header or URL userinfo.
_KEYWORD_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|auth|private|secret)[_ -]?key"
_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;)]))"""
_CONTEXT_PATTERN = (
    rf"""(?i:(?:{_KEYWORD_PATTERN})(?:["']?[ \t]*(?:=>|:=|[:=])[ \t]*| is:? +)|--(?:{_KEYWORD_PATTERN}) +|\bbearer +){_VALUE_PATTERN}"""
    r"|://[^\s:/@]+:([^\s/@]+)@"
)
# In each pattern, the last matched capture group holds the secret.
_PATTERNS = dict(
    zip(
        (*FORMAT_KINDS, CREDENTIAL_KIND),
        (
            _ASSIGNMENT_PATTERN,
            "(AKIA[A-Z0-9]{14,})",
            "([0-9a-f]{16,})",
            _CONTEXT_PATTERN,
        ),
    )
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, guess_bits: double>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_bits": pa.float64(),
    }
)
_MATCHES_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string>>"
_MATCH_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "value": pa.string()}
)
_WORD_BATCH_SIZE = 100_000

# (kind, start, end, value), where value is None if the match does not need scoring.
Match = tuple[str, int, int, str | None]
Matcher = Callable[[TextBatch], list[list[Match]]]


def rank_frequent_words(docs: DataFrame) -> DataFrame:
    """Return each alphabetic ``word`` that occurs more than once in the corpus, with its 1-based frequency ``rank``."""
    partial_counts_df = docs.select("text").mapInArrow(
        _count_partition_words, "word string, n long"
    )
    word_counts = stage(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    )
    ranked_df = number_rows(word_counts.table, [desc("n"), "word"], "rank")
    word_counts.discard()
    return ranked_df.select("word", "rank")


def find_secrets(
    docs: DataFrame,
    words: Sequence[str] | DataFrame | Callable[[], DataFrame] = (),
    min_bits: float = 30.0,
    price_assigned: bool = True,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end, guess_bits)`` spans, in code point offsets and sorted by start.

    ``assign`` is a value of 12 or more characters assigned to a password, secret, token or API key; ``access`` is a
    cloud access key id; ``hex`` is a run of 16 or more hexadecimal digits. Any other value in a credential context,
    regardless of length or character set, is a ``credential`` if its estimated strength is at least ``min_bits``. This
    excludes placeholders and ordinary words. ``guess_bits`` is null for the kinds that are matched without a context.

    Each row is scanned independently and in full, so ids and duplicate rows do not matter. Null and empty texts have
    no spans. Empty input produces empty output, and an existing ``secrets`` column is replaced. Each task must fit its
    longest text in memory.

    :param words: lowercase dictionary words that an attacker would try after ``COMMON_WORDS``. Either a list, most
        likely first, or a DataFrame of any size with the schema of ``rank_frequent_words``, which stays distributed.
        A callable that returns the DataFrame is invoked only if a value needs scoring.
    :param price_assigned: whether to also compute ``guess_bits`` for ``assign`` values. They are reported regardless
        of their score.
    :param whole_assignments: whether an ``assign`` span starts at the key, as in ``token=...``, instead of the value.
    """
    match = partial(
        _find_matches,
        price_assigned=price_assigned,
        whole_assignments=whole_assignments,
    )
    if isinstance(words, Sequence):
        ranks = {
            word: rank
            for rank, word in enumerate(dict.fromkeys([*COMMON_WORDS, *words]), 1)
        }
        scan_udf = make_text_udf(
            partial(_scan_texts, ranks=ranks, min_bits=min_bits, match=match),
            _SPANS_SCHEMA,
        )
        return docs.withColumn("secrets", scan_udf("text"))

    with temporary_scratch(docs.sparkSession) as keep:
        spans_df = _scan_with_join(
            docs, words if callable(words) else lambda: words, min_bits, match
        )
        staged_spans = keep(stage(spans_df, spans=F.sum(size("secrets"))))
    packed_df = packed(docs, digest=text_digest())
    num_spans = staged_spans.measures["spans"] or 0
    joined_df = join_lookup(
        packed_df, staged_spans.table, ["digest"], "left", size=num_spans
    )
    return unpack_row(
        joined_df.withColumn(
            "secrets", coalesce("secrets", array().cast(_SPANS_SCHEMA))
        ),
        "secrets",
    )


def redact_secrets(
    text: Column | str = "text",
    secrets: Column | str = "secrets",
    mask: str = "[SECRET]",
) -> Column:
    """Replace each secret in the text with ``mask``. Overlapping secrets are replaced by a single mask."""

    def redact_span(acc: Column, span: Column) -> Column:
        masked_segment = concat(
            substr(text, acc["at"] + 1, span["start"] - acc["at"]), lit(mask)
        )
        redacted = concat(
            acc["text"], when(span["start"] >= acc["at"], masked_segment).otherwise("")
        )
        return struct(
            redacted.alias("text"), greatest(acc["at"], span["end"]).alias("at")
        )

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("at"))
    return aggregate(
        secrets,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["at"] + 1)),
    )


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        partial_counts = []
        for _, texts in iter_text_batches(batch["text"]):
            normalized = pa.array(
                [texts.joined()[0].translate(ALPHANUMERIC_LOWER_TABLE)]
            ).cast(pa.string())
            partial_counts.append(
                pa.table(
                    pc.ascii_split_whitespace(normalized)
                    .values.value_counts()
                    .flatten(),
                    ["word", "n"],
                )
            )
        word_counts = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        is_word = pc.match_substring_regex(
            word_counts["word"], rf"^\pL{{{MIN_PATTERN_LENGTH},{MAX_PATTERN_LENGTH}}}$"
        )
        yield from word_counts.filter(is_word).rename_columns(
            ["word", "n"]
        ).to_batches()


def _prepend_common_words(words_df: DataFrame) -> DataFrame:
    """Return word ranks with ``COMMON_WORDS`` first, followed by the remaining words in ``words_df``."""
    is_common = col("word").isin(COMMON_WORDS)
    removed_ranks = lit(
        [row.rank for row in words_df.filter(is_common).collect()]
    ).cast("array<long>")
    rank = (
        col("rank")
        + len(COMMON_WORDS)
        - size(F.filter(removed_ranks, lambda x: x < col("rank")))
    )
    common_df = create_small_table(
        words_df.sparkSession, enumerate(COMMON_WORDS, 1), "rank long, word string"
    )
    return common_df.unionByName(
        words_df.filter(~is_common).select("word", rank.alias("rank"))
    )


def _scan_with_join(
    docs: DataFrame, get_words: Callable[[], DataFrame], min_bits: float, match: Matcher
) -> DataFrame:
    """Return the ``secrets`` of each distinct text that contains any, keyed by ``digest``."""
    match_udf = make_text_udf(
        lambda texts: pa.array(match(texts), pa.list_(_MATCH_TYPE)), _MATCHES_SCHEMA
    )
    scanned = stage(docs.select(text_digest(), match_udf("text").alias("matches")))
    matched_df = scanned.table.filter(size("matches") > 0).dropDuplicates(["digest"])
    exploded_df = matched_df.selectExpr(
        "digest", "posexplode(matches) AS (place, match)"
    ).select("digest", "place", "match.*")
    matches = stage(exploded_df, values=count("value"))
    scanned.discard()

    spans_df = matches.table.filter("value IS NULL").withColumn(
        "guess_bits", lit(None).cast("double")
    )
    if matches.measures["values"]:
        candidates_df = matches.table.filter("value IS NOT NULL")
        scores_df = _score_values(
            candidates_df.select("value").distinct(), _prepend_common_words(get_words())
        )
        scored_df = join_lookup(
            candidates_df, scores_df, ["value"], spread_by=["digest"]
        )
        spans_df = spans_df.unionByName(
            scored_df.filter(
                (col("kind") != CREDENTIAL_KIND) | (col("guess_bits") >= min_bits)
            )
        )
    indexed_span = struct(
        "place", struct("kind", "start", "end", "guess_bits").alias("span")
    )
    return spans_df.groupBy("digest").agg(
        sort_array(collect_list(indexed_span))["span"].alias("secrets")
    )


def _score_values(values_df: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute ``guess_bits`` for each distinct ``value``, looking up ranks only for the words it contains."""

    def score(texts: pa.Array, word_ranks: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), word_ranks.to_pylist())
        return pa.array(
            [
                estimate_guess_bits(text, dict(map(dict.values, words or ())))
                for text, words in pairs
            ],
            pa.float64(),
        )

    indexed_df = stage_with_row_ids(values_df).table
    candidate_words_df = repartition_to_cores(indexed_df).mapInArrow(
        _extract_candidate_words, "serial long, word string"
    )
    matched_words_df = join_lookup(
        candidate_words_df, ranks, ["word"], size=ranks.count()
    )
    word_ranks_df = matched_words_df.groupBy("serial").agg(
        collect_set(struct("word", "rank")).alias("known")
    )
    bits = arrow_udf(score, "double")("value", "known")
    return indexed_df.join(word_ranks_df, "serial", "left").select(
        "value", bits.alias("guess_bits")
    )


def _extract_candidate_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = zip(batch["serial"].to_pylist(), batch["value"].to_pylist())
        pairs = (
            (row_id, word)
            for row_id, value in values
            for word in iter_candidate_words(value)
        )
        for pair_batch in batched(pairs, _WORD_BATCH_SIZE):
            yield pa.record_batch(
                list(map(pa.array, zip(*pair_batch))), names=["serial", "word"]
            )


def _scan_texts(
    texts: TextBatch, ranks: Mapping[str, int], min_bits: float, match: Matcher
) -> pa.Array:
    return pa.array(
        [
            _score_and_filter_matches(matches, ranks, min_bits)
            for matches in match(texts)
        ],
        pa.list_(_SPAN_TYPE),
    )


def _find_matches(
    texts: TextBatch, price_assigned: bool, whole_assignments: bool
) -> list[list[Match]]:
    matches_by_row = [{} for _ in range(len(texts))]
    assignment_spans = set()
    for kind, pattern in _PATTERNS.items():
        # Prefilter with Arrow's regex engine, which skips non-matching texts much faster than Python's re module.
        for row in np.flatnonzero(pc.match_substring_regex(texts.strings, pattern)):
            for match in re.finditer(pattern, texts.strings[row].as_py(), re.ASCII):
                value, span = match[match.lastindex], match.span(match.lastindex)
                if kind == "assign":
                    if len(value) >= _MIN_ASSIGNED_LENGTH:
                        assignment_spans.add((row, span))
                        span = match.span() if whole_assignments else span
                        matches_by_row[row][kind, *span] = (
                            value if price_assigned else None
                        )
                elif kind != CREDENTIAL_KIND:
                    matches_by_row[row][kind, *span] = None
                elif (row, span) not in assignment_spans:
                    matches_by_row[row][kind, *span] = value
    return [
        sorted(
            ((*span, value) for span, value in spans.items()), key=lambda span: span[1]
        )
        for spans in matches_by_row
    ]


def _score_and_filter_matches(
    matches: Sequence[Match], ranks: Mapping[str, int], min_bits: float
) -> list[tuple]:
    spans = [
        (*span, None if value is None else estimate_guess_bits(value, ranks))
        for *span, value in matches
    ]
    return [
        (kind, start, end, bits)
        for kind, start, end, bits in spans
        if kind != CREDENTIAL_KIND or bits >= min_bits
    ]
