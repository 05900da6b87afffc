"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from homeworth.llm.text import TextBatch
from homeworth.sources.tables import create_small_table

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row serial identity size group node key range best bytes rank kept a.b".split()
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "née naïve 𝔸𝔹 中文 x",
    "a " * 300,
    "x" * 5000,
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate deterministic random words. Different seeds are unlikely to share a long word sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstuéß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_texts(strings: Iterable[str]) -> TextBatch:
    return TextBatch(pa.array(list(strings), pa.string()))


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to ``texts`` and ``EDGE_CASE_TEXTS``, then add a duplicate row, a duplicate ID and null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text("same id", 70)),
        (None, rows[2][1]),
        (None, generate_text("no id", 70)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition ``(doc_id, text, ...)`` DataFrame that also contains ``CONFLICTING_COLUMNS``."""
    df = create_small_table(
        spark, rows, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    ).repartition(3)
    return df.withColumns(
        {name: create_map(lit("extra"), lit(name)) for name in CONFLICTING_COLUMNS}
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
