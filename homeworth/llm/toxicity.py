"""Train the toxicity classifier on a bounded sample of labelled documents, and score a corpus with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from homeworth.llm.rows import get_consistent_labels
from homeworth.llm.text import make_text_udf
from homeworth.llm.toxicity_model import ToxicityModel
from homeworth.sources.scratch import stage

_WORD_CHARACTER = r"[\p{Alnum}\P{ASCII}]"


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 3000,
    sample_bytes: int = 8 << 20,
    updates: int = 200,
    seed: int = 0,
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels(doc_id, toxic)``, ignoring null and conflicting labels.

    Training uses a seeded sample of at most ``sample_docs`` IDs and ``sample_bytes`` bytes per class. Sampled texts
    are deduplicated, contain at least one word, and are never truncated. If either class has no such text, as with
    empty tables, the model predicts the smoothed fraction of toxic labels for every text that contains a word.
    """
    matched_labels = get_consistent_labels(labels, "toxic").join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    staged_labels = stage(
        matched_labels.withColumn("draw", xxhash64(lit(seed), "doc_id")),
        toxic=F.sum("label"),
    )
    clean, toxic = (
        staged_labels.table.filter(col("label") == label)
        .orderBy("draw")
        .limit(sample_docs)
        for label in (0, 1)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    valid_docs = sampled_docs.filter(
        (octet_length("text") <= sample_bytes) & col("text").rlike(_WORD_CHARACTER)
    )
    distinct_texts = valid_docs.groupBy("label", "text").agg(
        F.min("draw").alias("draw")
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    sample = (
        distinct_texts.withColumn("used", cumulative_bytes)
        .filter(col("used") <= sample_bytes)
        .toArrow()
    )
    staged_labels.discard()

    sample = sample.sort_by([("label", "ascending"), ("used", "ascending")])
    num_toxic = staged_labels.measures["toxic"] or 0
    prior_odds = (num_toxic + 0.5) / (staged_labels.rows - num_toxic + 1)
    return ToxicityModel.train(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        prior_odds,
        updates,
        seed,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct: a ``score`` from 0 to 1, and ``focus_word``, the index of the highest-attention word.

    Both come from the text's most toxic window, the first on a tie. Scoring depends only on the full ``text``, so
    duplicate rows get identical results. A null text or one without words scores 0 and has no focus word, and empty
    input returns no rows. An existing ``toxicity`` column is overwritten. A task must hold all words and windows of
    its longest text in memory.
    """
    return docs.withColumn(
        "toxicity", make_text_udf(model.score, "score double, focus_word long")("text")
    )
