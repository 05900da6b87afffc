"""Language identification: predict the language whose character model gives a text the lowest cross-entropy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    percentile,
    substring,
    when,
)

from homeworth.llm.kneser_ney import CharacterNgrams, CharacterModel, cross_entropies
from homeworth.llm.rows import packed, text_digest, uniform, unpack_row
from homeworth.llm.stored_models import CONTEXT_EXPR, StoredModels
from homeworth.llm.text import (
    TextBatch,
    to_struct_array,
    iter_text_batches,
    make_text_udf,
)
from homeworth.operators.joins import join_lookup, union_by_name
from homeworth.sources.scratch import materialize, stage, temporary_scratch

UNDETERMINED = "und"

_CALIBRATION_FRACTION = 0.1
_MIN_CALIBRATION_TEXTS = 10
# Adjacent characters are correlated, so this many count as one independent observation.
_CHARACTERS_PER_OBSERVATION = 4
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_SCHEMA = (
    "struct<language: string, bits: double, confidence: double, accepted: boolean>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier with a character model and a rejection threshold (in bits per character) per language."""

    order: int
    models: dict[str, CharacterModel] | StoredModels
    limits: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        false_rejection_rate: float = 0.01,
        max_grams: int = 1_000_000,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of all rows with a ``lang`` and at least one letter, including duplicate rows.

        10% of each language's texts are held out to calibrate its threshold, so that ``false_rejection_rate`` of them
        exceed it. A language with too few texts to calibrate trains on all of them and has no threshold.

        :param max_grams: maximum total number of n-grams, across all models, to send to every task. Larger models stay
            in Spark and are joined with the texts. Neither strategy prunes n-grams, and both give the same scores.
        """
        labeled_df = docs.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
        )
        is_holdout = uniform("text") < _CALIBRATION_FRACTION
        split_df = labeled_df.select(
            col("lang").cast("string"), "text", is_holdout.alias("drawn")
        )
        can_calibrate = (
            least(count_if("drawn"), count_if(~col("drawn"))) >= _MIN_CALIBRATION_TEXTS
        )
        texts = join_lookup(
            split_df,
            split_df.groupBy("lang").agg(can_calibrate.alias("enough")),
            ["lang"],
        )

        identifier = cls(
            order,
            _fit_language_models(
                texts.filter("NOT (drawn AND enough)"), order, max_grams
            ),
        )
        calibration_df = identifier.identify(texts.filter("drawn AND enough")).filter(
            "best_language = lang"
        )
        # Rounding leaves a few thousand distinct scores, which bounds the memory used by the exact percentile.
        threshold = percentile(
            ceil("bits_per_char", 3).cast("double"), 1 - false_rejection_rate
        )
        return replace(
            identifier,
            limits=dict(calibration_df.groupBy("lang").agg(threshold).collect()),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``best_language``, its ``bits_per_char`` and ``confidence``, and the ``language`` after thresholding.

        Confidence is the best language's normalized likelihood, from 0 to 1. Ties go to the first language in code
        point order. Rejected texts get language ``und``. Null texts, texts without letters, and all texts when there
        are no models get ``und`` for both language columns, confidence 0 and null bits. Only ``text`` is read, and
        input columns with the same names as the output columns are overwritten.
        """
        predictions_df = (
            self._judge_by_join(docs)
            if isinstance(self.models, StoredModels)
            else self._judge_in_place(docs)
        )
        output_columns = {
            "language": when(col("best.accepted"), col("best.language")).otherwise(
                UNDETERMINED
            ),
            "best_language": coalesce("best.language", lit(UNDETERMINED)),
            "bits_per_char": col("best.bits"),
            "confidence": coalesce("best.confidence", lit(0.0)),
        }
        return unpack_row(predictions_df.withColumns(output_columns), *output_columns)

    def _judge_in_place(self, docs: DataFrame) -> DataFrame:
        predict_udf = make_text_udf(
            partial(
                _predict_language,
                models=self.models,
                limits=self.limits,
                order=self.order,
            ),
            _PREDICTION_SCHEMA,
        )
        prediction = (
            predict_udf("text") if self.models else lit(None).cast(_PREDICTION_SCHEMA)
        )
        return packed(docs, best=when(col("text").rlike(_LETTER_PATTERN), prediction))

    def _judge_by_join(self, docs: DataFrame) -> DataFrame:
        languages = self.models.languages
        limits = self.limits

        def select_language(bits: pa.Array, char_counts: pa.Array) -> pa.Array:
            bits_by_language = bits.flatten().to_numpy().reshape(-1, len(languages))
            return _select_best_language(
                bits_by_language, char_counts.to_numpy(), languages, limits
            )

        prediction = arrow_udf(select_language, _PREDICTION_SCHEMA)(
            "bits", "characters"
        )
        with temporary_scratch(docs.sparkSession) as keep:
            scores_df = self.models.cross_entropies(
                docs.filter(col("text").rlike(_LETTER_PATTERN))
            )
            predictions = keep(
                stage(scores_df.select("digest", prediction.alias("best")))
            )
        return join_lookup(
            packed(docs, digest=text_digest()),
            predictions.table,
            ["digest"],
            "left",
            size=predictions.rows,
        )


def _predict_language(
    texts: TextBatch,
    models: dict[str, CharacterModel],
    limits: dict[str, float],
    order: int,
) -> pa.Array:
    return _select_best_language(
        *cross_entropies(list(models.values()), texts, order), list(models), limits
    )


def _select_best_language(
    bits: np.ndarray,
    char_counts: np.ndarray,
    languages: list[str],
    limits: dict[str, float],
) -> pa.Array:
    best_indices = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    likelihoods = 2 ** (
        (min_bits[:, None] - bits) * char_counts[:, None] / _CHARACTERS_PER_OBSERVATION
    )
    thresholds = np.array([limits.get(language, np.inf) for language in languages])
    return to_struct_array(
        language=pa.array(languages).take(best_indices),
        bits=min_bits,
        confidence=1 / likelihoods.sum(axis=1),
        accepted=min_bits <= thresholds[best_indices],
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
            partial_counts = pa.concat_tables(
                CharacterNgrams.of(texts, order).tally()
                for _, texts in iter_text_batches(language_texts)
            )
            counts = partial_counts.group_by("gram", use_threads=False).aggregate(
                [("n", "sum")]
            )
            columns = {
                "lang": pa.repeat(language.as_py(), len(counts)),
                "gram": counts["gram"],
                "n": counts["n_sum"],
            }
            yield from pa.table(columns).to_batches()


def _fit_language_models(
    texts: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel] | StoredModels:
    partial_counts_df = texts.select("lang", "text").mapInArrow(
        partial(_count_partition_ngrams, order=order),
        "lang string, gram string, n long",
    )
    levels = [
        materialize(
            partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
    ]
    # Lower-order n-grams use continuation counts (distinct preceding characters) instead of occurrence counts.
    while len(levels) < order:
        by_suffix = levels[-1].groupBy(
            "lang", substring("gram", 2, order).alias("gram")
        )
        levels.append(by_suffix.agg(count("*").alias("n")))
    context_window = Window.partitionBy("lang", expr(CONTEXT_EXPR))
    counts = stage(
        union_by_name(levels).withColumn("total", F.sum("n").over(context_window))
    )
    if counts.rows > max_grams:
        return StoredModels.from_counts(counts.table, order, max_grams)

    counts_table = counts.table.toArrow().sort_by("gram")
    models = {}
    for language in sorted(counts_table["lang"].unique().to_pylist()):
        language_counts = counts_table.filter(pc.equal(counts_table["lang"], language))
        models[language] = CharacterModel.from_counts(
            *[language_counts[name].to_numpy() for name in ("gram", "n", "total")]
        )
    return models
