"""PCA whitening: project embeddings onto their principal axes and scale each axis to unit variance.

Spark makes two passes over the vectors, one for the mean and one for the scatter matrix. Centring before multiplying
preserves the precision of small variances when the mean is large. Only the scatter matrix, whose size depends solely
on the number of dimensions, leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    coalesce,
    col,
    floor,
    forall,
    get,
    lit,
    try_add,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import IntegralType

from homeworth.functions.columns import as_column, is_finite
from homeworth.llm.eigen import principal_axes
from homeworth.llm.text import to_list_array

_INT64_RANGE = range(-(2**63), 2**63)


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    return coalesce(
        forall(as_column(vector), lambda x: is_finite(x.cast("double"))), lit(False)
    )


def quantise_vector(vector: Column | str, steps: int) -> Column:
    """Scale a vector by ``steps`` and floor it to integers, so that sums are exact and independent of order."""
    return F.transform(as_column(vector), lambda x: floor(steps * x.cast("double")))


@dataclass(frozen=True)
class WhiteningModel:
    """Statistics of ``n`` vectors: their ``sums`` and principal ``axes``, sorted by descending ``variances``.

    Uses the population covariance (divisor ``n``). Directions with zero variance are omitted.
    """

    n: int
    sums: tuple[int | float, ...]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, rows: DataFrame, vector: str = "embedding", max_dimensions: int = 4096
    ) -> WhiteningModel:
        """Fit the model on all valid vectors. Duplicates count each time, so deduplicate first if that is unwanted.

        Shorter vectors are zero-padded to the longest. Empty input, or input whose vectors are all identical,
        gives a model with no axes. Axes with equal variance have an arbitrary orientation.

        :param max_dimensions: longer vectors raise an error, since each task holds a square matrix of that dimension.
        """
        vectors_df = _select_valid_vectors(rows, vector)
        is_integral = isinstance(
            vectors_df.schema["vector"].dataType.elementType, IntegralType
        )
        # Prepend a 1 to every vector so that the first sum is the row count.
        exploded_df = vectors_df.selectExpr(
            "posexplode(concat(array(1Y), vector)) AS (place, entry)"
        )
        totals_df = exploded_df.groupBy("place").agg(
            F.sum(col("entry").cast("decimal(28)" if is_integral else "double"))
        )
        totals = [
            total
            for _, total in totals_df.orderBy("place")
            .limit(max_dimensions + 2)
            .collect()
        ]
        n, *sums = map(int if is_integral else float, totals or [0])
        if len(sums) > max_dimensions:
            raise ValueError(f"A vector has more than {max_dimensions} dimensions")
        scatter = _compute_scatter_matrix(
            vectors_df, np.array([total / n for total in sums])
        )
        eigenvalues, axes = principal_axes(scatter)
        return cls(
            int(n),
            tuple(sums),
            eigenvalues / max(n, 1),
            axes,
            scatter.trace() / max(n, 1),
        )

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.total_variance

    def whitened(self, vector: Column | str, components: int | None = None) -> Column:
        """Project a vector onto the leading axes, in units of standard deviation. Invalid vectors give null.

        Elements beyond the fitted dimensions are ignored, and missing ones are treated as 0.
        """
        mean = self.mean
        projection = (self.axes / np.sqrt(self.variances))[:, :components]

        def project(vectors: pa.Array) -> pa.Array:
            with np.errstate(invalid="ignore"):
                projected = (_to_matrix(vectors, len(mean)) - mean) @ projection
            return to_list_array(
                projected.ravel(), np.full(len(vectors), projection.shape[1])
            )

        return when(
            is_valid_vector(vector),
            arrow_udf(project, "array<double>")(as_column(vector)),
        )

    def transform(
        self, rows: DataFrame, vector: str = "embedding", components: int | None = None
    ) -> DataFrame:
        """Add or replace the ``whitened`` column. All rows are kept, and duplicate rows get the same result."""
        return rows.withColumn("whitened", self.whitened(vector, components))

    def identity_error(
        self, rows: DataFrame, vector: str = "embedding", components: int | None = None
    ) -> float:
        """Return the maximum absolute difference between the whitened second-moment matrix and the identity.

        This checks numerical accuracy on training data and measures drift on new data. It is 0 if no row is valid.
        """
        n_components = len(self.variances[:components])
        whitened_col = self.whitened("vector", components)
        # Append a constant 1 to count the rows in the same pass.
        augmented_df = _select_valid_vectors(rows, vector).select(
            array_append(whitened_col, 1.0).alias("vector")
        )
        moments = _compute_scatter_matrix(augmented_df, np.zeros(n_components + 1))
        return (
            float(np.abs(moments[:-1, :-1] / n - np.eye(n_components)).max(initial=0))
            if (n := moments[-1, -1])
            else 0.0
        )

    def deviation(self, vector: Column | str) -> Column:
        """Return an integer vector's exact squared distance from the mean times ``n**2``, or null on long overflow."""
        sums = array(
            *[
                lit(total if total in _INT64_RANGE else None)
                for total in map(int, self.sums)
            ]
        ).cast("array<long>")

        def scaled_offset(total: Column, index: Column) -> Column:
            element = coalesce(get(as_column(vector), index), lit(0)).cast("long")
            return try_subtract(try_multiply(element, lit(self.n)), total)

        offsets = F.transform(sums, scaled_offset)
        zero = lit(0).cast("long")
        return aggregate(offsets, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def _select_valid_vectors(rows: DataFrame, vector: str) -> DataFrame:
    return rows.select(as_column(vector).alias("vector")).filter(
        is_valid_vector("vector")
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    if lengths.max(initial=0) > dimensions:
        vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


def _compute_scatter_matrix(vectors_df: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum the outer products of the vectors minus ``centre``. Each task emits its lower triangle for Spark to sum."""
    dimensions = len(centre)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = _to_matrix(batch["vector"], dimensions) - centre
            total += centred.T @ centred
        flat_indices = np.flatnonzero(np.tril(total))
        yield pa.record_batch({"cell": flat_indices, "part": total.flat[flat_indices]})

    cell_sums = (
        vectors_df.mapInArrow(accumulate, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    lower = np.zeros((dimensions, dimensions))
    lower.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return lower + np.tril(lower, -1).T
