"""Deterministic train/test splits and folds. They depend only on row ids, never on row order or file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    floor,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

SEED = 42
_RESOLUTION = 2**53


def hash_uniform(id_col: str, seed: int = SEED) -> Column:
    """Hash the id and seed to a deterministic pseudorandom number in [0, 1)."""
    return pmod(xxhash64(lit(seed), id_col), lit(_RESOLUTION)) / _RESOLUTION


def random_fold(id_col: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign a zero-based fold index. Folds are approximately equal in size."""
    return floor(hash_uniform(id_col, seed) * n_folds).cast("int")


def is_held_out(id_col: str = "row_id") -> Column:
    """Return the standard holdout condition shared by all modelling jobs: ids divisible by 5 are test rows."""
    return col(id_col) % 5 == 0


def holdout_condition(
    test_fraction: float | None = None, seed: int = SEED, id_col: str = "row_id"
) -> Column:
    """Return a condition selecting a random ``test_fraction`` of rows, or the standard holdout if it is None."""
    if test_fraction is None:
        return is_held_out(id_col)
    if not 0 <= test_fraction <= 1:
        raise ValueError(f"The test share lies between 0 and 1, not at {test_fraction}")
    return hash_uniform(id_col, seed) < test_fraction


def split_label(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")


def train_test_split(
    df: DataFrame, is_test: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets, using the standard holdout unless ``is_test`` is given."""
    is_test = is_held_out() if is_test is None else is_test
    return df.filter(~is_test), df.filter(is_test)


def random_split(
    df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column. Rows with the same id share a split, so using an advert id keeps duplicates together."""
    return df.withColumn(
        "split", split_label(holdout_condition(test_fraction, seed, id_col))
    )


def measure_leakage(
    df: DataFrame, key: str, is_test: Column, period_col: str
) -> DataFrame:
    """Count the test rows per period, and how many of them share a ``key`` with a training row from any period."""
    counts = df.groupBy(key, period_col).agg(
        count_if(is_test).alias("n_test"), bool_or(~is_test).alias("trains")
    )
    # After aggregation a key has at most one row per period, so hot keys don't skew the window.
    flagged = counts.withColumn(
        "is_known", bool_or("trains").over(Window.partitionBy(key))
    )
    totals = flagged.groupBy(period_col).agg(
        F.sum("n_test").alias("n_test"),
        F.sum(when(col("is_known"), col("n_test")).otherwise(0)).alias("n_leaked"),
    )
    return totals.withColumn("leaked_share", try_divide("n_leaked", "n_test"))
