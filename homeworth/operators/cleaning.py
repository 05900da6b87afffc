"""Deduplication, column screening, outlier removal, imputation and schema alignment for listing tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_and,
    col,
    count_if,
    desc,
    expr,
    lit,
    rint,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType

from homeworth.functions.columns import any_of, as_column, quoted
from homeworth.operators.distributions import iqr_fences
from homeworth.operators.joins import join_lookup
from homeworth.operators.quantiles import QUARTILES, column_quantile, quantiles
from homeworth.operators.ranking import first_per_group, add_group_row_number

VALUATION_YEAR = 2018


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The table lacks the columns {missing}")


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def summarize_keys(df: DataFrame, key: str, period: str) -> DataFrame:
    """Count the rows and distinct periods for each key."""
    period_counts = df.groupBy(key, period).count()
    return period_counts.groupBy(key).agg(
        F.sum("count").alias("n_rows"), F.count(period).alias("n_periods")
    )


def find_multi_period_keys(df: DataFrame, key: str, period: str) -> DataFrame:
    """Return the keys that occur in multiple periods, for which deduplication would lose history."""
    return summarize_keys(df, key, period).filter("n_periods > 1")


def audit_keys(df: DataFrame, key: str, period: str) -> DataFrame:
    """Return a one-row summary of how many keys are duplicated and whether each stays within a single period."""
    return summarize_keys(df, key, period).selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "count(*) AS n_adverts",
        "count_if(n_rows > 1) AS n_repeated",
        "try_divide(count_if(n_rows > 1), count(*)) AS repeated_share",
        "coalesce(max(n_rows), 0) AS max_rows",
        "coalesce(max(n_periods) FILTER (WHERE n_rows > 1), 0) AS max_periods",
        "count_if(n_periods > 1) AS n_conflicts",
        "count_if(n_periods > 1) = 0 AS is_safe",
    )


def find_duplicate_rows(df: DataFrame, key: str, order: str, period: str) -> DataFrame:
    """Return all rows with a duplicate key, numbered by ``order``, flagging those ``deduplicate`` keeps by default."""
    duplicates_df = join_lookup(
        df, df.groupBy(key).count().filter("count > 1").select(key), [key], "left_semi"
    )
    numbered_df = add_group_row_number(
        duplicates_df,
        [key],
        [order],
        "copy_no",
        n_copies=F.count("*"),
        has_conflict=F.min(period) < F.max(period),
    )
    return numbered_df.select(
        *df.columns,
        "copy_no",
        "n_copies",
        expr("copy_no = n_copies AS is_kept"),
        "has_conflict",
    )


def deduplicate(
    df: DataFrame,
    key: str,
    order: str,
    keep: str = "last",
    single_period: str | None = None,
) -> DataFrame:
    """Keep each key's ``last`` or ``first`` row by ``order``.

    If ``single_period`` names a period column, raise ``ValueError`` when any key spans multiple periods.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    if single_period and (
        conflict := find_multi_period_keys(df, key, single_period).first()
    ):
        raise ValueError(
            f"{key} {conflict[key]!r} occurs in {conflict.n_periods} periods"
        )
    return first_per_group(df, [key], [desc(order) if keep == "last" else asc(order)])


@dataclass(frozen=True)
class ColumnScreen:
    """Column properties computed on the training set and applied to both the training and test sets."""

    with_nulls: frozenset[str]
    constant: frozenset[str]
    categorical: frozenset[str]

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop the constant columns and mark the binary flags as nominal for Spark ML."""
        nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        return df.select(
            *[
                (
                    as_column(name).alias(name, metadata=nominal_metadata)
                    if name in self.categorical
                    else as_column(name)
                )
                for name in df.columns
                if name not in self.constant
            ]
        )


def screen(train_df: DataFrame, flag_cols: Sequence[str] = ()) -> ColumnScreen:
    """Find columns with nulls, columns with one distinct non-null value, and binary flags (null counts as a value)."""
    stats_row = train_df.selectExpr(
        *[
            f"struct(count({c}) < count(*), min({c}), max({c})) AS {c}"
            for c in map(quoted, train_df.columns)
        ]
    ).first()
    column_stats = dict(zip(train_df.columns, stats_row))
    with_nulls = {name for name, (has_null, _, _) in column_stats.items() if has_null}
    constant = {
        name
        for name, (_, low, high) in column_stats.items()
        if low is not None and low == high
    }

    flag_cols = [
        name
        for name in flag_cols
        if name in column_stats and column_stats[name][1] is not None
    ]
    categorical = {
        name for name in flag_cols if name in constant and name in with_nulls
    }
    # A non-constant flag without nulls is binary only if every value equals its minimum or maximum.
    if candidates := [name for name in flag_cols if name not in constant | with_nulls]:
        binary_checks = train_df.agg(
            *[
                bool_and(as_column(name).isin(*column_stats[name][1:]))
                for name in candidates
            ]
        ).first()
        categorical |= {
            name for name, is_binary in zip(candidates, binary_checks) if is_binary
        }
    return ColumnScreen(
        frozenset(with_nulls), frozenset(constant), frozenset(categorical)
    )


def building_age(year: int = VALUATION_YEAR) -> Column:
    """Return the age from the cadastral construction year, which is more complete and reliable than the advertised one."""
    return year - col("cadconstructionyear")


def is_resale() -> Column:
    return col("builttypeid_1") == 0


def interior_flag(view_code: int = 1) -> Column:
    """Return 1 for homes with the given view code, else 0. The data dictionary defines interior as code 2, not 1."""
    return col("flatlocationid").eqNullSafe(view_code).cast("int")


DERIVED_COLUMNS = ("interior", "age")
REPLACED_COLUMNS = (
    "flatlocationid",
    "constructionyear",
    "cadconstructionyear",
    "builttypeid_1",
    "builttypeid_2",
)


def build_resale_features(
    listings: DataFrame, year: int = VALUATION_YEAR, interior_code: int = 1
) -> DataFrame:
    """Filter to resale homes and replace ``REPLACED_COLUMNS`` with ``DERIVED_COLUMNS``.

    The parking price is set to 1 for homes without a parking space.
    """
    parking_price = when(col("hasparkingspace") == 0, 1.0).otherwise(
        col("parkingspaceprice")
    )
    derived_columns = {
        "interior": interior_flag(interior_code),
        "age": building_age(year),
        "parkingspaceprice": parking_price,
    }
    return (
        listings.filter(is_resale())
        .withColumns(derived_columns)
        .drop(*REPLACED_COLUMNS)
    )


def exceeds_any_cutoff(cutoffs: Mapping[str, float | None]) -> Column:
    """Return whether any column is strictly greater than its cutoff. Nulls never exceed a cutoff."""
    return any_of(
        col(name) > cutoff for name, cutoff in cutoffs.items() if cutoff is not None
    )


def trim_upper_tail(
    df: DataFrame, columns: Sequence[str], probability: float = 0.995
) -> tuple[DataFrame, dict[str, float | None]]:
    """Drop rows above any column's quantile. Return the remaining rows and the cutoffs, computed before filtering."""
    cutoffs = column_quantile(df, columns, probability)
    return df.filter(~exceeds_any_cutoff(cutoffs)), cutoffs


def iqr_outliers(
    df: DataFrame, column: str, iqr_multiplier: float = 10, inliers: bool = False
) -> DataFrame:
    """Return the rows more than ``iqr_multiplier`` IQRs beyond the quartiles, or those within if ``inliers`` is set."""
    fences = (
        quantiles(df, [column], QUARTILES).select(*iqr_fences(iqr_multiplier)).collect()
    )
    lower, upper = (
        lit(fence).cast("double") for fence in (fences[0] if fences else (None, None))
    )
    is_inlier = col(column).between(lower, upper)
    return df.filter(is_inlier if inliers else ~is_inlier).withColumns(
        {"lower_fence": lower, "upper_fence": upper}
    )


@dataclass(frozen=True)
class RatioImputer:
    """Imputes zeros in a count column, such as bathrooms, in proportion to a size column, such as floor area."""

    count: str
    size: str
    ratio: float | None

    @classmethod
    def learn(cls, df: DataFrame, count_col: str, size_col: str) -> RatioImputer:
        ratios_df = df.filter((col(count_col) > 0) & (col(size_col) > 0)).select(
            try_divide(count_col, size_col).alias("ratio")
        )
        return cls(
            count_col, size_col, column_quantile(ratios_df, ["ratio"], 0.5)["ratio"]
        )

    def estimate(self) -> Column:
        raw_estimate = lit(self.ratio).cast("double") * col(self.size)
        return rint(when(raw_estimate < 1, 1.0).otherwise(raw_estimate))

    def apply(self, df: DataFrame) -> DataFrame:
        imputed = when(col(self.count) == 0, self.estimate()).otherwise(col(self.count))
        return df.withColumn(self.count, imputed.cast(df.schema[self.count].dataType))

    def backtest(self, df: DataFrame) -> DataFrame:
        """Report the MAPE on the known counts and the mean value imputed for the missing ones."""
        count = col(self.count)
        return df.filter(col(self.size) > 0).agg(
            lit(self.ratio).cast("double").alias("ratio"),
            count_if(count > 0).alias("n_known"),
            count_if(count == 0).alias("n_imputed"),
            avg(when(count > 0, 100 * F.abs(count - self.estimate()) / count)).alias(
                "mape"
            ),
            avg(when(count == 0, self.estimate())).alias("mean_imputed"),
        )


@dataclass(frozen=True)
class SchemaDifference:
    missing: list[str]
    extra: list[str]
    retyped: dict[str, tuple[str, str]]

    def __bool__(self) -> bool:
        return bool(self.missing or self.extra or self.retyped)


def compare_schema(df: DataFrame, expected: Mapping[str, str]) -> SchemaDifference:
    """Compare the schema with the expected names and types. ``retyped`` maps columns to (actual, expected) types."""
    actual = dict(df.dtypes)
    return SchemaDifference(
        missing=[name for name in expected if name not in actual],
        extra=[name for name in actual if name not in expected],
        retyped={
            name: (actual[name], dtype)
            for name, dtype in expected.items()
            if actual.get(name, dtype) != dtype
        },
    )


def align_schema(df: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """Select the expected columns in order and cast them to the expected types, filling missing columns with 0."""
    existing_cols = set(df.columns)
    return df.select(
        *[
            (as_column(name) if name in existing_cols else lit(0))
            .try_cast(dtype)
            .alias(name)
            for name, dtype in expected.items()
        ]
    )
