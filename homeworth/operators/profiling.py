"""Table profiles, frequency tables and data quality checks. Each scan covers all columns at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bround,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    rint,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from homeworth.functions.columns import (
    any_of,
    as_column,
    quoted,
    total,
    has_multiple_values,
)
from homeworth.operators.cleaning import numeric_columns
from homeworth.operators.joins import join_lookup, fill_missing_keys
from homeworth.operators.quantiles import (
    approximate_quantiles,
    melt,
    quantiles,
    medians_from_value_counts,
)
from homeworth.sources.scratch import materialize

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p97": 0.97, "p995": 0.995}


def _unpivot(
    df: DataFrame,
    exprs: Mapping[str, Column],
    var_col: str,
    value_col: str,
    id_cols: Sequence[str] = (),
) -> DataFrame:
    return df.unpivot(
        list(id_cols),
        [column.alias(name) for name, column in exprs.items()],
        var_col,
        value_col,
    )


def null_counts(df: DataFrame, only_incomplete: bool = True) -> DataFrame:
    """Return the null count and null percentage of each column."""
    counts = df.selectExpr(
        "count(*) AS _rows",
        *[f"count(*) - count({c}) AS {c}" for c in map(quoted, df.columns)],
    )
    null_stats = counts.unpivot("_rows", None, "column_name", "n_null").selectExpr(
        "column_name", "n_null", "try_divide(100 * n_null, _rows) AS null_percent"
    )
    return null_stats.filter("n_null > 0") if only_incomplete else null_stats


def profile_nulls_and_constants(df: DataFrame) -> DataFrame:
    """Compute each column's ``null_counts`` and ``is_constant`` (exactly one distinct non-null value) in one pass."""
    stat_exprs = [
        f"struct(count(*) - count({c}) AS n_null, coalesce(min({c}) = max({c}), false) AS is_constant) AS {c}"
        for c in map(quoted, df.columns)
    ]
    by_column = df.selectExpr("count(*) AS _rows", *stat_exprs).unpivot(
        "_rows", None, "column_name", "facts"
    )
    return by_column.selectExpr(
        "column_name",
        "facts.n_null",
        "try_divide(100 * facts.n_null, _rows) AS null_percent",
        "facts.is_constant",
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and distinct count of each column."""
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    exprs = {
        c: expr(f"string({quoted(c)}{' + 0' if dtype in ('double', 'float') else ''})")
        for c, dtype in df.dtypes
    }
    unpivoted = _unpivot(df, exprs, "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    stats = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("n_rows"),
        expr("sum(count) FILTER (WHERE value IS NOT NULL) AS n_filled"),
        count("value").alias("n_distinct"),
    )
    return fill_missing_keys(
        stats, "column_name", df.columns, ["n_rows", "n_filled", "n_distinct"]
    )


def describe(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact percentiles of numeric columns."""
    by_column = melt(df, columns).groupBy("column_name")
    moments = by_column.agg(
        avg("value").alias("mean_value"), stddev_samp("value").alias("std_value")
    )
    probabilities = {"min_value": 0.0, **percentiles, "max_value": 1.0}
    stats = quantiles(df, columns, probabilities).join(moments, "column_name")
    return fill_missing_keys(stats, "column_name", columns, ["n"]).select(
        "column_name", "n", "mean_value", "std_value", *probabilities
    )


def approximate_profile(
    df: DataFrame, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Compute exact counts and approximate distinct counts and percentiles in one scan, shuffling only sketches."""
    numeric_cols = set(numeric_columns(df))

    def build_column_stats(name: str) -> Column:
        numeric_value = (
            as_column(name).cast("double")
            if name in numeric_cols
            else lit(None).cast("double")
        )
        value_hash = when(as_column(name).isNotNull(), xxhash64(as_column(name)))
        approx_distinct = hll_sketch_estimate(hll_sketch_agg(value_hash, 14))
        counts = [
            count(as_column(name)).alias("n"),
            approx_distinct.alias("n_distinct"),
        ]
        return struct(
            lit(name).alias("column_name"),
            *counts,
            *approximate_quantiles(numeric_value, percentiles, 4000),
        )

    return df.agg(array(*map(build_column_stats, df.columns)).alias("columns")).select(
        inline("columns")
    )


def _compute_distribution_stats(value_counts: DataFrame, n_columns: int) -> DataFrame:
    """Compute each column's mean, median, skewness and excess kurtosis from its numeric value counts."""
    means = value_counts.groupBy("column_name").agg(
        expr("sum(count * value) / sum(count) AS mean_value")
    )

    def central_moment(power: int) -> Column:
        return expr(f"sum(count * pow(value - mean_value, {power})) / sum(count)")

    with_means = join_lookup(value_counts, means, ["column_name"], size=n_columns)
    moments = with_means.groupBy("column_name", "mean_value").agg(
        when(
            has_multiple_values("value"),
            try_divide(central_moment(3), central_moment(2) ** 1.5),
        ).alias("skew"),
        when(
            has_multiple_values("value"),
            try_divide(central_moment(4), central_moment(2) ** 2) - 3,
        ).alias("excess_kurtosis"),
    )
    return moments.join(
        medians_from_value_counts(value_counts, "column_name"), "column_name"
    )


def profile(df: DataFrame) -> DataFrame:
    """Profile each column: type, null and distinct counts, mode, constant and unique flags, and numeric moments.

    The table is scanned once to build value counts, from which all statistics are derived.
    """
    numeric_cols = numeric_columns(df)
    value_structs = {
        name: expr(
            f"struct(double({quoted(name)}) AS number, string(NULL) AS text)"
            if name in numeric_cols
            else f"struct(double(NULL) AS number, string({quoted(name)}) AS text)"
        )
        for name in df.columns
    }
    unpivoted = _unpivot(df, value_structs, "column_name", "cell")
    value_counts = materialize(
        unpivoted.groupBy("column_name", "cell.number", "cell.text").count()
    )
    is_not_null = "number IS NOT NULL OR text IS NOT NULL"
    stats = value_counts.groupBy("column_name").agg(
        expr(f"sum(count) FILTER (WHERE NOT ({is_not_null})) AS n_null"),
        expr(f"count_if({is_not_null}) AS n_distinct"),
        expr(f"min(struct(-count, number, text)) FILTER (WHERE {is_not_null}) AS top"),
        expr(f"max(count) FILTER (WHERE {is_not_null}) AS top_count"),
        expr("sum(count) FILTER (WHERE number = 0) AS n_zero"),
    )
    numeric_counts = value_counts.filter("number IS NOT NULL").selectExpr(
        "column_name", "number AS value", "count"
    )
    stats = stats.join(
        _compute_distribution_stats(numeric_counts, len(numeric_cols)),
        "column_name",
        "left",
    )
    is_numeric = col("column_name").isin(numeric_cols)
    return fill_missing_keys(
        stats,
        "column_name",
        df.columns,
        ["n_null", "n_distinct", "top_count", "n_zero"],
    ).select(
        "column_name",
        when(is_numeric, "number").otherwise("text").alias("kind"),
        "n_null",
        "n_distinct",
        col("top.text").alias("top_text"),
        col("top.number").alias("top_number"),
        "top_count",
        expr("n_distinct = 1 AS is_constant"),
        expr("top_count = 1 AS is_unique"),
        when(is_numeric, col("n_zero")).alias("n_zero"),
        "mean_value",
        "median_value",
        "skew",
        "excess_kurtosis",
    )


def frequencies(
    df: DataFrame, exprs: Mapping[str, Column], var_col: str, value_col: str
) -> DataFrame:
    """Count the occurrences of each non-null value of each named expression. The expressions must share one type."""
    non_null = _unpivot(df, exprs, var_col, value_col).dropna(subset=[value_col])
    return non_null.groupBy(var_col, value_col).agg(count("*").alias("n_rows"))


def flag_percentages(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return each flag value's row count and rounded percentage. The denominator includes rows with a null flag."""
    counts = frequencies(
        df, {name: col(name) for name in flags}, "flag_name", "flag_value"
    )
    return counts.withColumn(
        "percent_of_all", rint(100 * col("n_rows") / max(df.count(), 1)).cast("int")
    )


def flag_sums(df: DataFrame, flag_groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count rows by the number of flags set in each flag group."""
    return frequencies(
        df,
        {name: total(flags) for name, flags in flag_groups.items()},
        "flag_group",
        "flag_sum",
    )


def crosstab(
    df: DataFrame, rows: str, pivot_col: str, labels: Mapping[object, str]
) -> DataFrame:
    """Return zero-filled counts by the non-null values of ``rows``, with a column per labelled ``pivot_col`` value."""
    count_exprs = [
        count_if(col(pivot_col).eqNullSafe(value)).alias(name)
        for value, name in labels.items()
    ]
    return df.dropna(subset=[rows]).groupBy(rows).agg(*count_exprs)


def find_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return each row once per violated rule, with its ``rule_name``. Rules are SQL predicates for invalid rows."""
    checks = _unpivot(
        df,
        {name: expr(rule) for name, rule in rules.items()},
        "rule_name",
        "_is_broken",
        df.columns,
    )
    return checks.filter("_is_broken").drop("_is_broken")


def count_rule_violations(
    violations: DataFrame, rule_names: Sequence[str], key: str, id_col: str
) -> DataFrame:
    """Return the violation count, distinct key count and minimum id per rule, including rules with no violations."""
    stats = violations.groupBy("rule_name").agg(
        count("*").alias("n_rows"),
        count_distinct(key).alias("n_adverts"),
        F.min(id_col).alias(f"first_{id_col}"),
    )
    return fill_missing_keys(stats, "rule_name", rule_names, ["n_rows", "n_adverts"])


def segment_means(
    df: DataFrame, flags: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the mean of each measure where each flag is 1, its mean over all other rows, and their ratio."""
    comparisons = [
        struct(
            lit(flag).alias("flag_name"),
            lit(measure).alias("column_name"),
            *[
                agg_func(when(condition, col(measure))).alias(f"{prefix}_{segment}")
                for segment, condition in (
                    ("flagged", col(flag) == 1),
                    ("other", ~col(flag).eqNullSafe(1)),
                )
                for prefix, agg_func in (("n", count), ("mean", avg))
            ],
        )
        for flag in flags
        for measure in measures
    ]
    means = df.agg(array(*comparisons).alias("comparisons")).select(
        inline("comparisons")
    )
    return means.withColumn(
        "ratio", bround(try_divide("mean_flagged", "mean_other"), 2)
    )


def extreme_rows(df: DataFrame, checks: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the rows at each ``(column, 'min' or 'max')``, including ties. A row appears once per matching check."""
    extremes = df.agg(
        *[{"min": F.min, "max": F.max}[agg_name](name) for name, agg_name in checks]
    ).first()
    conditions = [
        col(name) == lit(extreme) for (name, _), extreme in zip(checks, extremes)
    ]
    matches = [
        when(
            condition,
            struct(
                lit(name).alias("column_name"),
                lit(agg_name).alias("extreme"),
                col(name).alias("extreme_value"),
            ),
        )
        for (name, agg_name), condition in zip(checks, conditions)
    ]
    return df.filter(any_of(conditions)).select(
        inline(array_compact(array(*matches))), "*"
    )
