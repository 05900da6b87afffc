"""Feature engineering stages that are fitted on the training data and persisted with their pipeline.

Spark ML's built-in imputer uses an approximate median, its standard scaler uses the sample standard deviation, and its
min-max scaler maps a constant column to 0.5. These stages use exact medians, the population standard deviation and 0.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr, from_json, lit, try_element_at

from homeworth.functions.columns import as_column, quoted
from homeworth.operators.quantiles import column_quantile, melt
from homeworth.operators.ranking import first_per_group
from homeworth.sources import files

FEATURES = "features"

# Spark evaluates the inputs of a higher-order function in interpreted mode and excludes the enclosing projection from
# whole-stage codegen. Appending this empty array therefore makes the other elements compile into short methods, instead
# of a single method too large for the JVM's JIT.
_EMPTY_DOUBLE_ARRAY_SQL = "transform(cast(array() AS array<double>), number -> number)"


class StageWriter(DefaultParamsWriter):
    """Writes a stage's single line of metadata directly, avoiding the Python call per core that Spark's writer makes."""

    def saveImpl(self, path: str) -> None:
        stage, spark = self.instance, self.sparkSession
        metadata = {
            "class": f"{type(stage).__module__}.{type(stage).__name__}",
            "uid": stage.uid,
            "sparkVersion": spark.version,
            "paramMap": {
                param.name: value for param, value in stage.extractParamMap().items()
            },
            "defaultParamMap": {},
        }
        files.write_json(spark, f"{path}/metadata/stage.json", metadata, indent=None)


class SavedStage(MLWritable, MLReadable):
    """Mixin that persists a stage as its Python class name and params."""

    def write(self) -> StageWriter:
        return StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return DefaultParamsReader(cls)


def get_explicit_params(stage: Params) -> dict[str, Any]:
    """Return the params explicitly set on a stage, as keyword arguments for constructing a copy."""
    return {
        param.name: stage.getOrDefault(param)
        for param in stage.params
        if stage.isSet(param)
    }


class _ColumnStage(HasInputCols, SavedStage):
    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))


class FittedStage(Model, SavedStage):
    """Base model that serializes its ``learned`` state to one JSON param, so Spark ML persists it with the pipeline."""

    state = Param(
        Params._dummy(), "state", "what was learned, as JSON", TypeConverters.toString
    )

    def __init__(self, learned: dict[str, Any] | None = None):
        super().__init__()
        self._set(state=json.dumps(learned or {}))

    @property
    def learned(self) -> dict[str, Any]:
        return json.loads(self.getOrDefault(self.state))


def _to_double_literal(value: float | None) -> str:
    return "double(NULL)" if value is None else f"double('{value!r}')"


def _replace(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Like ``withColumns``, but takes SQL expressions and makes a single call regardless of the number of columns."""
    names = dict.fromkeys([*df.columns, *expressions])
    return df.selectExpr(
        *[
            f"{expressions[c]} AS {quoted(c)}" if c in expressions else quoted(c)
            for c in names
        ]
    )


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = df.unpivot(
        [],
        [as_column(name).cast("string").alias(name) for name in columns],
        "column_name",
        "value",
    )
    return long_df.dropna().groupBy("column_name", "value").count()


class NumericInputs(_ColumnStage, Transformer):
    """Casts the input columns to double. NaN and unparseable strings become null; missing columns are filled with 0."""

    def _transform(self, df: DataFrame) -> DataFrame:
        existing = set(df.columns)
        cast_sql = "nanvl(try_cast({} AS double), NULL)"
        return _replace(
            df,
            {
                c: cast_sql.format(quoted(c)) if c in existing else "0D"
                for c in self.getInputCols()
            },
        )


class FillModel(FittedStage):
    """Imputes nulls with a fitted value per column. Columns that had no training values are left unchanged."""

    def _transform(self, df: DataFrame) -> DataFrame:
        string_fills = {
            name: value
            for name, value in self.learned.items()
            if isinstance(value, str)
        }
        numeric_fills = {
            name: value
            for name, value in self.learned.items()
            if name not in string_fills
        }
        filled_df = _replace(
            df,
            {
                name: f"coalesce({quoted(name)}, {_to_double_literal(value)})"
                for name, value in numeric_fills.items()
            },
        )
        string_cols = [name for name in string_fills if name in df.columns]
        return filled_df.withColumns(
            {
                c: coalesce(as_column(c).cast("string"), lit(string_fills[c]))
                for c in string_cols
            }
        )


class MedianImputer(_ColumnStage, Estimator):
    """Imputes nulls with each column's exact median."""

    def _fit(self, df: DataFrame) -> FillModel:
        return FillModel(column_quantile(df, self.getInputCols(), 0.5))


class ModeImputer(_ColumnStage, Estimator):
    """Imputes nulls with each categorical column's most frequent value, breaking ties by the smallest value."""

    def _fit(self, df: DataFrame) -> FillModel:
        modes = first_per_group(
            _count_categories(df, self.getInputCols()),
            ["column_name"],
            [desc("count"), "value"],
        )
        return FillModel({row.column_name: row.value for row in modes.collect()})


class ScaleModel(FittedStage):
    """Rescales each column to ``(value - offset) / divisor``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        exprs = {
            c: f"({quoted(c)} - {_to_double_literal(offset)}) / {_to_double_literal(divisor)}"
            for c, (offset, divisor) in self.learned.items()
        }
        return _replace(df, exprs)


class _Scaler(_ColumnStage, Estimator):
    offset: str
    divisor: str

    def _fit(self, df: DataFrame) -> ScaleModel:
        stats_sql = f"if(min(value) < max(value), array({self.offset}, {self.divisor}), array(min(value), 1D))"
        stats = dict(
            melt(df, self.getInputCols())
            .groupBy("column_name")
            .agg(expr(stats_sql))
            .collect()
        )
        return ScaleModel(
            {name: stats.get(name, [None, 1.0]) for name in self.getInputCols()}
        )


class StandardScaler(_Scaler):
    """Standardizes each column to zero mean and unit population standard deviation."""

    offset, divisor = "avg(value)", "stddev_pop(value)"


class RangeScaler(_Scaler):
    """Min-max scales each column to the range [0, 1]."""

    offset, divisor = "min(value)", "max(value) - min(value)"


class CategoryModel(FittedStage):
    """Adds ``{column}_index``: the index of the row's category among all fitted categories, or null if null or unseen.

    Indexes continue from one column to the next, so they are also positions in the list of indicators.
    """

    @property
    def indicator_names(self) -> list[str]:
        """The ``{column}_{value}`` names. Spark is case-insensitive, so colliding names are suffixed with ``#``."""
        names: dict[str, str] = {}
        for column, values in self.learned.items():
            for value in values:
                name = f"{column}_{value}"
                while name.lower() in names:
                    name += "#"
                names[name.lower()] = name
        return list(names.values())

    def _transform(self, df: DataFrame) -> DataFrame:
        names, start, index_cols = self.indicator_names, 0, []
        for column, values in self.learned.items():
            mapping_json = json.dumps(
                {value: start + i for i, value in enumerate(values)}
            )
            value = (as_column(column) if column in df.columns else lit(None)).cast(
                "string"
            )
            index = try_element_at(
                from_json(lit(mapping_json), "map<string, int>"), value
            )
            metadata = {"start": start, "names": names[start : start + len(values)]}
            index_cols.append(index.alias(f"{column}_index", metadata=metadata))
            start += len(values)
        return df.select("*", *index_cols)

    def with_indicators(self, df: DataFrame, drop_first: bool = False) -> DataFrame:
        """Add the index columns and a 0/1 indicator per category, optionally dropping each column's first category."""
        column_positions = [
            (column, i)
            for column, values in self.learned.items()
            for i in range(len(values))
        ]
        indicators = [
            f"int({quoted(column + '_index')} <=> {index}) AS {quoted(name)}"
            for index, (name, (column, i)) in enumerate(
                zip(self.indicator_names, column_positions)
            )
            if i or not drop_first
        ]
        return self.transform(df).selectExpr("*", *indicators)


class CategoryEncoder(_ColumnStage, Estimator):
    """Learns the sorted distinct values of each categorical column.

    The values are stored in the model, so fitting fails if there are more than ``max_categories`` in total. The
    encodings in ``homeworth.operators.encoding`` keep their state in a table and have no cardinality limit.
    """

    max_categories = Param(
        Params._dummy(),
        "max_categories",
        "the most values to learn",
        TypeConverters.toInt,
    )

    def __init__(self, columns: Sequence[str] = (), max_categories: int = 20_000):
        super().__init__(columns)
        self._set(max_categories=max_categories)

    def _fit(self, df: DataFrame) -> CategoryModel:
        limit = self.getOrDefault(self.max_categories)
        categories = (
            _count_categories(df, self.getInputCols()).limit(limit + 1).collect()
        )
        if len(categories) > limit:
            raise ValueError(
                f"{self.getInputCols()} have more than {limit} categories; use label_encode or mean_encode"
            )
        return CategoryModel(
            {
                c: sorted(row.value for row in categories if row.column_name == c)
                for c in self.getInputCols()
            }
        )


class FeatureVector(_ColumnStage, Transformer):
    """Assembles columns into a ``features`` vector with named attributes, replacing remaining nulls with ``missing``.

    Each ``indicators`` column, an index produced by ``CategoryModel``, is one-hot encoded into one feature per category.
    """

    indicators = Param(
        Params._dummy(),
        "indicators",
        "category indexes to expand",
        TypeConverters.toListString,
    )
    missing = Param(
        Params._dummy(),
        "missing",
        "the value that stands for null",
        TypeConverters.toFloat,
    )

    def __init__(
        self,
        columns: Sequence[str] = (),
        indicators: Sequence[str] = (),
        missing: float = 0.0,
    ):
        super().__init__(columns)
        self._set(indicators=list(indicators), missing=missing)

    def _transform(self, df: DataFrame) -> DataFrame:
        names, missing = list(self.getInputCols()), _to_double_literal(
            self.getOrDefault(self.missing)
        )
        numeric_sql = ", ".join(
            f"coalesce(double({quoted(name)}), {missing})" for name in names
        )
        vector = array_to_vector(
            expr(f"concat(array({numeric_sql}), {_EMPTY_DOUBLE_ARRAY_SQL})")
        )
        index_cols = [
            name
            for name in self.getOrDefault(self.indicators)
            if df.schema[name].metadata["names"]
        ]
        if not index_cols:
            return df.select(
                "*", vector.alias(FEATURES, metadata=_build_vector_metadata(names))
            )

        encoded_df = df.select(
            "*", vector.alias("_numbers", metadata=_build_vector_metadata(names))
        )
        vector_cols = ["_numbers"]
        for index_col in index_cols:
            vector_cols.append(f"_indicators{len(vector_cols)}")
            encoded_df = _one_hot_encode(encoded_df, index_col, vector_cols[-1])
            names += df.schema[index_col].metadata["names"]
        assembler = VectorAssembler(
            inputCols=vector_cols if self.getInputCols() else vector_cols[1:],
            outputCol=FEATURES,
        )
        return (
            assembler.transform(encoded_df)
            .drop(*vector_cols)
            .withMetadata(FEATURES, _build_vector_metadata(names))
        )


def _build_vector_metadata(names: Sequence[str]) -> dict[str, Any]:
    attrs = [{"idx": i, "name": name} for i, name in enumerate(names)]
    return {"ml_attr": {"num_attrs": len(names), "attrs": {"numeric": attrs}}}


def _one_hot_encode(df: DataFrame, index_col: str, output_col: str) -> DataFrame:
    """One-hot encode a category index as a sparse vector. Null maps to an extra last category, encoded as all zeros."""
    metadata = df.schema[index_col].metadata
    n_categories = len(metadata["names"])
    # Supplying the category count as metadata lets the encoder fit without scanning the data.
    nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_categories + 1}}
    position = coalesce(
        as_column(index_col) - metadata["start"], lit(n_categories)
    ).cast("double")
    indexed_df = df.select("*", position.alias("_position", metadata=nominal_metadata))
    return (
        OneHotEncoder(inputCol="_position", outputCol=output_col)
        .fit(indexed_df)
        .transform(indexed_df)
        .drop("_position")
    )


def get_feature_names(df: DataFrame) -> list[str]:
    """Return the attribute names of the DataFrame's feature vector, in index order."""
    groups = df.schema[FEATURES].metadata["ml_attr"]["attrs"].values()
    return [
        attr["name"]
        for attr in sorted(
            (a for group in groups for a in group), key=lambda attr: attr["idx"]
        )
    ]
