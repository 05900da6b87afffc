"""Skew-aware joins between a large table and a lookup table whose size is only known at run time."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from homeworth.functions.columns import as_column, quoted
from homeworth.session import (
    max_broadcast_bytes,
    max_broadcast_rows,
    balanced_task_rows,
    max_task_rows,
)
from homeworth.sources.scratch import materialize, stage
from homeworth.sources.tables import create_small_table

# Any key outside the 10,000 hottest holds under 0.01% of the rows, so it is joined without salting.
_SALTED_KEYS = 10_000
_PROBES_PER_TASK = 500


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    size: int | None = None,
    condition: Column | None = None,
    skewed_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    max_bytes: float = math.inf,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup``, keeping tasks balanced when the join keys in ``facts`` are skewed.

    ``lookup`` is broadcast if it is within the row and byte limits. Otherwise hot keys are detected from a sample
    of ``facts`` and salted.

    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    :param size: a known upper bound on the row count of ``lookup``. If omitted, the lookup is staged and counted first.
    :param condition: a join predicate to apply in addition to key equality.
    :param skewed_like: a table with roughly the same key distribution as ``facts`` that is cheaper to sample.
    :param spread_by: id columns hashed to compute the salt; defaults to the first non-key bigint column.
    :param max_bytes: a broadcast size limit in bytes, applied if it is lower than the session's.
    """
    on = list(on)
    if size is None:
        staged = stage(lookup)
        lookup, size = staged.table, staged.rows
    if can_broadcast(lookup, size, max_bytes):
        return _join(facts, broadcast(lookup), on, how, condition)

    # Distribute each hot key's fact rows across several salts, and replicate its lookup rows once per salt.
    hot_keys = broadcast(
        _find_hot_keys(facts if skewed_like is None else skewed_like, on)
    )
    facts, lookup = (side.join(hot_keys, on, "left") for side in (facts, lookup))
    n_salts = coalesce("_salts", lit(1)).cast("long")
    # Unlike a random salt, a hash is deterministic across task retries. The partition id separates duplicate ids, and
    # all other columns can still be pruned.
    id_cols = (
        spread_by
        or [
            name
            for name, dtype in facts.dtypes
            if dtype == "bigint" and name not in (*on, "_salts")
        ][:1]
    )
    salt_hash = xxhash64(spark_partition_id(), *map(as_column, id_cols))
    facts = facts.withColumn("_salt", pmod(salt_hash, n_salts)).drop("_salts")
    lookup = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))).drop(
        "_salts"
    )
    return _join(facts, lookup.hint("merge"), [*on, "_salt"], how, condition).drop(
        "_salt"
    )


def can_broadcast(df: DataFrame, rows: int, max_bytes: float = math.inf) -> bool:
    """Check whether a table of at most ``rows`` rows can be broadcast. Runs a job to size variable-length columns."""
    spark = df.sparkSession
    if rows > max_broadcast_rows(spark):
        return False
    fixed_bytes, size_exprs = _estimate_value_bytes("struct(*)", df.schema)
    variable_bytes = (
        df.selectExpr(f"sum({' + '.join(size_exprs)})").collect()[0][0]
        if size_exprs and rows
        else 0
    )
    return rows * fixed_bytes + (variable_bytes or 0) <= min(
        max_broadcast_bytes(spark), max_bytes
    )


def _estimate_value_bytes(expr: str, dtype: DataType) -> tuple[int, list[str]]:
    """Estimate a value's in-memory size as a fixed byte count plus a SQL expression per variable-length part."""
    if isinstance(dtype, StructType):
        estimates = [
            _estimate_value_bytes(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in dtype
        ]
        return 8 + sum(n_bytes for n_bytes, _ in estimates), [
            sql for _, size_exprs in estimates for sql in size_exprs
        ]
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _estimate_value_bytes(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        fixed_bytes, size_exprs = _estimate_value_bytes("_item", dtype.elementType)
        element_size = " + ".join([str(fixed_bytes), *size_exprs])
        return 16, [
            f"coalesce(aggregate({expr}, 0L, (_sum, _item) -> _sum + {element_size}), 0L)"
        ]
    return 8, (
        [f"coalesce(octet_length({expr}), 0L)"]
        if isinstance(dtype, (StringType, BinaryType))
        else []
    )


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return facts.join(lookup, on, how)
    aliases = {name: f"_lookup_{name}" for name in on}
    key_conditions = [col(name) == col(alias) for name, alias in aliases.items()]
    return facts.join(
        lookup.withColumnsRenamed(aliases), [*key_conditions, condition], how
    ).drop(*aliases.values())


def _find_hot_keys(facts: DataFrame, on: list[str]) -> DataFrame:
    """Return the keys too large for one task, with their salt counts. The estimate affects balance, never results."""
    spark = facts.sparkSession
    fraction = min(_PROBES_PER_TASK / max_task_rows(spark), 1.0)
    sampled = (
        facts.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg((count("*") / fraction).alias("_load"))
    )
    key_counts = stage(sampled, total=F.sum("_load"))
    rows_per_task = balanced_task_rows(
        spark, key_counts.measures["total"] or 0, max_task_rows(spark)
    )
    top_keys = (
        key_counts.table.filter(col("_load") > rows_per_task)
        .orderBy(desc("_load"))
        .limit(_SALTED_KEYS)
    )
    hot_keys = materialize(
        top_keys.select(*on, ceil(col("_load") / rows_per_task).alias("_salts"))
    )
    key_counts.discard()
    return hot_keys


def fill_missing_keys(
    df: DataFrame, key: str, values: Iterable, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a row of ``df`` for each given key value, with ``count_cols`` set to 0 for missing keys."""
    key_type = df.schema[key].dataType.simpleString()
    expected_keys = create_small_table(
        df.sparkSession, zip(values), f"{key} {key_type}"
    )
    return expected_keys.join(df, key, "left").withColumns(
        {name: coalesce(name, lit(0)) for name in count_cols}
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    tables = list(tables)
    if not tables:
        raise ValueError("There are no tables to stack")
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return union_by_name(tables[:middle]).unionByName(
        union_by_name(tables[middle:]), allowMissingColumns=True
    )
