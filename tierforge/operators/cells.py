"""Reshape feature tables between wide and long format (one row per cell), so one shuffle covers all columns.

Whole-stage codegen over a hundred columns produces methods too large for the JVM to JIT-compile, which makes
loops inside them very slow. The wide side of each step therefore starts or ends with a single array built by
``transform``, which Spark excludes from whole-stage codegen.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from tierforge.functions.sql_text import sql_let, sql_literals, quoted
from tierforge.session import checkpoint

# Composite key for sorting and comparing cell values without loss of precision.
EXACT_VALUE_COLUMNS = ["value", "residue"]


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN with 0 in the given numeric columns, preserving their types."""

    def fill_expr(name: str, dtype: str) -> str:
        nan_as_null = (
            f"nanvl({quoted(name)}, NULL)"
            if dtype in ("float", "double")
            else quoted(name)
        )
        return f"coalesce({nan_as_null}, CAST(0 AS {dtype})) AS {quoted(name)}"

    return df.selectExpr(
        *[
            fill_expr(name, dtype) if name in columns else quoted(name)
            for name, dtype in df.dtypes
        ]
    )


def as_array(columns: Sequence[str], dtype: str = "double", each: str = "cell") -> str:
    """Return SQL that packs the columns into an array and applies the expression ``each`` to every ``cell``."""
    return f"transform(array({', '.join(f'CAST({quoted(name)} AS {dtype})' for name in columns)}), cell -> {each})"


def as_filled_array(columns: Sequence[str]) -> str:
    """Return SQL that packs the columns into an array of doubles, replacing null and NaN with 0."""
    return as_array(columns, each="coalesce(nanvl(cell, 0D), 0D)")


def as_doubles(columns: Sequence[str]) -> str:
    """Like :func:`as_filled_array`, but uses codegen, which is faster unless the array is exploded next."""
    return f"array({', '.join(f'nanvl(coalesce(double({quoted(name)}), 0D), 0D)' for name in columns)})"


def melt(wide_df: DataFrame, keys: Sequence[str], array_expr: str) -> DataFrame:
    """Explode the SQL array ``array_expr`` into rows of the keys, ``feature`` (the element's index) and ``value``."""
    packed_df = wide_df.selectExpr(*keys, f"{array_expr} AS _values")
    return packed_df.selectExpr(*keys, "posexplode_outer(_values) AS (feature, value)")


def to_exact_arrays(
    wide_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Select the keys and pack numeric columns into ``values`` (doubles) and ``residues`` (their rounding errors).

    Missing values become 0. The residues are null, and add almost no overhead, unless a decimal or an integer has
    more than 15 digits.
    """
    types = {field.name: field.dataType for field in wide_df.schema}
    max_scale = max(
        [types[name].scale for name in columns if isinstance(types[name], DecimalType)],
        default=0,
    )
    exact_type = f"DECIMAL(34, {max_scale})"
    exact_casts = ", ".join(
        f"CAST({quoted(name) if isinstance(types[name], (DecimalType, LongType)) else 'NULL'} AS {exact_type})"
        for name in columns
    )
    residue = f"coalesce(bigint((cell - CAST(double(cell) AS {exact_type})) * {10**max_scale}), 0L)"
    exceeds_precision = (
        f"greatest(array_max(_values), -array_min(_values)) >= 1E{15 - max_scale}"
    )
    residues = f"IF({exceeds_precision}, transform(array({exact_casts}), cell -> {residue}), NULL)"
    values_df = wide_df.selectExpr("*", f"{as_doubles(columns)} AS _values")
    return values_df.selectExpr(*keys, "_values AS values", f"{residues} AS residues")


def melt_exact(
    wide_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    reused: bool = False,
) -> DataFrame:
    """Explode the output of :func:`to_exact_arrays` into one row per cell, with its ``value`` and ``residue``.

    Set ``reused`` if the result is read more than once, to checkpoint the arrays before they are exploded.
    """
    packed_df = to_exact_arrays(wide_df, keys, columns)
    return (
        (checkpoint(packed_df) if reused else packed_df)
        .selectExpr(*keys, "residues", "posexplode_outer(values) AS (feature, value)")
        .selectExpr(
            *keys, "feature", "value", "coalesce(residues[feature], 0L) AS residue"
        )
    )


def collect_by_index(index: str, value: str, size: int) -> str:
    """Return a SQL aggregate for an array of ``size`` values, each at its index. Indexes must be unique per group."""
    by_index = f"map_from_entries(collect_list(({index}, {value})))"
    return sql_let(
        "found", by_index, f"transform(sequence(0, {size - 1}), at -> found[at])"
    )


def pivot_wide(
    long_df: DataFrame, key: str, value: str, defaults: Mapping[str, int]
) -> DataFrame:
    """Invert :func:`melt`. ``defaults`` maps each output column, in order, to its fill value for missing cells."""
    packed_df = long_df.groupBy(key).agg(
        F.expr(f"{collect_by_index('feature', value, len(defaults))} AS _row")
    )
    columns = [
        f"coalesce(_row[{i}], {defaults[name]}) AS {quoted(name)}"
        for i, name in enumerate(defaults)
    ]
    return packed_df.selectExpr(key, *columns)


def name_features(long_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the index in ``feature`` with the corresponding feature name."""
    return long_df.withColumn(
        "feature", F.expr(f"array({sql_literals(names)})[feature]")
    )


def reindex_features(
    spark: SparkSession, summary_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Map feature indexes to names in a summary with at most one row per feature, adding null rows for missing ones."""
    index_df = spark.range(len(names), numPartitions=1).selectExpr("int(id) AS feature")
    return name_features(
        index_df.join(F.broadcast(summary_df), "feature", "left"), names
    )
