"""Scaling by group maximum and equal-width binning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.arithmetic import equal_width_bin, ratio
from tierforge.operators.lookup import lookup_join
from tierforge.session import checkpoint


def with_ratio_to_group_max(
    df: DataFrame, group_col: str, value_col: str, max_col: str, ratio_col: str
) -> DataFrame:
    """Add the group's maximum value and each row's ratio to it. Rows with a null group get nulls.

    The maxima are joined back instead of computed over a window, so no task has to hold a whole group.
    ``df`` is read twice.
    """
    group_max_df = checkpoint(
        df.groupBy(group_col).agg(
            F.max(value_col).alias(max_col), F.expr("count(*) AS _size")
        )
    )
    return lookup_join(df, group_max_df, [group_col], "_size").withColumn(
        ratio_col, F.expr(ratio(value_col, max_col))
    )


def get_value_range(df: DataFrame, value_expr: str) -> tuple[int, int]:
    """Return the min and max of an integer SQL expression, or (0, 0) if it has no non-null values."""
    return tuple(
        df.selectExpr(
            f"coalesce(min({value_expr}), 0)", f"coalesce(max({value_expr}), 0)"
        ).first()
    )


def with_bin_columns(
    df: DataFrame, column: str, bounds: tuple[int, int], bin_counts: Sequence[int]
) -> DataFrame:
    """Add an equal-width bin column per bin count (``<column>_0``, ``<column>_1``, ...), clamping values to ``bounds``."""
    clamped_expr = (
        "CASE WHEN {0} < {1} THEN {1} WHEN {0} > {2} THEN {2} ELSE {0} END".format(
            column, *bounds
        )
    )
    bin_exprs = [
        f"{equal_width_bin(clamped_expr, *bounds, n)} AS {column}_{index}"
        for index, n in enumerate(bin_counts)
    ]
    return df.selectExpr("*", *bin_exprs)


def combined_bin_expr(
    value_expr: str, bounds: tuple[int, int], bin_counts: Sequence[int]
) -> str:
    """Return SQL for a code below ``sum(bin_counts)`` that in-range values share if and only if all their bins match.

    Bin indices are monotonic in the value, so equal sums imply equal bins. A bin count that divides another adds no edges.
    """
    finest_bin_counts = [
        n for n in bin_counts if all(finer % n for finer in bin_counts if finer > n)
    ]
    return " + ".join(
        equal_width_bin(value_expr, *bounds, n) for n in finest_bin_counts
    )


def with_bin_rows(
    df: DataFrame, value_expr: str, bounds: tuple[int, int], bin_counts: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per bin count ``n_bins``, with its equal-width ``bin``."""
    bin_structs = ", ".join(
        f"struct({n} AS n_bins, {equal_width_bin(value_expr, *bounds, n)} AS bin)"
        for n in bin_counts
    )
    return df.selectExpr("*", f"inline(array({bin_structs}))")
