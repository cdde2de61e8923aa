"""Exact running totals, row numbers and medians within groups of any size.

A window function sends a whole group to one task. These operators instead range-partition the rows evenly along
the sort order, sum each partition independently, and then add the totals of the preceding partitions as offsets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.operators.lookup import lookup_join
from tierforge.session import checkpoint


def _range_partition_and_sort(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """Range-partition and sort, adding ``_slice`` (partition ID), ``_group`` and ``_row`` (consecutive per partition)."""
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    # Wrapping the group columns in a struct makes joins on them null-safe.
    group_key = F.struct(*group_cols) if group_cols else F.lit(0)
    helper_cols = {
        "_slice": F.spark_partition_id(),
        "_group": group_key,
        "_row": F.monotonically_increasing_id(),
    }
    # Partition boundaries come from sampling, so checkpoint to fix them before anything is derived from them.
    return checkpoint(sorted_df.withColumns(helper_cols))


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total`` for each weight column.

    ``order_cols`` must be unique within a group: aggregate duplicate values first, or append a key as a tiebreaker.
    This also prevents partition skew when one value is very common.
    """
    partitioned_df = _range_partition_and_sort(df, group_cols, order_cols)
    # Only groups that span partitions need offsets. Each boundary splits one group, so at most two rows per partition.
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets_df = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(
            *[
                F.expr(f"sum({weight_col}) AS {weight_col}")
                for weight_col in weight_cols
            ]
        )
        .selectExpr(
            "_slice",
            "_group",
            "count(*) OVER (PARTITION BY _group) AS _slices",
            *[
                f"sum({w}) OVER (PARTITION BY _group ORDER BY _slice {preceding_frame}) AS _{w}_carried"
                for w in weight_cols
            ],
            *[
                f"sum({w}) OVER (PARTITION BY _group) AS _{w}_in_group"
                for w in weight_cols
            ],
        )
        .filter("_slices > 1")
    )
    partition_window = Window.partitionBy("_slice", "_group").orderBy(*order_cols)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_totals_df = partitioned_df.withColumns(
        {f"_{w}_so_far": F.sum(w).over(running_window) for w in weight_cols}
        | {f"_{w}_in_slice": F.sum(w).over(full_window) for w in weight_cols}
    )
    return local_totals_df.join(
        F.broadcast(offsets_df), ["_slice", "_group"], "left"
    ).select(
        *df.columns,
        *[
            F.expr(f"_{w}_so_far - {w} + coalesce(_{w}_carried, 0) AS {w}_before")
            for w in weight_cols
        ],
        *[
            F.expr(f"coalesce(_{w}_in_group, _{w}_in_slice) AS {w}_total")
            for w in weight_cols
        ],
    )


def with_position(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_cols``, which must be unique within a group."""
    partitioned_df = _range_partition_and_sort(df, group_cols, order_cols)
    # The window processes only one row for each partition that the group spans.
    offsets_df = (
        partitioned_df.groupBy("_slice", "_group")
        .agg(F.expr("count(*) AS _size"), F.expr("max(_row) AS _last"))
        .selectExpr(
            "* EXCEPT (_last)",
            "sum(_size) OVER (PARTITION BY _group ORDER BY _slice) - _last AS _shift",
        )
    )
    joined_df = lookup_join(
        partitioned_df, checkpoint(offsets_df), ["_slice", "_group"], "_size"
    )
    return joined_df.select(*df.columns, F.expr("_row + _shift").alias(output_col))


def exact_median(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with its ``median`` and any extra aggregates.

    ``counts_df`` has one row per group and distinct value, with the value's frequency in ``weight_col``.
    For an even total count, the median is the mean of the two middle values.
    """

    def value_at(position: str) -> str:
        return f"max({value_col}) FILTER (WHERE {weight_col}_before < {position})"

    lower = value_at(f"({weight_col}_total + 1) div 2")
    upper = value_at(f"{weight_col}_total div 2 + 1")
    cumulative_df = running_totals(counts_df, group_cols, [value_col], [weight_col])
    return cumulative_df.groupBy(*group_cols).agg(
        F.expr(f"double({lower} + {upper}) / 2 AS median"), *extra_aggs
    )
