"""Approximate aggregates from fixed-size mergeable sketches, for when an exact sort is too expensive."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-partition sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def approx_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float, error: float
) -> DataFrame:
    """Return ``key_kind`` (column name), ``key_value`` and ``n_rows`` for non-null values in at least ``min_share`` of rows.

    Counts are off by at most ``error`` of the rows, so values up to ``2 * error`` below ``min_share`` may be included.
    """
    max_items_tracked = math.ceil(3 / error)

    def find_heavy_hitters(column: str) -> DataFrame:
        return (
            df.selectExpr(column, f"spark_partition_id() % {_MERGE_GROUPS} AS _group")
            .groupBy("_group")
            .agg(
                F.expr(
                    f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"
                ),
                F.expr("count(*) AS n"),
            )
            .groupBy(F.lit(column).alias("key_kind"))
            .agg(
                F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
                F.expr("sum(n) AS n"),
            )
            .selectExpr(
                "key_kind",
                "n",
                f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))",
            )
            .filter(f"item IS NOT NULL AND count >= n * {min_share - error}D")
            .selectExpr("key_kind", "string(item) AS key_value", "count AS n_rows")
        )

    return reduce(DataFrame.union, map(find_heavy_hitters, columns))


def approx_feature_quantiles(
    long_df: DataFrame, probabilities: Sequence[float], error: float
) -> DataFrame:
    """Compute ``quantiles`` per feature, one for each probability, with a relative rank error of at most ``error``."""
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    return long_df.groupBy("feature").agg(
        F.expr(
            f"percentile_approx(value, array({probabilities_sql}), {math.ceil(1 / error)}) AS quantiles"
        )
    )


def with_approx_percentile(long_df: DataFrame, error: float) -> DataFrame:
    """Add ``percentile``, the fraction of the feature's rows with a smaller value, accurate to within ``error``.

    The input is read twice and never shuffled: each value is located among its feature's quantiles by binary search.
    """
    n_steps = math.ceil(math.log2(2 / error))
    n_buckets = 2**n_steps
    quantiles_df = approx_feature_quantiles(
        long_df, [bucket / n_buckets for bucket in range(1, n_buckets)], error / 4
    )
    # Safe to broadcast: one row per feature, each with a fixed number of quantiles.
    bucketed_df = long_df.join(F.broadcast(quantiles_df), "feature").selectExpr(
        "*", "0 AS _below"
    )
    for step in reversed([2**power for power in range(n_steps)]):
        bucketed_df = bucketed_df.withColumn(
            "_below",
            F.expr(f"_below + IF(quantiles[_below + {step - 1}] < value, {step}, 0)"),
        )
    return bucketed_df.selectExpr(
        *long_df.columns, f"_below / {n_buckets} AS percentile"
    )
