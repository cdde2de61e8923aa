"""Skew-resistant joins against summary tables, broadcasting only after checking the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.session import checkpoint

# Summary rows have only a few numeric columns, so this limit keeps a broadcast to tens of megabytes.
BROADCAST_ROWS = 500_000
# Maximum number of ids to push down to a scan as an IN filter.
_MAX_IN_LIST_IDS = 200


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    frequency: str,
    read_twice: bool = False,
) -> DataFrame:
    """Left join ``rows`` to ``lookup_df``, adding its columns other than the join keys and ``frequency``.

    ``lookup_df`` must be cheap to rescan and have one row per key, with ``frequency`` giving that key's count in
    ``rows``. A small table is broadcast in full. For a large one, only the hot keys are broadcast, so no key in the
    shuffle join for the rest has more than ``1 / BROADCAST_ROWS`` of the rows. Set ``read_twice`` if ``rows`` is
    also cheap to rescan, so that rows with hot keys bypass the shuffle entirely.
    """
    on = list(on)
    value_cols = [name for name in lookup_df.columns if name not in (*on, frequency)]
    n_keys, n_rows = lookup_df.agg(F.count("*"), F.sum(frequency)).first()
    if n_keys <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df.drop(frequency)), on, "left").select(
            *rows.columns, *value_cols
        )

    # Fewer than BROADCAST_ROWS keys can exceed this threshold, so the hot keys are always safe to broadcast.
    is_hot_key = F.col(frequency) > n_rows / BROADCAST_ROWS
    hot_df = lookup_df.filter(is_hot_key).select(
        *on, F.struct(*value_cols).alias("_common")
    )
    # The checkpoint prevents the optimizer from constant-folding the salt.
    rare_df = checkpoint(
        lookup_df.filter(~is_hot_key).select(
            *on, F.expr("0L AS _salt"), F.struct(*value_cols).alias("_rare")
        )
    )
    hot_joined_df = rows.join(F.broadcast(hot_df), on, "left")
    is_resolved = F.expr(
        " OR ".join(["_common IS NOT NULL", *[f"{name} IS NULL" for name in on]])
    )
    # Salt resolved rows with a content hash, so any that are shuffled spread evenly and deterministically on retries.
    salted_df = hot_joined_df.withColumn(
        "_salt", F.when(is_resolved, F.xxhash64(*rows.columns)).otherwise(0)
    )
    joined_df = (salted_df.filter(~is_resolved) if read_twice else salted_df).join(
        rare_df.hint("merge"), [*on, "_salt"], "left"
    )
    if read_twice:
        joined_df = joined_df.unionByName(
            hot_joined_df.filter(is_resolved), allowMissingColumns=True
        )
    return joined_df.select(
        *rows.columns,
        *[F.expr(f"coalesce(_common, _rare).{name} AS {name}") for name in value_cols],
    )


def semi_join(rows: DataFrame, filter_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key is in ``filter_df``, which must be cheap to rescan.

    Small key sets are broadcast to avoid shuffling ``rows``.
    """
    keys_df = filter_df.select(*on)
    return rows.join(
        F.broadcast(keys_df) if keys_df.count() <= BROADCAST_ROWS else keys_df,
        list(on),
        "left_semi",
    )


def semi_join_ids(rows: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Like :func:`semi_join`, but pushes down a filter so that scans of files sorted by ``key`` can skip pages."""
    n_ids, min_id, max_id = filter_df.agg(F.count(key), F.min(key), F.max(key)).first()
    if n_ids <= _MAX_IN_LIST_IDS:
        return rows.filter(
            F.col(key).isin(
                [value for (value,) in filter_df.select(key).dropna().collect()]
            )
        )
    in_range_df = rows.filter(F.col(key).between(min_id, max_id))
    keys_df = filter_df.select(key)
    return in_range_df.join(
        F.broadcast(keys_df) if n_ids <= BROADCAST_ROWS else keys_df, key, "left_semi"
    )


def require_same_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], error_message: str
) -> None:
    """Raise ``ValueError`` unless both DataFrames have the same set of unique, non-null keys."""
    keys_df = left.selectExpr(*on, "1 AS side").union(right.selectExpr(*on, "-1"))
    is_invalid = " OR ".join(
        ["count(*) != 2", "sum(side) != 0", *[f"{name} IS NULL" for name in on]]
    )
    n_invalid = (
        keys_df.groupBy(*on)
        .agg(F.expr(f"{is_invalid} AS faulty"))
        .filter("faulty")
        .count()
    )
    if n_invalid:
        raise ValueError(
            f"{error_message}: {n_invalid} keys are null, missing on one side or repeated."
        )
