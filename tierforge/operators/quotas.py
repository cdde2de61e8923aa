"""Quota-based assignment of ordered tiers in fixed proportions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.operators.ordering import with_position
from tierforge.session import checkpoint


def assign_by_quota(
    df: DataFrame, key: str, score_cols: Sequence[str], shares: Mapping[int, int]
) -> DataFrame:
    """Assign tiers in the proportions given by ``shares``, returning the key, ``claim_position`` and ``tier``.

    ``score_cols`` has one column for each tier except the highest. At each tier, the remaining rows are ranked by its
    score and the top rows advance, up to the combined quota of all higher tiers, rounded down. Ties go to the
    lower key. ``claim_position`` is the row's position in the first of these rankings.
    """
    *lower_tiers, top_tier = sorted(shares)
    remaining_df = checkpoint(df.select(key, *score_cols))
    n_rows, assigned_dfs = remaining_df.count(), []
    for tier, score_col in zip(lower_tiers, score_cols, strict=True):
        quota = (
            n_rows
            * sum(share for other_tier, share in shares.items() if other_tier > tier)
            // sum(shares.values())
        )
        position_col = "position" if assigned_dfs else "claim_position"
        ranked_df = with_position(
            remaining_df, [], [F.desc(score_col), key], position_col
        )
        assigned_dfs.append(
            ranked_df.filter(f"{position_col} > {quota}").selectExpr(
                key, "claim_position", f"{tier} AS tier"
            )
        )
        remaining_df = ranked_df.filter(f"{position_col} <= {quota}").drop("position")
    return reduce(
        DataFrame.union,
        assigned_dfs,
        remaining_df.selectExpr(key, "claim_position", f"{top_tier} AS tier"),
    )
