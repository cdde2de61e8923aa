"""Exact dense ranks, computed by sorting only the distinct values and joining their ranks back to the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.sql_text import quoted
from tierforge.operators.block_ranks import rank_arrays
from tierforge.operators.cells import EXACT_VALUE_COLUMNS, to_exact_arrays, melt_exact
from tierforge.operators.lookup import lookup_join
from tierforge.operators.ordering import running_totals, with_position
from tierforge.session import checkpoint, parallel_map

RANKING_SUFFIX = "_ranking"


def rank_distinct_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    output_col: str = "ranking",
) -> DataFrame:
    """Return each group's distinct non-null values with their row count ``n_rows`` and 1-based rank."""
    non_null_df = rows.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in value_cols)
    )
    return with_position(
        non_null_df.groupBy(*group_cols, *value_cols).agg(F.expr("count(*) AS n_rows")),
        group_cols,
        value_cols,
        output_col,
    )


def with_dense_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    output_col: str = "ranking",
) -> DataFrame:
    """Add the dense rank of each value within its group; nulls are not ranked. ``rows`` should be cheap to rescan."""
    return lookup_join(
        rows,
        rank_distinct_values(rows, group_cols, value_cols, output_col),
        [*group_cols, *value_cols],
        "n_rows",
        read_twice=True,
    )


def with_column_ranks(
    rows: DataFrame, columns: Sequence[str], values_from: DataFrame | None = None
) -> DataFrame:
    """Add ``<column>_ranking`` for a few columns of any orderable type. No row key is required.

    ``values_from`` can supply a cheaper DataFrame with the same distinct values, such as the input before
    deduplication.
    """
    source_df = rows if values_from is None else values_from
    # Grouping sets count the values of all columns in one scan. Each result row is null in the other columns.
    counts_df = source_df.groupingSets([[column] for column in columns], *columns).agg(
        F.expr("count(*) AS n_rows")
    )
    counts_df = checkpoint(counts_df)

    def rank_column(column: str) -> DataFrame:
        values_df = counts_df.select(column, "n_rows").filter(F.col(column).isNotNull())
        return with_position(values_df, [], [column], column + RANKING_SUFFIX)

    for column, ranks_df in zip(
        columns, parallel_map(rows.sparkSession, rank_column, columns)
    ):
        rows = lookup_join(rows, ranks_df, [column], "n_rows")
    return rows


def rank_features(wide_df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the key and ``<column>_ranking`` for many numeric columns, with no more shuffles than for one column.

    ``wide_df`` has one row per key. Missing values are treated as 0.
    """
    return rank_arrays(
        to_exact_arrays(wide_df, [key], columns),
        [name + RANKING_SUFFIX for name in columns],
    )


def extract_value_ranks(wide_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive :func:`rank_distinct_values` per feature, without sorting, from rows that include :func:`rank_features`."""
    rank_cols_sql = ", ".join(quoted(name + RANKING_SUFFIX) for name in columns)
    long_df = melt_exact(
        wide_df.selectExpr("*", f"array({rank_cols_sql}) AS _ranks"),
        ["_ranks"],
        columns,
    )
    agg_exprs = F.expr("count(*) AS n_rows"), F.expr("max(_ranks[feature]) AS ranking")
    return long_df.groupBy("feature", *EXACT_VALUE_COLUMNS).agg(*agg_exprs)


def rank_against_reference(long_df: DataFrame, frozen: DataFrame) -> DataFrame:
    """Rank feature values against ``frozen``, a fixed reference produced by :func:`rank_distinct_values`.

    Adds ``frozen_rank``, 1 plus the number of smaller reference values, and ``seen``, whether the reference has the value.
    """
    join_keys = ["feature", *EXACT_VALUE_COLUMNS]
    combined_df = long_df.selectExpr(*join_keys, "1L AS n_rows", "0L AS known").union(
        frozen.selectExpr(*join_keys, "0L", "1L")
    )
    values_df = combined_df.groupBy(*join_keys).agg(
        F.expr("sum(n_rows) AS n_rows"), F.expr("max(known) AS known")
    )
    # Row numbering needs no window. Only the input values go through one, to subtract those missing from the reference.
    input_values_df = (
        with_position(values_df, ["feature"], EXACT_VALUE_COLUMNS)
        .filter("n_rows > 0")
        .withColumn("unseen", F.expr("1 - known"))
    )
    ranks_df = running_totals(
        checkpoint(input_values_df), ["feature"], EXACT_VALUE_COLUMNS, ["unseen"]
    ).selectExpr(
        *join_keys,
        "n_rows",
        "position - unseen_before AS frozen_rank",
        "known = 1 AS seen",
    )
    return lookup_join(
        long_df, checkpoint(ranks_df), join_keys, "n_rows", read_twice=True
    )
