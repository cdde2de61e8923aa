"""Tests for extracting reference ranks from listed students and ranking new students against them."""

import pytest

from tests.support import get_query_plan, table_to_tuples
from tierforge.operators import ranking
from tierforge.operators.cells import EXACT_VALUE_COLUMNS, melt_exact
from tierforge.session import checkpoint

COLUMNS = ["sparse", "big"]


@pytest.fixture(scope="module")
def wide(spark):
    return spark.range(0, 500, numPartitions=3).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, hash(id) % 300) AS sparse",
        "IF(id % 3 = 0, 9223372036854775807 - id, id) AS big",
    )


def test_extract_value_ranks_reuses_stored_ranks_without_sorting(wide, calls_of):
    matrix_df = checkpoint(wide.join(ranking.rank_features(wide, "id", COLUMNS), "id"))
    sort_calls = calls_of(ranking, "with_position")
    reference_df = ranking.extract_value_ranks(matrix_df, COLUMNS)
    assert not sort_calls and "Sort" not in get_query_plan(reference_df)
    expected_df = ranking.rank_distinct_values(
        melt_exact(wide, [], COLUMNS), ["feature"], EXACT_VALUE_COLUMNS
    )
    assert reference_df.dtypes == expected_df.dtypes and sorted(
        table_to_tuples(reference_df)
    ) == sorted(table_to_tuples(expected_df))


def test_rank_against_reference_applies_window_only_to_new_values(
    wide, calls_of, many_partitions
):
    long_df = melt_exact(wide, ["id"], COLUMNS)
    reference_df = ranking.rank_distinct_values(
        long_df.filter("id >= 10"), ["feature"], EXACT_VALUE_COLUMNS
    )
    window_calls = calls_of(ranking, "running_totals")
    ranked_rows = ranking.rank_against_reference(
        long_df.filter("id < 10"), reference_df
    ).collect()
    assert window_calls[0][0].count() <= len(ranked_rows) == 20
    reference_keys = table_to_tuples(
        reference_df.select("feature", *EXACT_VALUE_COLUMNS)
    )
    for row in ranked_rows:
        key = (row.feature, row.value, row.residue)
        assert row.frozen_rank == 1 + sum(
            other[0] == row.feature and other < key for other in reference_keys
        )
        assert row.seen == (key in reference_keys)
