"""Tests for dense ranking across multiple blocks and slices, and for correlations between rank columns."""

import numpy as np
import pytest

from tests.support import get_query_plan, table_to_tuples
from tierforge.operators import block_ranks
from tierforge.operators.correlation import correlation_matrix
from tierforge.operators.ranking import rank_features


def test_ranks_are_dense_across_blocks_and_slices_without_explode(spark, monkeypatch):
    monkeypatch.setattr(block_ranks, "_VALUES_PER_SLICE", 40)
    wide_df = spark.range(0, 2000, numPartitions=7).selectExpr(
        "string(id) AS name",
        "IF(id % 2 = 0, NULL, hash(id) % 300) AS sparse",
        "IF(id % 9 = 0, 9223372036854775807 - id, id) AS big",
        "array(double('-inf'), -0D, 0D, double('inf'))[id % 4] AS odd",
    )
    ranked_df = rank_features(wide_df, "name", wide_df.columns[1:])
    assert "Generate" not in get_query_plan(ranked_df)
    names, *columns = zip(*sorted(table_to_tuples(wide_df)))
    expected = [
        np.unique([value or 0 for value in column], return_inverse=True)[1] + 1
        for column in columns
    ]
    assert sorted(table_to_tuples(ranked_df)) == list(zip(names, *expected))


def test_empty_input_returns_no_ranks(spark):
    assert (
        rank_features(
            spark.range(5).selectExpr("id", "id AS x").filter("x > 9"), "id", ["x"]
        ).collect()
        == []
    )


def test_correlations_aggregate_across_partitions_and_are_nan_for_constant_column(
    spark,
):
    df = spark.range(0, 900, numPartitions=5).selectExpr(
        "id + 5000000000 AS a", "id % 70 - id AS b", "1 AS flat"
    )
    actual = correlation_matrix(df, df.columns)
    assert actual[:2, :2] == pytest.approx(
        np.corrcoef(np.array(table_to_tuples(df)).T[:2]), abs=1e-12
    )
    assert np.isnan(actual[2]).all() and np.isnan(actual[:, 2]).all()


def test_map_in_arrow_input_has_no_null_residue_arrays(spark, calls_of):
    wide_df = spark.range(3).selectExpr(
        "id", "IF(id = 0, 5, 9223372036854775807 - id) AS x"
    )
    map_in_arrow_calls = calls_of(type(wide_df), "mapInArrow")
    assert sorted(table_to_tuples(rank_features(wide_df, "id", ["x"]))) == [
        (0, 1),
        (1, 3),
        (2, 2),
    ]
    assert map_in_arrow_calls[0][0].filter("residues IS NULL").isEmpty()
