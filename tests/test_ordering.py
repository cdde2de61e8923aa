"""Compare the ordering and ranking operators with plain Python on skewed data spread over many partitions."""

import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import table_to_tuples
from tierforge.operators import lookup
from tierforge.operators.cells import EXACT_VALUE_COLUMNS, melt_exact
from tierforge.operators.ordering import exact_median, running_totals, with_position
from tierforge.operators.ranking import (
    rank_against_reference,
    rank_features,
    rank_distinct_values,
    with_column_ranks,
)
from tierforge.operators.scaling import with_ratio_to_group_max
from tierforge.session import create_local_df

pytestmark = pytest.mark.usefixtures("many_partitions")

_random = random.Random(1)
ROWS = [
    (
        key,
        _random.choice(["hot"] * 6 + ["a", "b", None, f"own{key}"]),
        _random.choice([7, _random.randrange(-50, 50)]),
    )
    for key in range(600)
]
SCHEMA = "key bigint, team string, x int"


@pytest.fixture(params=[5, 10_000], ids=["shuffled", "broadcast"])
def either_join(request, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", request.param)


def dense_ranks(values):
    distinct_values = sorted({value for value in values if value is not None})
    return [
        None if value is None else distinct_values.index(value) + 1 for value in values
    ]


def test_running_totals(spark):
    totals_df = running_totals(
        create_local_df(spark, ROWS, SCHEMA), ["team"], [F.desc("key")], ["x"]
    )
    for key, team, _, preceding_sum, total in (rows := table_to_tuples(totals_df)):
        assert preceding_sum == sum(
            x
            for other_key, other_team, x in ROWS
            if other_team == team and other_key > key
        )
        assert total == sum(x for _, other_team, x in ROWS if other_team == team)
    assert len(rows) == len(ROWS)


def test_with_position_numbers_rows_within_each_group(spark, either_join):
    numbered_df = with_position(
        create_local_df(spark, ROWS, SCHEMA), ["team"], [F.desc("x"), "key"]
    )
    team_counts, expected = Counter(), []
    for key, team, _ in sorted(ROWS, key=lambda row: (-row[2], row[0])):
        team_counts[team] += 1
        expected.append((key, team_counts[team]))
    assert sorted(table_to_tuples(numbered_df.select("key", "position"))) == sorted(
        expected
    )


def test_exact_median(spark):
    counts_df = create_local_df(spark, ROWS, SCHEMA).groupBy("team", "x").count()
    expected = {
        team: statistics.median(x for _, other_team, x in ROWS if other_team == team)
        for _, team, _ in ROWS
    }
    assert (
        dict(table_to_tuples(exact_median(counts_df, ["team"], "x", "count")))
        == expected
    )


def test_rank_features_treats_missing_values_as_zero_and_preserves_precision(
    spark, either_join
):
    amounts = [
        Decimal("9999999999999999.99"),
        Decimal("9999999999999999.98"),
        None,
        Decimal("-0.01"),
        Decimal("0.29"),
    ]
    rates = [0.5, None, float("nan"), -0.0]
    rows = [
        (key, x, amounts[key % 5], 2**63 - 1 - key % 3, rates[key % 4])
        for key, _, x in ROWS
    ]
    rows += [(-1, None, None, None, None), (-2, 0, Decimal("0.29"), 5, 0.0)]
    wide_df = create_local_df(
        spark, rows, "key bigint, x int, money decimal(18,2), big bigint, rate double"
    )
    columns = list(zip(*sorted(rows)))
    expected = [
        dense_ranks([value if value and value == value else 0 for value in column])
        for column in columns[1:]
    ]
    ranked_df = rank_features(wide_df, "key", wide_df.columns[1:])
    assert ranked_df.columns == [
        "key",
        "x_ranking",
        "money_ranking",
        "big_ranking",
        "rate_ranking",
    ]
    assert sorted(table_to_tuples(ranked_df)) == list(zip(columns[0], *expected))


def test_column_ranks_keep_duplicate_rows_and_leave_nulls_unranked(spark, either_join):
    _, teams, values = zip(*ROWS)
    ranked_df = with_column_ranks(
        create_local_df(spark, ROWS, SCHEMA).drop("key"), ["team", "x"]
    )
    assert Counter(table_to_tuples(ranked_df)) == Counter(
        zip(teams, values, dense_ranks(teams), dense_ranks(values))
    )


def test_rank_against_reference(spark, either_join):
    reference_values = {x for key, _, x in ROWS if key < 40}
    long_df = melt_exact(create_local_df(spark, ROWS, SCHEMA), ["key"], ["x"])
    ranked_df = rank_against_reference(
        long_df,
        rank_distinct_values(
            long_df.filter("key < 40"), ["feature"], EXACT_VALUE_COLUMNS
        ),
    )
    expected = [
        (key, 1 + sum(value < x for value in reference_values), x in reference_values)
        for key, _, x in ROWS
    ]
    assert (
        sorted(table_to_tuples(ranked_df.select("key", "frozen_rank", "seen")))
        == expected
    )


def test_ratio_to_group_max(spark, either_join):
    rows = [(1, "a", 1), (2, "a", 4), (3, "zero", 0), (4, None, 3), (5, "a", None)]
    rows += [(n, str(n), n) for n in range(6, 12)]
    ratios_df = with_ratio_to_group_max(
        create_local_df(spark, rows, SCHEMA), "team", "x", "top", "share"
    )
    expected = [(1, 4, 0.25), (2, 4, 1), (3, 0, None), (4, None, None), (5, 4, None)]
    expected += [(n, n, 1) for n in range(6, 12)]
    assert sorted(table_to_tuples(ratios_df.select("key", "top", "share"))) == expected


def test_lookup_join_balances_skewed_and_null_keys_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 100)
    skewed_df = spark.range(24_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS code"
    )
    lookup_df = (
        skewed_df.groupBy("code").count().withColumn("found", F.expr("code + 1"))
    )
    joined_df = lookup.lookup_join(skewed_df, lookup_df, ["code"], "count")
    partition_stats = table_to_tuples(
        joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.expr("count_if(found = code + 1)")
        )
    )
    assert sum(n_matched for _, _, n_matched in partition_stats) == 16_000
    assert max(n_rows for _, n_rows, _ in partition_stats) < 1.2 * 24_000 / 8
