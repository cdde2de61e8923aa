"""Tests for ledger jobs when the input exceeds the per-task row limit."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_query_plan, table_to_tuples, run_sql
from tierforge.operators.ledger import deduplicate_transactions
from tierforge.plans import audits, audits_sql, ledger, ledger_sql


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("tierforge.operators.ledger._ROWS_PER_TASK", 1000)


def test_partition_size_is_bounded_with_skewed_key(spark):
    df = spark.range(40_000).selectExpr("id % 30000 AS amount")
    deduplicated_df = deduplicate_transactions(
        df.selectExpr("IF(amount % 3 = 0, 0, amount div 5) AS id", "amount")
    )
    assert "Aggregate" not in get_query_plan(deduplicated_df).partition("Exchange")[2]
    partition_sizes = [
        size
        for _, size in table_to_tuples(
            deduplicated_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) <= 1000


def test_clean_ledger_matches_reference_with_small_partitions(spark, awkward_campus):
    assert_same_rows(
        ledger.ledger_clean(spark, awkward_campus),
        run_sql(awkward_campus, ledger_sql.LEDGER_CLEAN),
    )


def test_balance_bins_match_reference_with_small_partitions(spark, awkward_campus):
    bins_df = ledger.balance_equal_width_bins(spark, awkward_campus)
    assert "Aggregate" not in get_query_plan(bins_df).rpartition("Exchange")[2]
    assert_same_rows(
        bins_df, run_sql(awkward_campus, ledger_sql.BALANCE_EQUAL_WIDTH_BINS)
    )


def test_duplicates_and_opposite_sign_pairs_are_colocated(spark, awkward_campus):
    report_df = audits.ledger_quality_report(spark, awkward_campus)
    assert "Aggregate" not in get_query_plan(report_df).rpartition("Exchange")[2]
    assert_same_rows(
        report_df, run_sql(awkward_campus, audits_sql.LEDGER_QUALITY_REPORT)
    )
