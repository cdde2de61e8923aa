"""Tests that jobs produce the same tables when interrupted between writes, restarted or rerun."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.awkward_rows import EDGE_CASE_ROWS, LEDGER, make_transaction
from tests.support import add_input_file, assert_same_rows, run_sql, write_inputs
from tierforge.operators import ledger
from tierforge.plans import features, features_sql
from tierforge.plans.store import FeatureStore, feature_table
from tierforge.plans.submissions import submission_score_log
from tierforge.session import create_local_df
from tierforge.sources.incremental import LedgerTable
from tierforge.sources.inputs import LEDGER_SCHEMA


@pytest.fixture
def inputs(spark, tmp_path):
    return write_inputs(tmp_path / "inputs", EDGE_CASE_ROWS)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / "work")


def test_feature_store_resumes_and_detects_new_inputs(
    spark, inputs, work, stop_before_publishing
):
    stop_before_publishing("features/ranking")
    with pytest.raises(InterruptedError):
        features.feature_store_build(spark, inputs, work)
    manifest_df = features.feature_store_build(spark, inputs, work)
    assert_same_rows(manifest_df, run_sql(inputs, features_sql.FEATURE_STORE_BUILD))
    assert [
        len(feature_table(spark, work, name).tags())
        for name in ("card", "score", "id", "ranking")
    ] == [1] * 4

    add_input_file(inputs, "card_ledger", [make_transaction(4711)])
    assert (
        FeatureStore.open(spark, inputs, work).card().filter("id = 4711").count() == 1
    )


def test_matrix_rejects_duplicate_student_ids(spark, inputs, work):
    add_input_file(inputs, "student_test", [(5,)])
    with pytest.raises(ValueError, match="exactly one matrix row"):
        FeatureStore.open(spark, inputs, work).matrix()
    assert not feature_table(spark, work, "matrix").tags()


def test_snapshot_rebuild_overwrites_only_its_partition(spark, inputs, work):
    features.card_features_month_end(spark, inputs, work)
    original_files = set(Path(work).glob("card_snapshots/*/*.parquet"))
    add_input_file(inputs, "card_ledger", [make_transaction(4711)])
    rebuilt_df = features.card_features_month_end(
        spark, inputs, work, only=[date(2024, 4, 30)]
    )
    expected_sql = (
        f"FROM ({features_sql.CARD_FEATURES_MONTH_END}) WHERE month_end = '2024-04-30'"
    )
    assert_same_rows(rebuilt_df, run_sql(inputs, expected_sql))
    changed_files = original_files ^ set(Path(work).glob("card_snapshots/*/*.parquet"))
    assert {file.parent.name for file in changed_files} == {"month_end=2024-04-30"}


def test_duplicate_lookup_scans_only_hashes_for_incoming_days(spark, work, capsys):
    ledger_table = LedgerTable(spark, work)
    ledger_table.merge(create_local_df(spark, LEDGER, LEDGER_SCHEMA), "history")
    incoming_df = ledger.with_pruning_columns(
        create_local_df(spark, [make_transaction(77)], LEDGER_SCHEMA)
    )
    candidates_df = ledger.find_candidate_duplicates(
        ledger_table.entries(), incoming_df
    ).select("row_hash")
    candidates_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*202403", plan) and re.search(
        r"PushedFilters: .*EqualTo\(day,19783\)", plan
    )
    assert (
        "ReadSchema: struct<row_hash:bigint,day:int>" in plan
        and candidates_df.count() == 1
    )
