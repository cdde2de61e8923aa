"""Tests that jobs sharing a work directory reuse one feature store, see each other's writes and avoid rebuilds."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.awkward_rows import FIRST_DAY, LAST_DAY, make_transaction
from tests.support import (
    add_input_file,
    read_csv_folder,
    table_to_tuples,
    run_sql,
    write_inputs,
)
from tierforge.campus import TIERS
from tierforge.models.forest import ForestSettings
from tierforge.plans import prediction
from tierforge.plans.store import feature_table
from tierforge.plans.store_sql import FEATURE_MATRIX_LONG
from tierforge.sources.tables import VersionedTable
from tierforge.streaming.scoring import stream_cascade_scoring

SMALL_FOREST_SETTINGS = ForestSettings(trees=15)

# Synthetic dataset in which canteen spend (40, 30, 20 or 10) determines a student's tier.
LABELLED_STUDENTS = [(key, TIERS[key % 4]) for key in range(100, 180)]
SPEND_BY_STUDENT = {key: 40 - 10 * (key % 4) for key, _ in LABELLED_STUDENTS} | {
    190: 10,
    191: 10,
    300: 10,
    301: 40,
    5: 25,
}
CAMPUS_TABLES = {
    "card_ledger": [
        make_transaction(key, amount=f"{spend}.00")
        for key, spend in SPEND_BY_STUDENT.items()
    ],
    "card_batches": [
        (*make_transaction(190, amount="500.00"), FIRST_DAY),
        (*make_transaction(191, amount="5.00"), LAST_DAY),
    ],
    "score_train": [(100, 1, 1), (101, 1, 4)],
    "score_test": [(150_000, 1, 2)],
    "subsidy_train": LABELLED_STUDENTS,
    "student_test": [(190,), (191,)],
}


@pytest.fixture
def folders(spark, tmp_path):
    return write_inputs(tmp_path / "inputs", CAMPUS_TABLES), str(tmp_path / "work")


def count_table_writes(spark, work_dir, *table_names):
    return [len(feature_table(spark, work_dir, name).tags()) for name in table_names]


def test_new_roster_is_predicted_from_stored_features_only(spark, folders, tmp_path):
    data_dir, work_dir = folders
    rows = sorted(
        table_to_tuples(
            prediction.new_roster_to_predictions(
                spark, data_dir, work_dir, date(2024, 9, 1), SMALL_FOREST_SETTINGS
            )
        )
    )
    feature_names = "'id_10', 'rate_rank', 'sum_all_pos', 'sum_all_pos_ranking'"
    expected_sql = f"SELECT id, list(coalesce(value, 0) ORDER BY feature) FROM {FEATURE_MATRIX_LONG} WHERE feature IN ({feature_names})"
    updated_features = [(row[0], [row[4], row[3], row[2], row[5]]) for row in rows]
    assert updated_features == sorted(
        table_to_tuples(run_sql(data_dir, f"{expected_sql} GROUP BY id"))
    )
    tiers_and_old_values = [row[:2] + row[6:] for row in rows[-3:]]
    assert tiers_and_old_values == [
        (179, None, 9999, 1),
        (190, 2000, None, None),
        (191, 2000, None, None),
    ]
    assert [
        row["studentid"] for row in read_csv_folder(f"{work_dir}/exports/2024-09-01")
    ] == ["190", "191"]

    roster_dir = write_inputs(
        tmp_path / "lists",
        {"subsidy_train": LABELLED_STUDENTS, "student_test": [(301,)]},
    )
    assert table_to_tuples(
        prediction.subsidy_predict_export(
            spark, roster_dir, work_dir, settings=SMALL_FOREST_SETTINGS
        )
    ) == [(301, 0)]
    assert count_table_writes(spark, work_dir, "card", "score", "id", "ranking") == [
        1,
        1,
        3,
        3,
    ]


def test_running_stream_scores_new_requests_with_per_student_features(spark, folders):
    data_dir, work_dir = folders
    predictions_table = VersionedTable(
        spark, f"{work_dir}/streams/cascade_scoring/predictions"
    )
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_cascade_scoring,
            spark,
            data_dir,
            work_dir,
            "1 second",
            SMALL_FOREST_SETTINGS,
        )
        try:
            while not (spark.streams.active or stream_future.done()):
                time.sleep(0.2)
            add_input_file(data_dir, "student_test", [(300,), (301,), (101,), (190,)])
            deadline = time.monotonic() + 300
            while not (
                predictions_table.tags() and predictions_table.read().count() == 5
            ):
                assert not stream_future.done() and time.monotonic() < deadline
                time.sleep(1)
            for query in spark.streams.active:
                query.processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    expected_tiers = {101: 1000, 190: 2000, 191: 2000, 300: 2000, 301: 0}
    assert sorted(table_to_tuples(stream_future.result())) == [
        (key, tier, tier) for key, tier in expected_tiers.items()
    ]
    features_df = predictions_table.read().select(
        "id", "sum_all_pos", "sum_all_pos_ranking"
    )
    assert sorted(table_to_tuples(features_df)) == [
        (key, SPEND_BY_STUDENT[key], SPEND_BY_STUDENT[key] // 10)
        for key in expected_tiers
    ]
