"""Tests for the jobs that train random forests, evaluated on held-out students.

The prediction job and the tree audit use the default forest settings. To keep the tests fast, most other jobs use
fewer trees with the same depth and leaf size limits.
"""

from datetime import date

import numpy as np
import pytest

from tests.support import (
    add_input_file,
    read_csv_folder,
    table_to_tuples,
    run_sql,
    write_inputs,
)
from tierforge.campus import STAGES, TIERS
from tierforge.models.forest import ForestSettings
from tierforge.plans import ingest_sql, prediction
from tierforge.plans.store_sql import FEATURE_MATRIX_LONG
from tierforge.sources.tables import VersionedTable
from tierforge.streaming.scoring import stream_cascade_scoring

SMALL_FOREST_SETTINGS = ForestSettings(trees=40)


def collect_as_pandas(df):
    return df.toArrow().to_pandas()


def balanced_accuracy(y_true, y_pred):
    y_true = np.array(y_true) > 0
    y_pred = np.array(y_pred) > 0
    return (y_pred[y_true].mean() + (~y_pred[~y_true]).mean()) / 2


@pytest.fixture(scope="module")
def labels(campus):
    return dict(table_to_tuples(run_sql(campus, "FROM subsidy_train")))


@pytest.fixture(scope="module")
def large(data_root, tmp_path_factory):
    """Return input and work directories for a dataset with enough subsidized students to evaluate every tier."""
    return str(data_root / "sf0.1"), str(tmp_path_factory.mktemp("large_work"))


def hold_out_half(campus, labels, data_dir):
    """Build a dataset with every second labelled student held out, and return its input and work directories."""
    students = sorted(labels.items())
    for table in ("card_ledger", "score_train", "score_test"):
        (data_dir / f"{table}.parquet").symlink_to(f"{campus}/{table}.parquet")
    write_inputs(
        data_dir,
        {
            "subsidy_train": students[::2],
            "student_test": [(key,) for key, _ in students[1::2]],
        },
    )
    return str(data_dir), str(data_dir / "work")


@pytest.fixture(scope="module")
def half_hidden(spark, campus, labels, tmp_path_factory):
    return hold_out_half(campus, labels, tmp_path_factory.mktemp("half_hidden"))


def test_prediction_identifies_held_out_subsidized_students_and_exports_results(
    spark, labels, half_hidden
):
    data_dir, work_dir = half_hidden
    tiers = dict(
        table_to_tuples(
            prediction.subsidy_predict_export(
                spark, data_dir, work_dir, date(2024, 9, 1)
            )
        )
    )
    assert sorted(tiers) == sorted(labels)[1::2] and set(tiers.values()) == set(TIERS)
    assert (
        balanced_accuracy([labels[key] for key in tiers], list(tiers.values())) >= 0.65
    )
    assert 0.15 <= np.mean([tier > 0 for tier in tiers.values()]) <= 0.5

    prediction.subsidy_predict_export(spark, data_dir, work_dir, date(2024, 9, 2))
    expected = [
        {"studentid": str(key), "subsidy": str(tier)}
        for key, tier in sorted(tiers.items())
    ]
    assert (
        read_csv_folder(f"{work_dir}/exports/2024-09-01")
        == read_csv_folder(f"{work_dir}/exports/2024-09-02")
        == expected
    )
    assert len(VersionedTable(spark, f"{work_dir}/predictions").tags()) == 1
    assert len(read_csv_folder(f"{work_dir}/reports/class_counts")) == 6
    assert [
        row["n_typical"] for row in read_csv_folder(f"{work_dir}/reports/tier_counts")
    ] == ["9325", "741", "465", "354"]


def test_default_trees_are_fully_grown_on_entire_minority_class(
    spark, labels, half_hidden
):
    assert ForestSettings() == ForestSettings(
        trees=500, max_depth=30, min_leaf=1, max_class_rows=20_000, seed=2016
    )
    audit_df = prediction.cascade_tree_audit(spark, *half_hidden)
    assert [dtype for _, dtype in audit_df.dtypes] == [
        "string",
        "int",
        "int",
        "bigint",
        "bigint",
        "double",
    ]
    audit = collect_as_pandas(audit_df)
    tiers = [money for _, money in sorted(labels.items())[::2]]
    for stage in STAGES:
        trees = audit[audit.stage == stage.name]
        assert sorted(trees.tree_no) == list(range(1, 501))
        assert set(trees.n_sample) == {
            2 * min(tiers.count(stage.tier), sum(tier > stage.tier for tier in tiers))
        }
    assert ((audit.depth < audit.n_leaves) & (audit.n_leaves <= audit.n_sample)).all()
    assert audit.sample_accuracy.min() >= 0.97 and audit.depth.max() > 10


def test_budget_assignment_respects_quotas_and_beats_random_baseline(
    spark, labels, half_hidden
):
    assignments = collect_as_pandas(
        prediction.subsidy_budget_assign(spark, *half_hidden, SMALL_FOREST_SETTINGS)
    ).sort_values("claim_position")
    n_students = len(assignments)
    assert assignments.claim_position.tolist() == list(range(1, n_students + 1))
    assert [(assignments.subsidy >= tier).sum() for tier in TIERS[1:]] == [
        n_students * n // 10885 for n in (1560, 819, 354)
    ]
    is_subsidized = assignments.studentid.map(labels) > 0
    assert (assignments.subsidy > 0).is_monotonic_decreasing and is_subsidized[
        assignments.subsidy > 0
    ].mean() > 2.5 * is_subsidized.mean()


def test_streaming_scores_each_request_once_and_reuses_model(
    spark, campus, labels, tmp_path
):
    data_dir, work_dir = hold_out_half(campus, labels, tmp_path)
    first_run = table_to_tuples(
        stream_cascade_scoring(
            spark, data_dir, work_dir, settings=SMALL_FOREST_SETTINGS
        )
    )
    assert (
        balanced_accuracy(
            [labels[row[0]] for row in first_run], [row[1] for row in first_run]
        )
        >= 0.65
    )

    add_input_file(data_dir, "student_test", [(1,), first_run[0][:1]])
    resumed_run = table_to_tuples(
        stream_cascade_scoring(
            spark, data_dir, work_dir, settings=ForestSettings(trees=1, seed=0)
        )
    )
    assert [row[0] for row in set(resumed_run) - set(first_run)] == [1] and len(
        resumed_run
    ) == len(first_run) + 1
    assert all(
        stream_tier == batch_tier and stream_tier in TIERS
        for _, stream_tier, batch_tier in resumed_run
    )


def test_raw_file_pipeline_builds_features_from_valid_lines(
    spark, data_root, tmp_path, stop_before_publishing
):
    source_dir = data_root / "sf0.1"
    roster_sql = f"SELECT id, money FROM ({ingest_sql.ROSTER_FILE_INGEST}) WHERE split = 'train' ORDER BY id"
    held_out_labels = dict(table_to_tuples(run_sql(source_dir, roster_sql))[::2])
    held_out_ids = {str(key) for key in held_out_labels}
    lines = table_to_tuples(run_sql(source_dir, "FROM raw_lines"))
    lines = [
        row
        for row in lines
        if row[0] != "subsidy_train.txt"
        or row[1].split(",")[0].strip('"') not in held_out_ids
    ]
    data_dir = write_inputs(
        tmp_path / "inputs",
        {"raw_lines": lines + [("studentID_test.txt", key) for key in held_out_ids]},
    )

    stop_before_publishing("/features/matrix/")
    with pytest.raises(InterruptedError):
        prediction.raw_files_to_predictions(
            spark, data_dir, str(tmp_path), settings=SMALL_FOREST_SETTINGS
        )
    rows = table_to_tuples(
        prediction.raw_files_to_predictions(
            spark, data_dir, str(tmp_path), settings=SMALL_FOREST_SETTINGS
        )
    )
    expected_sql = f"""
        WITH card_ledger AS (SELECT * EXCLUDE (split) FROM ({ingest_sql.LEDGER_FILE_INGEST})),
        score_train AS (SELECT id, academy, score_rank FROM ({ingest_sql.SCORE_FILE_INGEST})),
        score_test AS (FROM score_train),
        subsidy_train AS (SELECT id, money FROM ({ingest_sql.ROSTER_FILE_INGEST}) WHERE split = 'train'),
        student_test AS (SELECT id FROM ({ingest_sql.ROSTER_FILE_INGEST}) WHERE split = 'test')
        SELECT id, list(coalesce(value, 0) ORDER BY feature) FROM {FEATURE_MATRIX_LONG}
        WHERE split = 'test' AND feature IN ('id_5', 'rate_rank', 'sum_all_pos', 'sum_all_pos_ranking') GROUP BY id"""
    actual = [
        (key, [id_bin, rate, float(spent), rank])
        for key, _, spent, rate, id_bin, rank in rows
    ]
    assert sorted(actual) == sorted(table_to_tuples(run_sql(data_dir, expected_sql)))
    tiers = {row[0]: row[1] for row in rows}
    assert set(tiers.values()) <= set(TIERS)
    assert (
        balanced_accuracy(
            list(held_out_labels.values()), [tiers[key] for key in held_out_labels]
        )
        >= 0.65
    )
    assert len(VersionedTable(spark, f"{tmp_path}/loaded/ledger").tags()) == 1


def test_reloaded_cascade_predicts_same_tiers(spark, campus, campus_work):
    rows = table_to_tuples(
        prediction.cascade_model_save_score(
            spark, campus, campus_work, SMALL_FOREST_SETTINGS
        )
    )
    assert sorted(row[:1] for row in rows) == sorted(
        table_to_tuples(run_sql(campus, "FROM student_test"))
    )
    for _, *probabilities, subsidy, subsidy_before_save in rows:
        assert (
            subsidy
            == subsidy_before_save
            == next((tier for tier, p in zip(TIERS, probabilities) if p <= 0.5), 2000)
        )


def test_feature_importances_are_normalized_and_sorted_descending(spark, large):
    importances = collect_as_pandas(
        prediction.cascade_feature_importance(spark, *large, SMALL_FOREST_SETTINGS)
    )
    for stage in STAGES:
        stage_importances = importances[importances.stage == stage.name].sort_values(
            "place"
        )
        assert sorted(stage_importances.feature) == list(stage.inputs)
        assert (
            stage_importances.importance.is_monotonic_decreasing
            and stage_importances.importance.sum() == pytest.approx(1)
        )
    assert (
        importances[(importances.stage == "0vsRest") & (importances.place <= 15)]
        .feature.str.startswith("avg_canteen_pos")
        .any()
    )
    assert "rate_rank" in set(
        importances[(importances.stage == "1vs23") & (importances.place <= 10)].feature
    )


def test_explanations_report_student_feature_values_for_exit_stage(
    spark, campus, campus_work
):
    explanations = collect_as_pandas(
        prediction.prediction_explanations(
            spark, campus, campus_work, SMALL_FOREST_SETTINGS, reasons=3
        )
    ).sort_values("place")
    features = f"SELECT id AS studentid, feature, coalesce(value, 0) AS value FROM {FEATURE_MATRIX_LONG} WHERE split = 'test'"
    features = run_sql(
        campus, f"{features} UNION ALL SELECT id, 'id', id FROM student_test"
    ).to_pandas()
    assert (
        len(explanations)
        == len(explanations.merge(features))
        == 3 * features.studentid.nunique()
    )
    assert (
        explanations.contribution.abs()
        .groupby(explanations.studentid)
        .is_monotonic_decreasing.all()
    )
    assert set(zip(explanations.subsidy, explanations.stage)) == {
        (0, "0vsRest"),
        (1000, "1vs23"),
        (1500, "2vs3"),
        (2000, "2vs3"),
    }
    assert explanations.groupby("stage").baseline.std().max() < 1e-9


def check_stage(predictions, labels, tier, min_auc):
    expected = [(key, money > tier) for key, money in labels.items() if money >= tier]
    assert sorted(zip(predictions.id, predictions.label)) == sorted(expected)
    assert (predictions.vote == (predictions.probability > 0.5)).all()
    negative_scores, positive_scores = (
        predictions.probability[predictions.label == label].to_numpy()
        for label in (0, 1)
    )
    assert min_auc < (positive_scores[:, None] > negative_scores).mean() < 0.95
