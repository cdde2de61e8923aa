import random
from fractions import Fraction

import numpy as np
import pytest

from tests.support import table_to_tuples, run_sql, write_inputs
from tierforge.campus import TIERS
from tierforge.operators.metrics import (
    area_under_roc,
    confusion_counts,
    compute_f1_metrics,
)
from tierforge.plans.submissions import macro_f1_uncertainty
from tierforge.plans.submissions_sql import LABELLED_PREDICTIONS
from tierforge.plans.votes import cascade_threshold_search
from tierforge.plans.votes_sql import STUDENT_VOTES
from tierforge.session import create_local_df


def compute_f1_measures(spark, y_true, y_pred):
    pairs_df = create_local_df(spark, zip(y_true, y_pred), "money int, subsidy int")
    return (
        compute_f1_metrics(
            confusion_counts(pairs_df, [], "money", "subsidy"), [], TIERS
        )
        .first()
        .asDict()
    )


def reference_weighted_f1(y_true, y_pred, weights):
    weighted_sum = 0
    for tier in TIERS[1:]:
        n_true = int(weights[y_true == tier].sum())
        n_predicted = int(weights[y_pred == tier].sum())
        weighted_sum += Fraction(
            2 * n_true * int(weights[(y_true == tier) & (y_pred == tier)].sum()),
            n_true + n_predicted or 1,
        )
    return weighted_sum / int(weights.sum())


def test_f1_metrics_match_hand_computed_values(spark):
    metrics = compute_f1_measures(
        spark,
        [0, 0, 0, 0, 1000, 1000, 1500, 2000],
        [0, 0, 0, 1000, 1000, 1500, 1500, 2000],
    )
    expected = {
        "label0": 6 / 7,
        "label123": 8 / 9,
        "label1": 1 / 2,
        "label2": 2 / 3,
        "label3": 1,
        "macro_f1": 1 / 3,
    }
    assert metrics == pytest.approx({"n_pairs": 8} | expected)


def test_absent_classes_score_zero_and_perfect_macro_f1_equals_subsidized_fraction(
    spark,
):
    metrics = compute_f1_measures(spark, [0, 0, 0, 1000], [0, 0, 0, 1000])
    assert (metrics["label2"], metrics["label3"], metrics["macro_f1"]) == (0, 0, 0.25)


def test_auc_equals_fraction_of_concordant_pairs(spark, many_partitions):
    rng = random.Random(3)
    rows = [
        ("mixed", rng.randrange(20) + 3.0 * label, label) for label in [0, 0, 1] * 60
    ] + [("one class", 1.0, 1)]
    negatives, positives = (
        [score for _, score, label in rows[:-1] if label == target_label]
        for target_label in (0, 1)
    )
    expected = np.mean(
        [
            (positive > negative) + (positive == negative) / 2
            for negative in negatives
            for positive in positives
        ]
    )
    auc_df = area_under_roc(
        create_local_df(spark, rows, "run string, score double, label int"),
        ["run"],
        "score",
        "label",
    )
    assert sorted(table_to_tuples(auc_df)) == [
        ("mixed", 180, pytest.approx(expected)),
        ("one class", 1, None),
    ]


def test_standard_error_matches_bootstrap(spark, campus):
    pairs = run_sql(campus, f"FROM {LABELLED_PREDICTIONS}").to_pandas()
    rng = np.random.default_rng(0)
    estimates = table_to_tuples(macro_f1_uncertainty(spark, campus))
    assert len(estimates) == pairs.run_date.nunique()
    for run_date, n_students, macro_f1, std_error in estimates:
        run_pairs = pairs[pairs.run_date == run_date]
        students, student_indices = np.unique(run_pairs.studentid, return_inverse=True)
        y_true, y_pred = run_pairs.money.to_numpy(), run_pairs.subsidy.to_numpy()
        resamples = rng.multinomial(
            len(students), [1 / len(students)] * len(students), size=1500
        )
        assert n_students == len(students)
        assert macro_f1 == pytest.approx(
            float(reference_weighted_f1(y_true, y_pred, np.ones(len(run_pairs))))
        )
        bootstrap_scores = [
            float(reference_weighted_f1(y_true, y_pred, counts[student_indices]))
            for counts in resamples
        ]
        assert std_error == pytest.approx(np.std(bootstrap_scores), rel=0.08)


def test_threshold_search_matches_row_level_reference(spark, awkward_campus):
    students_sql = f"SELECT money, a, b, c FROM {STUDENT_VOTES} JOIN subsidy_train ON id = studentid WHERE a + b + c >= 0"
    y_true, *votes = np.array(table_to_tuples(run_sql(awkward_campus, students_sql))).T

    def score(thresholds):
        y_pred = np.select(
            [
                stage_votes <= threshold
                for stage_votes, threshold in zip(votes, thresholds)
            ],
            TIERS[:-1],
            TIERS[-1],
        )
        return reference_weighted_f1(y_true, y_pred, np.ones(len(y_true)))

    history = [[250, 250, 250]]
    while len(history) < 2 or history[-1] != history[-2]:
        best = history[-1]
        for stage in range(3):
            best = max(
                [
                    best,
                    *[
                        [*best[:stage], threshold, *best[stage + 1 :]]
                        for threshold in range(0, 501, 10)
                    ],
                ],
                key=score,
            )
        history.append(best)
    expected = [
        (iteration, *thresholds, float(score(thresholds)))
        for iteration, thresholds in enumerate(history)
    ]
    assert table_to_tuples(cascade_threshold_search(spark, awkward_campus)) == expected


def test_threshold_search_keeps_majority_thresholds_without_eligible_students(
    spark, tmp_path
):
    data_dir = write_inputs(
        tmp_path, {"stage_votes": [(1, "0vsRest", 300)], "subsidy_train": [(1, 1000)]}
    )
    assert table_to_tuples(cascade_threshold_search(spark, data_dir)) == [
        (0, 250, 250, 250, 0),
        (1, 250, 250, 250, 0),
    ]
