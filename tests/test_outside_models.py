"""Behavioural tests for reports on external models, checking outcomes rather than reimplementing the formulas."""

import random

import pytest

from tests.support import read_csv_folder, write_inputs
from tierforge.plans.submissions import submission_vote_export
from tierforge.plans.votes import stage_vote_calibration


def test_line_numbers_match_exported_csv_rows(spark, campus, tmp_path, many_partitions):
    rows = submission_vote_export(spark, campus, str(tmp_path)).collect()
    exports = {
        run_date: read_csv_folder(f"{tmp_path}/submission_exports/{run_date}")
        for run_date in {row.run_date for row in rows}
    }
    assert sum(map(len, exports.values())) == len(rows)
    for row in rows:
        assert exports[row.run_date][row.line_no - 1] == {
            "studentid": str(row.studentid),
            "subsidy": str(row.subsidy),
        }


def test_calibration_recovers_true_probabilities_from_balanced_forest_votes(
    spark, tmp_path
):
    # With class densities 2p and 2(1 - p), a vote share p is exactly the probability of a subsidy under equal priors.
    rng = random.Random(1)
    labels = [rng.random() < 0.15 for _ in range(40_000)]
    vote_shares = [
        rng.betavariate(1 + has_subsidy, 2 - has_subsidy) for has_subsidy in labels
    ]
    tables = {
        "stage_votes": [
            (key, "0vsRest", round(500 * share))
            for key, share in enumerate(vote_shares)
        ],
        "subsidy_train": [
            (key, 1000 * has_subsidy) for key, has_subsidy in enumerate(labels)
        ],
    }
    bins = stage_vote_calibration(spark, write_inputs(tmp_path, tables)).collect()
    assert [row.corrected_share for row in bins] == pytest.approx(
        [row.observed_share for row in bins], abs=0.03
    )
    assert (
        len(bins) == 10
        and max(row.vote_share - row.observed_share for row in bins) > 0.35
    )
