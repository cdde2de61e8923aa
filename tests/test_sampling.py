import statistics
from collections import Counter

import pytest

from tests.support import table_to_tuples
from tierforge.operators.sampling import (
    assign_stratified_folds,
    balanced_draw,
    random_hash_expr,
)
from tierforge.plans.training_sets import (
    stage_class_counts,
    stage_undersample,
    stratified_folds,
)


@pytest.mark.parametrize("ratio", [1, 3, 100])
def test_sample_keeps_lowest_hashes_per_class(spark, ratio):
    df = spark.range(20_000).selectExpr(
        "id", "CASE WHEN id % 11 = 0 THEN 0 WHEN id % 11 > 1 THEN 1 END AS label"
    )
    sample = balanced_draw(df, "id", "label", (0, 1), seed=5, ratio=ratio)
    hashed_rows = sorted(
        table_to_tuples(df.selectExpr(random_hash_expr("id", 5), "id", "label"))
    )
    keys_by_class = [
        [key for _, key, label in hashed_rows if label == class_label]
        for class_label in (0, 1)
    ]
    expected = keys_by_class[0] + keys_by_class[1][: ratio * len(keys_by_class[0])]
    assert sorted(key for key, _ in table_to_tuples(df.filter(sample.kept))) == sorted(
        expected
    )
    assert sample.before == {0: len(keys_by_class[0]), 1: len(keys_by_class[1])}
    assert sum(sample.after.values()) == len(expected)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "int(id % 7 = 0) AS label")
    sample = balanced_draw(df, "id", "label", (0, 1), seed=1)
    assert balanced_draw(df.repartition(5), "id", "label", (0, 1), seed=1) == sample
    assert balanced_draw(df, "id", "label", (0, 1), seed=2) != sample
    assert statistics.mean(
        key for key, _ in table_to_tuples(df.filter(sample.kept))
    ) == pytest.approx(1500, abs=100)


def test_sample_is_empty_when_a_class_is_empty(spark):
    df = spark.range(10).selectExpr("id", "0 AS label")
    assert df.filter(balanced_draw(df, "id", "label", (0, 1), seed=1).kept).isEmpty()


def test_duplicate_key_at_sampling_threshold_raises(spark):
    df = spark.range(5).selectExpr("least(id, 1) AS id", "int(id > 0) AS label")
    with pytest.raises(ValueError, match="repeated"):
        balanced_draw(df, "id", "label", (0, 1), seed=1)


def test_stage_sample_sizes_match_reported_counts(spark, awkward_campus):
    flagged_rows = table_to_tuples(stage_undersample(spark, awkward_campus))
    for stage, label, n_before, n_after, _, _ in table_to_tuples(
        stage_class_counts(spark, awkward_campus)
    ):
        flags = [
            is_sampled
            for row_stage, _, row_label, is_sampled in flagged_rows
            if (row_stage, row_label) == (stage, label)
        ]
        assert (flags.count(True), flags.count(False)) == (n_after, n_before - n_after)


def test_folds_split_strata_evenly_regardless_of_partitioning(spark, many_partitions):
    df = spark.range(1001).selectExpr("id", "int(log10(id + 1)) AS stratum")
    assignments = sorted(
        table_to_tuples(assign_stratified_folds(df, "id", "stratum", 3, [4, 9]))
    )
    assert assignments == sorted(
        table_to_tuples(
            assign_stratified_folds(df.repartition(3), "id", "stratum", 3, [4, 9])
        )
    )
    assert [row[:2] for row in assignments] == [
        (repeat, key) for repeat in (1, 2) for key in range(1001)
    ]
    counts = Counter((stratum, fold) for _, _, stratum, fold in assignments)
    for stratum in range(4):
        for folds in ((1, 2, 3), (4, 5, 6)):
            fold_sizes = [counts[stratum, fold] for fold in folds]
            assert max(fold_sizes) - min(fold_sizes) <= 1


def test_fold_assignments_are_independent_across_repeats(spark, campus):
    assignments = table_to_tuples(stratified_folds(spark, campus))
    fold_1, fold_3, fold_5 = (
        {key for _, key, _, fold in assignments if fold == target_fold}
        for target_fold in (1, 3, 5)
    )
    for left, right in ((fold_1, fold_3), (fold_1, fold_5), (fold_3, fold_5)):
        assert len(left & right) / len(left) == pytest.approx(0.5, abs=0.07)
