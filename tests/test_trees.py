"""Tests for decision tree split correctness and the resource usage of forest training."""

import tracemalloc

import numpy as np
import pytest

from tierforge.models.forest import BalancedForest, ForestSettings
from tierforge.models.trees import Tree, bin_codes, grow_tree


def weighted_gini_impurity(labels, weights):
    return weights.sum() - np.square(np.bincount(labels, weights)).sum() / weights.sum()


@pytest.mark.parametrize("n_classes, min_leaf", [(2, 1), (4, 1), (3, 130)])
def test_split_minimises_gini_impurity_subject_to_min_leaf_size(n_classes, min_leaf):
    rng = np.random.default_rng(n_classes)
    codes = rng.integers(32, size=(1, 400)).astype(np.uint8)
    labels = rng.integers(n_classes, size=400)
    weights = np.bincount(
        np.random.default_rng(7).integers(400, size=400), minlength=400
    )
    candidate_splits = [
        left
        for threshold in range(32)
        if min_leaf <= weights[left := codes[0] <= threshold].sum() <= 400 - min_leaf
    ]
    best_split = min(
        candidate_splits,
        key=lambda left: sum(
            weighted_gini_impurity(labels[mask], weights[mask])
            for mask in (left, ~left)
        ),
    )
    serialized_tree, size, _ = grow_tree(
        codes, labels, np.random.default_rng(7), 1, min_leaf
    )
    assert size == (1, 2)
    for mask in (best_split, ~best_split):
        expected_probabilities = (
            np.bincount(labels[mask], weights[mask], n_classes) / weights[mask].sum()
        )
        assert (
            Tree(serialized_tree).probabilities(codes).T[mask] == expected_probabilities
        ).all()


def test_fully_grown_tree_fits_bootstrap_sample_and_serializes_compactly():
    rng = np.random.default_rng(0)
    codes = rng.integers(32, size=(60, 3000)).astype(np.uint8)
    labels = (codes[:20].sum(0) + rng.normal(0, 15, 3000) > 310).astype(int)
    serialized_tree, (depth, n_leaves), importances = grow_tree(
        codes, labels, np.random.default_rng(7), 30, 1
    )
    bootstrap_indices = np.random.default_rng(7).integers(3000, size=3000)
    assert (
        Tree(serialized_tree).probabilities(codes)[1, bootstrap_indices]
        == labels[bootstrap_indices]
    ).all()
    assert depth > 10 and len(serialized_tree) < 6 * (2 * n_leaves - 1)
    assert (
        importances.sum() == pytest.approx(1)
        and importances[:20].mean() > 2 * importances[20:].mean()
    )


def test_spark_job_count_is_independent_of_tree_depth(spark):
    df = spark.range(600).selectExpr(
        "id", "id % 2 AS label", "hash(id, 1) AS x", "hash(id, 2) AS y"
    )
    context, job_counts = spark.sparkContext, []
    for depth in (1, 12):
        context.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        settings = ForestSettings(trees=4, max_depth=depth)
        model = BalancedForest("noise", ("x", "y"), "label", settings=settings).fit(df)
        context.setLocalProperty("spark.jobGroup.id", None)
        assert (
            model.transform(df).filter("probabilities[1] BETWEEN 0 AND 1").count()
            == 600
        )
        assert max(model.tree_sizes())[0] == depth
        job_counts.append(
            len(context.statusTracker().getJobIdsForGroup(f"depth {depth}"))
        )
    assert job_counts[0] == job_counts[1]


def test_chunked_histograms_bound_memory_without_changing_splits(monkeypatch):
    rng = np.random.default_rng(0)
    codes = rng.integers(32, size=(50_000, 400), dtype=np.uint8).T
    labels = rng.integers(2, size=50_000)
    tracemalloc.start()
    serialized_tree = grow_tree(codes, labels, np.random.default_rng(7), 3, 1)[0]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 80 * len(labels)
    monkeypatch.setattr("tierforge.models.trees._CELLS_AT_ONCE", 999)
    assert (
        grow_tree(codes, labels, np.random.default_rng(7), 3, 1)[0] == serialized_tree
    )


@pytest.mark.parametrize("bins", [2, 256, 300])
def test_predicts_from_contiguous_bin_codes_of_any_integer_width(bins):
    rng = np.random.default_rng(bins)
    values = rng.integers(bins, size=(400, 300))
    labels = rng.integers(2, size=300)
    codes = bin_codes(values, [np.arange(bins - 1)] * len(values))
    assert (codes == values).all() and np.shares_memory(codes, codes.T.ravel())
    bootstrap_indices = np.random.default_rng(7).integers(300, size=300)
    tree = Tree(grow_tree(codes, labels, np.random.default_rng(7), 300, 1)[0])
    assert (
        tree.probabilities(codes)[1, bootstrap_indices] == labels[bootstrap_indices]
    ).all()
