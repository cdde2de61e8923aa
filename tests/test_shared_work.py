"""Tests that jobs training several forests compute shared steps once without changing the resulting models."""

import pytest

from tests.support import table_to_tuples
from tierforge.campus import MATRIX_FEATURES, STAGES
from tierforge.models import forest
from tierforge.models.forest import ForestSettings
from tierforge.plans import prediction
from tierforge.plans.store import FeatureStore
from tierforge.session import checkpoint_to_parquet
from tierforge.sources.students import CampusInputs

SMALL_FOREST_SETTINGS = ForestSettings(trees=3)


@pytest.fixture(scope="module")
def matrix(spark):
    """Return a feature matrix of 240 labelled and 60 unlabelled students with pseudorandom feature values."""
    column_types = {
        name: "DECIMAL(29, 2)" if name.startswith("sum_") else "DOUBLE"
        for name in MATRIX_FEATURES
    }
    feature_exprs = [
        f"CAST(hash(id, '{name}') % 999 / 100 AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    ]
    label_and_split_exprs = (
        "array(0, 0, 0, 0, 0, 1000, 1500, 2000)[id % 8] AS money",
        "IF(id < 240, 'train', 'test') AS split",
    )
    return checkpoint_to_parquet(
        spark.range(0, 300, numPartitions=2).selectExpr(
            "id", *label_and_split_exprs, *feature_exprs
        )
    )


@pytest.fixture
def store(spark, matrix, tmp_path, monkeypatch):
    """Patch ``FeatureStore.open`` so that every job gets a stub store containing only the feature matrix."""
    stub_store = FeatureStore(spark, CampusInputs(), str(tmp_path))
    monkeypatch.setattr(stub_store, "matrix", lambda: matrix)
    monkeypatch.setattr(FeatureStore, "open", lambda *_: stub_store)
    return stub_store


def test_tree_audit_scores_training_samples_without_resampling(spark, store, calls_of):
    sampling_calls = calls_of(forest, "balanced_draw")
    sample_sizes = dict(
        table_to_tuples(
            prediction.cascade_tree_audit(
                spark, "", settings=SMALL_FOREST_SETTINGS
            ).select("stage", "n_sample")
        )
    )
    assert sample_sizes == {"0vsRest": 180, "1vs23": 60, "2vs3": 60} and len(
        sampling_calls
    ) == len(STAGES)
