"""Tests for the forest and cascade models on synthetic data with a known signal and non-campus columns and tiers."""

import numpy as np
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from tests.support import get_query_plan, table_to_tuples
from tierforge.functions.stages import Stage
from tierforge.models.cascade import Cascade, CascadeStore
from tierforge.models.forest import BalancedForest, ForestSettings, MissingClassError

STAGES = (
    Stage("free or not", 1, ("noise", "usage")),
    Stage("basic or more", 5, ("flat", "seats")),
)
CASCADE = Cascade(
    STAGES,
    top_tier=9,
    tier="plan",
    key="account",
    settings=ForestSettings(trees=15, max_depth=5),
)


@pytest.fixture(scope="module")
def accounts(spark):
    return (
        spark.range(3000)
        .selectExpr(
            "id AS account",
            "nullif(pmod(hash(id, 1), 100), 3) AS usage",
            "CAST(pmod(hash(id, 2), 100) AS DECIMAL(18, 2)) AS seats",
            "IF(id % 50 = 0, double('NaN'), hash(id, 3)) AS noise",
            "7 AS flat",
        )
        .selectExpr(
            "*",
            "CASE WHEN usage >= 80 AND seats >= 70 THEN 9 WHEN usage >= 80 THEN 5 ELSE 1 END AS plan",
        )
    )


@pytest.fixture(scope="module")
def model(accounts):
    return CASCADE.fit(accounts.filter("account < 2000"))


def test_cascade_has_high_recall_for_every_tier_on_held_out_rows(accounts, model):
    scored_df = model.transform(accounts.filter("account >= 2000"))
    recalls = dict(
        table_to_tuples(
            scored_df.groupBy("plan").agg(F.expr("avg(int(prediction = plan))"))
        )
    )
    assert set(recalls) == {1, 5, 9} and min(recalls.values()) > 0.85


def test_stages_are_trained_on_balanced_ground_truth_tiers(accounts, model):
    tier_counts = dict(
        table_to_tuples(accounts.filter("account < 2000").groupBy("plan").count())
    )
    n_paying = tier_counts[5] + tier_counts[9]
    expected = [
        (tier_counts[1], n_paying),
        (n_paying, n_paying),
        (tier_counts[5], tier_counts[9]),
        (tier_counts[9], tier_counts[9]),
    ]
    assert [row[2:] for row in model.class_counts()] == expected
    assert model.forests[1].importances() == [("seats", 1), ("flat", 0)]


@pytest.mark.parametrize(
    "condition", ["true", "usage < 10"], ids=["all", "nobody passes the first stage"]
)
def test_route_matches_transform_predictions(accounts, model, condition):
    df = accounts.filter(condition)
    columns = ["account", "prediction", "last_stage"]
    routed_df = model.route(df, ["account"]).select(columns)
    assert sorted(table_to_tuples(routed_df)) == sorted(
        table_to_tuples(model.transform(df).select(columns))
    )


def test_model_is_independent_of_input_partitioning(accounts, model):
    refitted_model = CASCADE.fit(accounts.filter("account < 2000").repartition(3))
    assert table_to_tuples(
        refitted_model.transform(accounts).drop("noise")
    ) == table_to_tuples(model.transform(accounts).drop("noise"))


def test_cascade_save_and_load_preserves_predictions(spark, tmp_path, accounts, model):
    assert not CascadeStore(spark, str(tmp_path)).exists()
    CascadeStore(spark, str(tmp_path)).save(model)
    loaded_model = CascadeStore(spark, str(tmp_path)).load()
    assert (loaded_model.stages, loaded_model.class_counts()) == (
        STAGES,
        model.class_counts(),
    )
    assert table_to_tuples(
        loaded_model.transform(accounts).drop("noise")
    ) == table_to_tuples(model.transform(accounts).drop("noise"))
    with pytest.raises(ValueError, match="lack feature columns.*seats"):
        loaded_model.transform(accounts.drop("seats"))


def test_max_class_rows_caps_class_counts_and_tree_size(accounts):
    settings = ForestSettings(trees=5, max_class_rows=12)
    capped_model = Cascade(
        STAGES, top_tier=9, tier="plan", key="account", settings=settings
    ).fit(accounts)
    assert all(
        n_before > n_after == 12
        for _, _, n_before, n_after in capped_model.class_counts()
    )
    assert all(
        depth < n_leaves <= 24
        for forest in capped_model.forests
        for depth, n_leaves in forest.tree_sizes()
    )


def test_multiclass_forest_averages_subforest_probabilities(accounts, monkeypatch):
    monkeypatch.setattr("tierforge.models.forest._WORK_PER_GROVE", 1000)
    estimator = BalancedForest(
        "plans", ("seats", "usage"), "plan div 4", 3, "account", ForestSettings(trees=3)
    )
    labels, probabilities = zip(
        *table_to_tuples(
            estimator.fit(accounts).transform(accounts).select("plan", "probabilities")
        )
    )
    assert np.sum(probabilities, axis=1) == pytest.approx(1)
    assert np.mean(np.argmax(probabilities, axis=1) == np.array(labels) // 4) > 0.9


def test_fit_raises_when_stage_is_missing_a_class(accounts):
    with pytest.raises(MissingClassError, match="basic or more"):
        CASCADE.fit(accounts.filter("plan != 9"))


def test_fit_raises_on_unknown_tier(accounts):
    with pytest.raises(ValueError, match="other than"):
        CASCADE.fit(accounts.withColumn("plan", F.expr("IF(account = 0, 6, plan)")))


def test_stages_are_binned_in_one_pass_and_match_standalone_fits(accounts, calls_of):
    apply_in_arrow_calls = calls_of(GroupedData, "applyInArrow")
    fitted_model = CASCADE.fit(accounts)
    assert len(apply_in_arrow_calls) == 1
    for stage, forest in zip(STAGES, fitted_model.forests):
        assert forest.groves == CASCADE.stage_forest(stage).fit(accounts).groves


def test_all_stages_are_scored_by_single_arrow_udf(accounts, model, calls_of):
    udf_calls = calls_of(F, "arrow_udf")
    scored_df = model.transform(accounts)
    assert len(udf_calls) == get_query_plan(scored_df).count("ArrowEvalPython") == 1
    for stage, forest in zip(STAGES, model.forests):
        standalone_df = forest.transform(accounts).selectExpr("probabilities[1]")
        assert table_to_tuples(scored_df.select(f"p_{stage.name}")) == table_to_tuples(
            standalone_df
        )


def test_samples_with_extra_features_produce_same_forests(accounts, model):
    stages = [
        Stage(stage.name, stage.tier, ("usage", "seats", "noise", "flat"))
        for stage in STAGES
    ]
    samples = Cascade(stages, 9, "plan", "account", CASCADE.settings).samples(
        accounts.filter("account < 2000")
    )
    for actual_forest, expected_forest in zip(
        CASCADE.fit_samples(samples).forests, model.forests, strict=True
    ):
        assert actual_forest.groves == expected_forest.groves


def test_forest_is_fetched_incrementally_without_collect(
    accounts, calls_of, monkeypatch
):
    monkeypatch.setattr("tierforge.models.forest._WORK_PER_GROVE", 1)
    collect_calls = calls_of(type(accounts), "collect")
    forest = CASCADE.stage_forest(STAGES[0]).fit(accounts)
    assert [subforest.getNumTrees for subforest in forest.groves] == [1] * 15
    assert not any("trees" in df.columns for (df,) in collect_calls)
