"""Jobs that fit the cascade on the labelled students and predict subsidy tiers for the unlabelled ones."""

import datetime
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tierforge.campus import (
    EXPECTED_COUNTS,
    MATRIX_FEATURES,
    STAGE_PATTERNS,
    STAGES,
    TIERS,
    StagePatterns,
    build_stages,
)
from tierforge.functions.sql_text import literal, sql_literals
from tierforge.models.attribution import with_contributions
from tierforge.models.cascade import (
    Cascade,
    CascadeModel,
    CascadeStore,
    probability_column,
)
from tierforge.models.forest import ForestSettings, model_rows
from tierforge.operators.quotas import assign_by_quota
from tierforge.plans.ingest import load_text_inputs, unpack_raw_lines
from tierforge.plans.store import FeatureStore
from tierforge.session import (
    checkpoint,
    parallel_map,
    run_concurrently,
    create_local_df,
    resolve_work_dir,
)
from tierforge.sources.csv_tables import export_tiers
from tierforge.sources.reports import report
from tierforge.sources.students import CampusInputs, VersionedSource
from tierforge.sources.tables import VersionedTable, compute_version_tag

# Two null-filled model inputs, returned alongside the predictions for spot checks.
TOTAL_SPEND_EXPR = "CAST(coalesce(sum_all_pos, 0) AS DECIMAL(28, 2)) AS sum_all_pos"
RATE_RANK_EXPR = "coalesce(rate_rank, 0) AS rate_rank"


def build_subsidy_cascade(
    settings: ForestSettings = ForestSettings(),
    patterns: StagePatterns = STAGE_PATTERNS,
) -> Cascade:
    """Build the cascade of three binary classifiers: subsidy > 0, > 1000 and > 1500."""
    return Cascade(
        build_stages(patterns), top_tier=TIERS[-1], tier="money", settings=settings
    )


def predict_and_export(
    store: FeatureStore,
    run_date: datetime.date | None = None,
    settings: ForestSettings = ForestSettings(),
    patterns: StagePatterns = STAGE_PATTERNS,
) -> DataFrame:
    """Predict and store a tier for every unlabelled student, then export under ``run_date`` (default: today).

    Existing predictions for the same inputs and settings are exported without refitting.
    """
    spark = store.spark
    work_dir = store.work_dir
    cascade = build_subsidy_cascade(settings, patterns)

    def fit_predict() -> DataFrame:
        model = cascade.fit(store.train())
        report_class_counts(spark, model, work_dir)
        return model.route(store.test(), ["id"]).selectExpr(
            "id AS studentid", "prediction AS subsidy"
        )

    version_tag = compute_version_tag(store.version(), settings, cascade.stages)
    predictions = VersionedTable(spark, f"{work_dir}/predictions").ensure(
        version_tag, fit_predict
    )
    report_tier_counts(predictions, "subsidy", work_dir)
    export_tiers(predictions, f"{work_dir}/exports", run_date or datetime.date.today())
    return predictions


def report_class_counts(
    spark: SparkSession, model: CascadeModel, work_dir: str, name: str = "class_counts"
) -> None:
    schema = "stage string, label int, n_before bigint, n_after bigint"
    report(create_local_df(spark, model.class_counts(), schema), work_dir, name)


def report_tier_counts(
    predictions: DataFrame, tier_col: str, work_dir: str, name: str = "tier_counts"
) -> None:
    """Report the predicted student count per tier, alongside the expected count for a typical cohort."""
    predicted_counts = dict(predictions.groupBy(tier_col).count().collect())
    rows = [
        (tier, predicted_counts.get(tier, 0), expected)
        for tier, expected in EXPECTED_COUNTS.items()
    ]
    schema = "subsidy int, n_predicted bigint, n_typical bigint"
    report(create_local_df(predictions.sparkSession, rows, schema), work_dir, name)


def subsidy_predict_export(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: datetime.date | None = None,
    settings: ForestSettings = ForestSettings(),
    patterns: StagePatterns = STAGE_PATTERNS,
) -> DataFrame:
    """The whole prediction job: features if they are not stored yet, then the cascade, then the dated export.

    With card and score features in the work folder, the two student lists are all that the input folder needs.
    """
    return predict_and_export(
        FeatureStore.open(spark, data_dir, work_dir), run_date, settings, patterns
    )


def predict_from_stored_features(
    spark: SparkSession,
    roster_dir: str,
    work_dir: str,
    run_date: datetime.date | None = None,
    settings: ForestSettings = ForestSettings(),
) -> tuple[FeatureStore, DataFrame]:
    """Rebuild bins and ranks for the rosters in ``roster_dir`` and predict, without reading the ledger or scores."""
    store = FeatureStore.open(spark, roster_dir, work_dir, "labelled", "unlabelled")
    return store, predict_and_export(store, run_date, settings)


def new_roster_to_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: datetime.date | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Precompute features without the unlabelled roster, then load that roster and export its predictions.

    Returns one row per student on either roster, including the previous bin and rank, which the new roster may change.
    """
    initial_inputs = CampusInputs.read(spark, data_dir, "ledger", "scores", "labelled")
    empty_roster = VersionedSource(
        initial_inputs.labelled.rows.select("id").limit(0), "no list"
    )
    initial_store = FeatureStore(
        spark, replace(initial_inputs, unlabelled=empty_roster), work_dir
    )

    def snapshot_initial_features() -> DataFrame:
        tables = initial_store.tables()
        features_df = tables["id"].join(tables["ranking"], "id")
        return features_df.selectExpr(
            "id", "id_10 AS old_id_10", "sum_all_pos_ranking AS old_sum_all_pos_ranking"
        )

    before_df = initial_store.table("before_roster").ensure(
        initial_store.version(), snapshot_initial_features
    )
    store, predictions = predict_from_stored_features(
        spark, data_dir, initial_store.work_dir, run_date, settings
    )
    after_df = store.matrix().selectExpr(
        "id", TOTAL_SPEND_EXPR, RATE_RANK_EXPR, "id_10", "sum_all_pos_ranking"
    )
    joined_df = (
        after_df.distinct()
        .join(predictions.withColumnRenamed("studentid", "id"), "id", "left")
        .join(before_df, "id", "left")
    )
    return joined_df.selectExpr("id", "subsidy", "* EXCEPT (id, subsidy)")


def text_files_to_predictions(
    spark: SparkSession,
    text_dir: str,
    work_dir: str | None = None,
    run_date: datetime.date | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the pipeline end to end, from the six text files to the dated export. A rerun skips completed steps.

    Each prediction includes one model input from every feature family, for spot checks.
    """
    work_dir = resolve_work_dir(spark, work_dir)
    store = FeatureStore(spark, load_text_inputs(spark, text_dir, work_dir), work_dir)
    spot_check_df = store.test().selectExpr(
        "id AS studentid",
        TOTAL_SPEND_EXPR,
        RATE_RANK_EXPR,
        "id_5",
        "sum_all_pos_ranking",
    )
    return predict_and_export(store, run_date, settings).join(
        spot_check_df, "studentid"
    )


def raw_files_to_predictions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    run_date: datetime.date | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Unpack the ``raw_lines`` table into the six text files and run the prediction pipeline on them."""
    work_dir = resolve_work_dir(spark, work_dir)
    return text_files_to_predictions(
        spark, unpack_raw_lines(spark, data_dir, work_dir), work_dir, run_date, settings
    )


def subsidy_budget_assign(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    tier_shares: Mapping[int, int] = EXPECTED_COUNTS,
) -> DataFrame:
    """Assign tiers to the unlabelled students under a fixed budget, prioritized by the cascade's probabilities.

    Majority voting with class-balanced forests subsidizes about twice as many students as in a typical cohort.
    This job instead fills the tiers in proportion to ``tier_shares``; ``claim_position`` gives the waiting list order.
    """
    store = FeatureStore.open(spark, data_dir, work_dir)
    scored_df = (
        build_subsidy_cascade(settings).fit(store.train()).transform(store.test())
    )
    assignments = assign_by_quota(
        scored_df, "id", [probability_column(stage) for stage in STAGES], tier_shares
    )
    return assignments.selectExpr(
        "id AS studentid", "claim_position", "tier AS subsidy"
    )


def cascade_model_save_score(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit, save and reload the cascade, then score the unlabelled students, including each stage's probability.

    ``subsidy_before_save`` is the in-memory model's prediction, for verifying that the save/load round trip is lossless.
    """
    store = FeatureStore.open(spark, data_dir, work_dir)
    model = build_subsidy_cascade(settings).fit(store.train())
    model_store = CascadeStore(spark, f"{store.work_dir}/cascade")

    def score_with_reloaded_model() -> DataFrame:
        model_store.save(model)
        scored_df = model_store.load().transform(store.test())
        return checkpoint(
            scored_df.selectExpr(
                "id", *map(probability_column, STAGES), "prediction AS subsidy"
            )
        )

    def score_with_fitted_model() -> DataFrame:
        return model.route(store.test(), ["id"]).selectExpr(
            "id", "prediction AS subsidy_before_save"
        )

    after_save_df, before_save_df = run_concurrently(
        spark, score_with_reloaded_model, score_with_fitted_model
    )
    return after_save_df.join(before_save_df, "id").withColumnRenamed("id", "studentid")


def cascade_feature_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the impurity-based feature importances and their ranks for each fitted stage."""
    model = build_subsidy_cascade(settings).fit(
        FeatureStore.open(spark, data_dir, work_dir).train()
    )
    rows = [
        (stage.name, feature, importance, rank)
        for stage, forest in zip(model.stages, model.forests)
        for rank, (feature, importance) in enumerate(forest.importances(), start=1)
    ]
    return create_local_df(
        spark, rows, "stage string, feature string, importance double, place int"
    )


def cascade_tree_audit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each tree's depth and leaf count, with its stage's training sample size and training accuracy."""
    train_df = FeatureStore.open(spark, data_dir, work_dir).train()
    cascade = build_subsidy_cascade(settings)
    samples = cascade.samples(train_df)
    model = cascade.fit_samples(samples)

    def audit_stage(index: int) -> list[tuple]:
        stage = model.stages[index]
        forest = model.forests[index]
        scored_df = forest.transform(train_df.filter(samples[index].draw.kept))
        is_correct = f"int(probabilities[1] > 0.5) = {stage.label('money')}"
        train_metrics = scored_df.selectExpr(
            "count(*)", f"avg(int({is_correct}))"
        ).first()
        return [
            (stage.name, tree_no, *size, *train_metrics)
            for tree_no, size in enumerate(forest.tree_sizes(), start=1)
        ]

    rows = [
        row
        for stage_rows in parallel_map(spark, audit_stage, range(len(model.stages)))
        for row in stage_rows
    ]
    schema = "stage string, tree_no int, depth int, n_leaves bigint, n_sample bigint, sample_accuracy double"
    return create_local_df(spark, rows, schema)


def prediction_explanations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    reasons: int = 5,
) -> DataFrame:
    """Return the top feature contributions in the stage that decided each student's tier, for use in appeals.

    A positive ``contribution`` favours the higher tier. The stage's ``baseline`` plus the contributions of all its
    features equals the student's ``probability``; ``place`` ranks the top ``reasons`` contributions by absolute value.
    """
    store = FeatureStore.open(spark, data_dir, work_dir)
    model = build_subsidy_cascade(settings).fit(store.train())
    predictions = model.route(
        model_rows(store.test(), ["id"], MATRIX_FEATURES), ["id", *MATRIX_FEATURES]
    )

    def explain_stage(index: int) -> DataFrame:
        stage = model.stages[index]
        return (
            with_contributions(
                predictions.filter(f"last_stage = {literal(stage.name)}"),
                model.forests[index],
                reasons,
            )
            .selectExpr(
                "id AS studentid",
                "prediction AS subsidy",
                "last_stage AS stage",
                "probability",
                "probability - aggregate(contributions, 0D, (sum, part) -> sum + part) AS baseline",
                "values",
                "contributions",
                "strongest",
            )
            .selectExpr("*", "posexplode_outer(strongest) AS (rank, at)")
            .selectExpr(
                "* EXCEPT (values, contributions, strongest, rank, at)",
                "rank + 1 AS place",
                f"array({sql_literals(stage.inputs)})[at] AS feature",
                "values[at] AS value",
                "contributions[at] AS contribution",
            )
        )

    return reduce(
        DataFrame.union, parallel_map(spark, explain_stage, range(len(model.stages)))
    )
