"""Streaming scoring: predict student tiers with the cascade and evaluate external predictions against labels."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import MATRIX_FEATURES, TIERS
from tierforge.models.forest import ForestSettings
from tierforge.operators.lookup import semi_join, semi_join_ids
from tierforge.operators.metrics import weighted_f1_expr
from tierforge.plans.serving import ServedCascade
from tierforge.plans.store import FeatureStore
from tierforge.plans.submissions import PREDICTION_KEY, join_predictions_with_labels
from tierforge.session import checkpoint, resolve_work_dir
from tierforge.sources.inputs import read_input, stream_input
from tierforge.sources.students import CampusInputs
from tierforge.sources.tables import VersionedTable
from tierforge.streaming.running import for_each_batch

_PREDICTION_UPSERT_SCHEMA = (
    "fold int, studentid bigint, money int, subsidy int, replaces int, run_date date"
)
_CONFUSION_SCHEMA = "run_date date, truth int, guess int, n_pairs bigint"
_SCORE_SCHEMA = "run_date date, n_pairs bigint, n_correct bigint, macro_f1 double"


def stream_submission_scores(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each run's score as its predictions arrive.

    A higher tier for the same student and fold replaces the earlier prediction. The run's confusion matrix is
    updated by decrementing the old cell and incrementing the new one, so no other predictions are recounted.
    """
    stream_dir = f"{resolve_work_dir(spark, work_dir)}/streams/submission_scores"
    labels_df = read_input(spark, data_dir, "subsidy_train")
    predictions_table = VersionedTable(
        spark,
        f"{stream_dir}/guesses",
        _PREDICTION_UPSERT_SCHEMA,
        partition_by=["run_date"],
    )
    confusion_table = VersionedTable(
        spark, f"{stream_dir}/confusion", _CONFUSION_SCHEMA
    )
    scores_table = VersionedTable(spark, f"{stream_dir}/scores", _SCORE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        if batch_tag not in predictions_table.tags():
            predictions_table.compact()
        if batch_tag not in confusion_table.tags():
            upserts_df = predictions_table.append(
                _get_prediction_upserts(
                    checkpoint(join_predictions_with_labels(batch_df, labels_df)),
                    predictions_table.read(),
                ),
                batch_tag,
            )
            deltas_df = upserts_df.selectExpr(
                "run_date", "money", "stack(2, subsidy, 1L, replaces, -1L)"
            )
            grouped_cells = (
                confusion_table.read()
                .union(deltas_df)
                .filter("guess IS NOT NULL")
                .groupBy("run_date", "truth", "guess")
            )
            confusion_table.replace(
                grouped_cells.agg(F.expr("sum(n_pairs) AS n_pairs")), batch_tag
            )
        run_scores_df = (
            confusion_table.read()
            .groupBy("run_date")
            .agg(
                F.expr("sum(n_pairs) AS n_pairs"),
                F.expr("sum(IF(truth = guess, n_pairs, 0)) AS n_correct"),
                F.expr(f"{weighted_f1_expr(TIERS)} AS macro_f1"),
            )
        )
        scores_table.replace(run_scores_df, batch_tag)

    for_each_batch(
        stream_input(spark, data_dir, "tier_submissions"),
        process_batch,
        stream_dir,
        interval,
    )
    return scores_table.read()


def _get_prediction_upserts(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming predictions that are new or exceed the stored tier, with the previous tier in ``replaces``."""
    run_dates = [
        run_date for (run_date,) in incoming_df.select("run_date").distinct().collect()
    ]
    previous_tiers_df = (
        semi_join(
            stored_df.filter(F.col("run_date").isin(run_dates)),
            incoming_df,
            PREDICTION_KEY,
        )
        .groupBy(*PREDICTION_KEY)
        .agg(F.expr("max(subsidy) AS replaces"))
    )
    upserts_df = incoming_df.join(previous_tiers_df, PREDICTION_KEY, "left").filter(
        "replaces IS NULL OR subsidy > replaces"
    )
    return upserts_df.select(
        "fold", "studentid", "money", "subsidy", "replaces", "run_date"
    )


def stream_cascade_scoring(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict each student's tier as their request arrives, using stored features and a pre-fitted cascade.

    The feature matrix is snapshotted on the first run, sorted by id. Students in neither the train nor the test set
    at that point are scored from the stored card and score tables, using the bins and ranks from the first run.
    A resumed stream reuses its cascade, and repeat requests keep their original tier. As a consistency check,
    ``batch_subsidy`` is computed by rescoring every student outside the stream; it can differ only for a student
    missing from the snapshot whose own stored features have changed since their request.
    """
    inputs = CampusInputs.read(spark, data_dir)
    deduped_unlabelled = inputs.unlabelled._replace(
        rows=inputs.unlabelled.rows.distinct()
    )
    store = FeatureStore(
        spark, replace(inputs, unlabelled=deduped_unlabelled), work_dir
    )
    stream_dir = f"{store.work_dir}/streams/cascade_scoring"
    served_cascade = ServedCascade(store, stream_dir)
    served_cascade.fit_once(store, settings)

    def sort_partitions_by_id(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("id")

    def build_feature_matrix() -> DataFrame:
        students_df = store.train().union(
            store.test().join(store.train(), "id", "left_anti")
        )
        return students_df.select("id", *MATRIX_FEATURES).orderBy("id")

    matrix_df = VersionedTable(spark, f"{stream_dir}/matrix").ensure(
        "first start", build_feature_matrix
    )
    predictions_table = VersionedTable(
        spark, f"{stream_dir}/predictions", f"{matrix_df.schema.toDDL()}, subsidy int"
    )

    def lookup_features(ids_df: DataFrame) -> DataFrame:
        matched_df = semi_join_ids(matrix_df, ids_df, "id")
        unmatched_ids_df = checkpoint(ids_df.join(matched_df, "id", "left_anti"))
        return (
            matched_df
            if unmatched_ids_df.isEmpty()
            else matched_df.union(
                served_cascade.features_of_newcomers(unmatched_ids_df)
            )
        )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        if batch_tag not in predictions_table.tags():
            predictions_table.compact(sort_partitions_by_id)
            requested_ids_df = checkpoint(batch_df.distinct())
            unscored_ids_df = checkpoint(
                requested_ids_df.join(
                    semi_join_ids(predictions_table.read(), requested_ids_df, "id"),
                    "id",
                    "left_anti",
                )
            )
            scored_df = served_cascade.model.route(
                lookup_features(unscored_ids_df), matrix_df.columns
            )
            predictions_table.append(
                sort_partitions_by_id(
                    scored_df.selectExpr(*matrix_df.columns, "prediction AS subsidy")
                ),
                batch_tag,
            )

    for_each_batch(
        stream_input(spark, data_dir, "student_test"),
        process_batch,
        stream_dir,
        interval,
    )
    stream_predictions_df = predictions_table.read().select("id", "subsidy")
    batch_predictions_df = served_cascade.model.route(
        lookup_features(stream_predictions_df.select("id")), ["id"]
    )
    return stream_predictions_df.join(batch_predictions_df, "id").selectExpr(
        "id AS studentid", "subsidy", "prediction AS batch_subsidy"
    )
