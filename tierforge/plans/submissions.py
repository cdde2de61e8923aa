"""Validation, scoring and export of tier predictions submitted by external models."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import EXPECTED_COUNTS, TIERS
from tierforge.functions.arithmetic import ratio
from tierforge.functions.sql_text import sql_literals
from tierforge.operators.metrics import (
    classification_report,
    confusion_counts,
    compute_f1_metrics,
    weighted_f1_with_std_error,
    with_fold_means,
)
from tierforge.operators.ordering import with_position
from tierforge.plans.store import select_best_scores
from tierforge.session import checkpoint, parallel_map, resolve_work_dir
from tierforge.sources.csv_tables import export_tiers
from tierforge.sources.inputs import read_input
from tierforge.sources.reports import MetricsLog
from tierforge.sources.students import read_scores

PREDICTION_KEY = ["run_date", "fold", "studentid"]
_IS_VALID_TIER = f"subsidy IN ({sql_literals(TIERS)})"


def deduplicate_predictions(submissions: DataFrame) -> DataFrame:
    """Keep the highest valid predicted tier for each run, fold and student."""
    return (
        submissions.filter(_IS_VALID_TIER)
        .groupBy(*PREDICTION_KEY)
        .agg(F.expr("max(subsidy) AS subsidy"))
    )


def join_predictions_with_labels(
    submissions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Inner join the deduplicated predictions with each labelled student's true tier, ``money``."""
    return deduplicate_predictions(submissions).join(
        labels.withColumnRenamed("id", "studentid"), "studentid"
    )


def _read_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_predictions_with_labels(
        read_input(spark, data_dir, "tier_submissions"),
        read_input(spark, data_dir, "subsidy_train"),
    )


def _read_confusion_counts(
    spark: SparkSession, data_dir: str, *group_by: str
) -> DataFrame:
    return confusion_counts(
        _read_labelled_predictions(spark, data_dir), group_by, "money", "subsidy"
    )


def submission_score_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append each fold's six F1 metrics and their per-run means to the metrics log, and return the appended rows."""
    log = MetricsLog(spark, work_dir, "submission_scores")
    run_id = uuid.uuid4().hex
    fold_metrics = compute_f1_metrics(
        _read_confusion_counts(spark, data_dir, "run_date", "fold"),
        ["run_date", "fold"],
        TIERS,
    )
    scores = checkpoint(
        with_fold_means(fold_metrics, ["run_date"]).withColumnRenamed(
            "n_pairs", "n_students"
        )
    )
    log.append(scores, run_id, "scores")
    return log.read(run_id, "scores")


def tier_f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, precision, recall and F1 per run and fold for the unpaid and paid classes and each paid tier."""
    classes = {"unpaid": TIERS[:1], "paid": TIERS[1:]} | {
        str(tier): [tier] for tier in TIERS[1:]
    }
    return classification_report(
        _read_confusion_counts(spark, data_dir, "run_date", "fold"),
        ["run_date", "fold"],
        classes,
    )


def tier_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full 4x4 confusion matrix of true versus predicted tier for each run, pooled across folds."""
    cell_structs = ", ".join(
        f"struct({true_tier} AS money, {predicted_tier} AS subsidy, count_if(money = {true_tier} AND subsidy = {predicted_tier}) AS n_pairs,"
        f" count_if(money = {true_tier}) AS n_true)"
        for true_tier in TIERS
        for predicted_tier in TIERS
    )
    return (
        _read_labelled_predictions(spark, data_dir)
        .groupBy("run_date")
        .agg(F.expr(f"array({cell_structs}) AS cells"))
        .selectExpr("run_date", "inline(cells)")
        .selectExpr(
            "* EXCEPT (n_true)", f"{ratio('n_pairs', 'n_true')} AS share_of_true"
        )
    )


def predicted_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per run, fold and predicted tier, alongside the expected count for a typical cohort."""
    tier_structs = ", ".join(
        f"struct({tier} AS subsidy, count_if(subsidy = {tier}) AS n_students, {expected_count} AS typical)"
        for tier, expected_count in EXPECTED_COUNTS.items()
    )
    return (
        deduplicate_predictions(read_input(spark, data_dir, "tier_submissions"))
        .groupBy("run_date", "fold")
        .agg(F.expr("count(*) AS n"), F.expr(f"array({tier_structs}) AS tiers"))
        .selectExpr("run_date", "fold", "n", "inline(tiers)")
        .selectExpr(
            "* EXCEPT (n, typical)",
            "n_students / n AS share",
            f"n * typical / {sum(EXPECTED_COUNTS.values())} AS n_expected",
        )
    )


def macro_f1_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's weighted F1 and its standard error over students, to separate real gains from noise."""
    predictions = _read_labelled_predictions(spark, data_dir).selectExpr(
        "run_date", "studentid", "money AS truth", "subsidy AS guess", "1L AS n_pairs"
    )
    return weighted_f1_with_std_error(
        predictions, ["run_date"], "studentid", TIERS
    ).withColumnRenamed("n_units", "n_students")


def academy_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report false negatives, false positives, wrong tiers and the amounts over- and underpaid per run and academy."""
    academies = select_best_scores(read_scores(spark, data_dir)).selectExpr(
        "id AS studentid", "academy"
    )
    return (
        _read_labelled_predictions(spark, data_dir)
        .join(academies, "studentid", "left")
        .groupBy("run_date", "academy")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("count_if(money > 0 AND subsidy = 0) AS n_missed"),
            F.expr("count_if(money = 0 AND subsidy > 0) AS n_wrongly_paid"),
            F.expr(
                "count_if(money > 0 AND subsidy > 0 AND money != subsidy) AS n_wrong_tier"
            ),
            F.expr("sum(greatest(subsidy - money, 0)) AS overpaid"),
            F.expr("sum(greatest(money - subsidy, 0)) AS underpaid"),
        )
    )


def submission_alignment_audit(
    spark: SparkSession, data_dir: str, folds: int = 2
) -> DataFrame:
    """Check that each cross-validation repeat of a run has exactly one valid prediction per labelled student."""
    labelled_ids = read_input(spark, data_dir, "subsidy_train").selectExpr(
        "id AS studentid", "true AS known"
    )
    valid_filter = f"FILTER (WHERE {_IS_VALID_TIER})"
    student_stats = (
        read_input(spark, data_dir, "tier_submissions")
        .groupBy(
            "run_date", F.expr(f"int(ceil(fold / {folds})) AS repeat_no"), "studentid"
        )
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"count(*) {valid_filter} AS n_valid"),
            F.expr(
                f"min(subsidy) {valid_filter} < max(subsidy) {valid_filter} AS conflicting"
            ),
            F.expr(
                f"min(fold) {valid_filter} < max(fold) {valid_filter} AS in_both_folds"
            ),
        )
    )
    violation_exprs = {
        "n_invalid": "sum(n_rows - n_valid)",
        "n_missing": f"{labelled_ids.count()} - count_if(n_valid > 0 AND known)",
        "n_unknown": "count_if(n_valid > 0 AND known IS NULL)",
        "n_repeated": "count_if(n_valid > 1)",
        "n_conflicting": "count_if(conflicting)",
        "n_in_both_folds": "count_if(in_both_folds)",
    }
    return (
        student_stats.join(labelled_ids, "studentid", "left")
        .groupBy("run_date", "repeat_no")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            *[F.expr(f"{expr} AS {name}") for name, expr in violation_exprs.items()],
        )
        .selectExpr("*", f"{' + '.join(violation_exprs)} = 0 AS aligned")
    )


def submission_vote_export(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign each student's tier by plurality vote across a run's folds, and export each run by date.

    Ties go to the lowest tier. ``line_no`` is the student's line number in the export.
    """
    vote_count_exprs = ", ".join(f"count_if(subsidy = {tier})" for tier in TIERS)
    voted_tiers = checkpoint(
        deduplicate_predictions(read_input(spark, data_dir, "tier_submissions"))
        .groupBy("run_date", "studentid")
        .agg(
            F.expr("count(*) AS n_folds"),
            F.expr(f"array({vote_count_exprs}) AS tallies"),
        )
        .selectExpr(
            "run_date",
            "studentid",
            f"element_at(array({sql_literals(TIERS)}), int(array_position(tallies, array_max(tallies)))) AS subsidy",
            "n_folds",
            "array_max(tallies) AS n_agree",
        )
    )
    export_dir = f"{resolve_work_dir(spark, work_dir)}/submission_exports"
    run_dates = [
        run_date for (run_date,) in voted_tiers.select("run_date").distinct().collect()
    ]
    parallel_map(
        spark,
        lambda run_date: export_tiers(
            voted_tiers.filter(f"run_date = DATE '{run_date}'"), export_dir, run_date
        ),
        run_dates,
    )
    return with_position(voted_tiers, ["run_date"], ["studentid"], "line_no")
