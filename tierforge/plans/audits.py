"""Data quality reports on the inputs and on how the feature job handles each issue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import (
    CARD_PROFILE,
    IS_KNOWN_CATEGORY,
    IS_PURCHASE,
    KNOWN_TXN_TYPES,
)
from tierforge.functions.arithmetic import ratio
from tierforge.functions.sql_text import literal, sql_literals
from tierforge.operators.ledger import clean_ledger, repartition_with_salt
from tierforge.operators.sketches import approx_heavy_hitters
from tierforge.sources.inputs import read_input
from tierforge.sources.students import read_scores, read_students


def input_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs that would be duplicated, leaked, zero-filled or dropped when joining features to the student lists."""
    score_counts_df = (
        read_scores(spark, data_dir).groupBy("id", "academy", "score_rank").count()
    )
    occurrences_df = (
        read_input(spark, data_dir, "card_ledger")
        .selectExpr(
            "id",
            "1L AS ledger_rows",
            "0L AS score_rows",
            "0L AS score_variants",
            "0L AS lists",
        )
        .union(score_counts_df.selectExpr("id", "0", "count", "1", "0"))
        .union(
            read_input(spark, data_dir, "subsidy_train").selectExpr(
                "id", "0", "0", "0", "1"
            )
        )
        .union(
            read_input(spark, data_dir, "student_test").selectExpr(
                "id", "0", "0", "0", "1"
            )
        )
    )
    # Problem name -> (SQL predicate, SQL expression for the number of affected rows).
    checks = {
        "in_both_lists": ("lists > 1", "lists"),
        "conflicting_scores": ("score_variants > 1", "score_rows"),
        "no_score": ("lists > 0 AND score_rows = 0", "0L"),
        "no_ledger": ("lists > 0 AND ledger_rows = 0", "0L"),
        "unlisted_score": ("lists = 0 AND score_rows > 0", "score_rows"),
        "unlisted_ledger": ("lists = 0 AND ledger_rows > 0", "ledger_rows"),
    }
    stack_args = ", ".join(
        f"{literal(name)}, {predicate}, {n_rows}"
        for name, (predicate, n_rows) in checks.items()
    )
    return (
        occurrences_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(*[F.expr(f"sum({name}) AS {name}") for name in occurrences_df.columns[1:]])
        .selectExpr(
            "id", f"stack({len(checks)}, {stack_args}) AS (problem, applies, n_rows)"
        )
        .filter("applies")
        .drop("applies")
    )


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day, the ledger rows that the feature job drops, leaves uncategorised or double-counts once unsigned."""
    # Group by absolute amount, so that one shuffle finds both exact duplicates and rows that differ only in sign.
    dedup_keys = ["id", "txn_type", "location", "category", "ts", "size", "balance"]
    duplicate_counts_df = (
        repartition_with_salt(
            read_input(spark, data_dir, "card_ledger").withColumn(
                "size", F.abs("amount")
            ),
            dedup_keys,
        )
        .groupBy("_lane", *dedup_keys)
        .agg(F.expr("count(*) AS copies"), F.expr("count_if(amount < 0) AS negatives"))
        .selectExpr("*", "int(negatives > 0) + int(negatives < copies) AS variants")
    )
    checks = {
        "n_null_id": "id IS NULL",
        "n_unknown_type": f"(txn_type IN ({sql_literals(KNOWN_TXN_TYPES)})) IS NOT TRUE",
        "n_unlisted_purchase": f"{IS_PURCHASE} AND ({IS_KNOWN_CATEGORY}) IS NOT TRUE",
        "n_null_amount": "size IS NULL",
    }
    return duplicate_counts_df.groupBy(F.expr("date(ts) AS day")).agg(
        F.expr("sum(copies) AS n_rows"),
        F.expr("sum(copies - variants) AS n_repeats"),
        *[
            F.expr(f"sum(IF({condition}, variants, 0)) AS {name}")
            for name, condition in checks.items()
        ],
        F.expr("count_if(negatives > 0) AS n_negative"),
        F.expr("count_if(variants = 2) AS n_sign_twins"),
    )


def card_gate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listed students who are ineligible for card features and are therefore zero-filled, with the reason."""
    ledger_df = read_input(spark, data_dir, "card_ledger")
    eligible_ids_df = ledger_df.filter(CARD_PROFILE.gate).select("id").distinct()
    # All of a rejected student's rows fail the eligibility filter, so most of the ledger needs no cleaning.
    ignored_totals_df = (
        clean_ledger(ledger_df.filter(f"({CARD_PROFILE.gate}) IS NOT TRUE"))
        .groupBy("id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(amount) AS total"),
            F.expr(f"bool_or({IS_KNOWN_CATEGORY}) AS any_listed"),
        )
    )
    return (
        read_students(spark, data_dir)
        .join(eligible_ids_df, "id", "left_anti")
        .join(ignored_totals_df, "id", "left")
        .selectExpr(
            "id",
            "money",
            "IF(n IS NULL, 'no_rows', IF(any_listed, 'null_type', 'no_listed_category')) AS reason",
            "coalesce(n, 0) AS n_rows",
            "coalesce(total, 0) AS ignored_amount",
        )
    )


def academy_rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each academy's maximum rank, which the features use as a proxy for its size, with its student count."""
    scores_df = read_scores(spark, data_dir).filter("academy IS NOT NULL")
    student_counts_df = scores_df.groupBy("academy").agg(
        F.expr("count(DISTINCT id) AS n_students")
    )
    rank_stats_df = (
        scores_df.groupBy("academy", "score_rank")
        .agg(F.expr("count(DISTINCT id) AS holders"))
        .groupBy("academy")
        .agg(
            F.expr("max(score_rank) AS nstudent_of_academy"),
            F.expr("count(score_rank) AS n_ranks"),
            F.expr("count_if(score_rank IS NOT NULL AND holders > 1) AS n_tied_ranks"),
        )
    )
    return rank_stats_df.join(student_counts_df, "academy").selectExpr(
        "academy",
        "nstudent_of_academy",
        "n_students",
        "n_ranks",
        "n_tied_ranks",
        f"{ratio('n_students', 'nstudent_of_academy')} AS coverage",
    )


def ledger_heavy_keys_approx(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find hot keys (shared accounts, POS locations) with at least ``min_share`` of ledger rows, which distort features."""
    return approx_heavy_hitters(
        read_input(spark, data_dir, "card_ledger"),
        ["id", "location"],
        min_share,
        error=min_share / 10,
    )
