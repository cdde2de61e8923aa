"""Student spending reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import CATEGORIES, IS_KNOWN_CATEGORY, IS_PURCHASE
from tierforge.functions.arithmetic import (
    exact_mean,
    from_sortable_double,
    to_major_units,
    to_minor_units,
    money_sum,
    to_sortable_double,
)
from tierforge.functions.sql_text import sql_literals
from tierforge.operators.ledger import clean_ledger
from tierforge.operators.ordering import exact_median
from tierforge.operators.ranking import with_dense_rank
from tierforge.operators.scaling import with_ratio_to_group_max
from tierforge.plans.store import select_best_scores
from tierforge.session import checkpoint
from tierforge.sources.inputs import read_input
from tierforge.sources.students import read_scores

_TOTAL_AMOUNT = money_sum(to_minor_units("amount"))
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ledger(
        read_input(spark, data_dir, "card_ledger").filter(
            f"{IS_PURCHASE} AND amount IS NOT NULL"
        )
    )


def tier_spending_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spending by subsidy tier and known category, including the exact median spend per buyer."""
    labels = read_input(spark, data_dir, "subsidy_train")
    spend_histogram = (
        _read_purchases(spark, data_dir)
        .filter(IS_KNOWN_CATEGORY)
        .groupBy("id", "category")
        .agg(F.expr(f"{_TOTAL_AMOUNT} AS spent"), F.expr("count(*) AS purchases"))
        .join(labels, "id")
        .groupBy("money", "category", "spent")
        .agg(
            F.expr("count(*) AS buyers"),
            F.expr("sum(purchases) AS purchases"),
            F.expr("sum(spent) AS amount"),
        )
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("buyers", "purchases", "amount")
    ]
    tier_counts = labels.groupBy("money").agg(F.expr("count(*) AS n_students"))
    return (
        tier_counts.selectExpr(
            "*", f"explode(array({sql_literals(CATEGORIES)})) AS category"
        )
        .join(
            exact_median(
                spend_histogram, ["money", "category"], "spent", "buyers", *sum_exprs
            ),
            ["money", "category"],
            "left",
        )
        .selectExpr(
            "money",
            "category",
            "n_students",
            "coalesce(buyers, 0) AS n_buyers",
            "coalesce(purchases, 0) AS n_purchases",
            "CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS total_amount",
            f"{exact_mean('coalesce(amount, 0)', 'n_students')} AS mean_per_student",
            "median AS median_per_buyer",
        )
    )


def academy_relative_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's total spend, its ratio to the academy maximum and its dense rank within the academy."""
    academies = select_best_scores(read_scores(spark, data_dir)).filter(
        "academy IS NOT NULL"
    )
    totals = (
        _read_purchases(spark, data_dir)
        .groupBy("id")
        .agg(F.expr(f"{_TOTAL_AMOUNT} AS spent"))
    )
    student_spend = checkpoint(
        academies.join(totals, "id", "left").selectExpr(
            "id", "academy", "coalesce(spent, 0) AS pos_total"
        )
    )
    relative_spend = with_ratio_to_group_max(
        student_spend, "academy", "pos_total", "academy_max", "ratio_to_max"
    )
    return with_dense_rank(relative_spend, ["academy"], ["pos_total"], "spend_rank")


def category_active_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per known category and week (starting Monday). A null week marks the overall count."""
    return (
        read_input(spark, data_dir, "card_ledger")
        .filter(
            f"id IS NOT NULL AND ts IS NOT NULL AND {IS_PURCHASE} AND {IS_KNOWN_CATEGORY}"
        )
        .groupBy("category", F.expr("trunc(date(ts), 'week') AS week"))
        .agg(F.expr(f"hll_sketch_agg(id, {_HLL_BITS}) AS holders"))
        .selectExpr("category", "explode(array(week, NULL)) AS week_start", "holders")
        .groupBy("category", "week_start")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(holders)) AS n_holders"))
    )


def student_median_spend_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cardholder's median and 90th-percentile purchase amount.

    Unlike the mean, these are robust to data entry errors. Both come from a mergeable quantile sketch whose rank
    error is at most 0.25% of the cardholder's purchase count.
    """
    percentiles = f"percentile_approx({to_sortable_double(to_minor_units('amount'))}, array(0.5, 0.9), 400)"
    median, p90 = (
        to_major_units(from_sortable_double(f"sizes[{index}]"), 18) for index in (0, 1)
    )
    return (
        _read_purchases(spark, data_dir)
        .groupBy("id")
        .agg(F.expr("count(*) AS n_purchases"), F.expr(f"{percentiles} AS sizes"))
        .selectExpr(
            "id", "n_purchases", f"{median} AS median_amount", f"{p90} AS p90_amount"
        )
    )
