"""Views of the card ledger: cleaned, aggregated in long format, ranked and binned."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import BIN_COUNTS, IS_KNOWN_CATEGORY, IS_PURCHASE
from tierforge.functions.arithmetic import (
    exact_mean,
    to_major_units,
    to_minor_units,
    money_sum,
)
from tierforge.operators.cells import fill_missing
from tierforge.operators.ledger import clean_ledger, with_absolute_amount
from tierforge.operators.ranking import with_column_ranks
from tierforge.operators.scaling import (
    combined_bin_expr,
    get_value_range,
    with_bin_rows,
)
from tierforge.sources.inputs import read_input


def _money_aggregates(column: str, precision: int) -> list[Column]:
    """Return the max, min, mean and sum aggregates of a monetary column, computed in cents."""
    cents_expr = to_minor_units(column)
    sum_expr = money_sum(cents_expr, precision + 10)
    return [
        F.expr(f"{to_major_units(f'max({cents_expr})', precision)} AS {column}_max"),
        F.expr(f"{to_major_units(f'min({cents_expr})', precision)} AS {column}_min"),
        F.expr(f"{exact_mean(sum_expr, f'count({column})')} AS {column}_avg"),
        F.expr(f"{sum_expr} AS {column}_sum"),
    ]


def ledger_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger used by all feature jobs: deduplicated, with absolute amounts and ``diff`` (balance - amount)."""
    return clean_ledger(read_input(spark, data_dir, "card_ledger"))


def category_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate amounts by cardholder, transaction type and category, including groups that the card features omit."""
    return (
        ledger_clean(spark, data_dir)
        .filter("txn_type IS NOT NULL AND category IS NOT NULL")
        .groupBy("id", "txn_type", "category")
        .agg(
            F.expr(f"{IS_KNOWN_CATEGORY} AS listed"),
            *_money_aggregates("amount", 18),
            F.expr("count(amount) AS amount_num"),
        )
    )


def txn_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ``amount`` and ``diff`` (balance - amount) by cardholder and transaction type."""
    return (
        ledger_clean(spark, data_dir)
        .filter("txn_type IS NOT NULL")
        .groupBy("id", "txn_type")
        .agg(
            *_money_aggregates("amount", 18),
            F.expr("count(amount) AS amount_num"),
            *_money_aggregates("diff", 19),
        )
    )


def ledger_dense_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's global dense rank by amount, balance and timestamp. Null amounts and balances count as 0."""

    def select_rank_inputs(df: DataFrame) -> DataFrame:
        return fill_missing(
            df.select("id", "ts", "amount", "balance"), ["amount", "balance"]
        )

    ledger = read_input(spark, data_dir, "card_ledger").filter("id IS NOT NULL")
    return with_column_ranks(
        select_rank_inputs(clean_ledger(ledger)),
        ["amount", "balance", "ts"],
        values_from=select_rank_inputs(with_absolute_amount(ledger)),
    )


def balance_equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean purchase amount per equal-width card balance bin, at eleven resolutions."""
    ledger = read_input(spark, data_dir, "card_ledger").filter(
        "id IS NOT NULL AND balance IS NOT NULL"
    )
    cents_expr = to_minor_units("balance")
    bounds = get_value_range(ledger, cents_expr)
    # Pre-aggregate by the few intervals between adjacent bin edges, since there can be as many distinct balances as rows.
    interval_stats = (
        clean_ledger(ledger)
        .selectExpr(
            "balance",
            f"{cents_expr} AS cents",
            f"IF({IS_PURCHASE}, {to_minor_units('amount')}, NULL) AS purchase",
        )
        .groupBy(
            F.expr(combined_bin_expr("cents", bounds, BIN_COUNTS)).alias("stretch")
        )
        .agg(
            F.expr("min(cents) AS least_cents"),
            F.expr("count(*) AS n_rows"),
            F.expr("min(balance) AS min_balance"),
            F.expr("max(balance) AS max_balance"),
            F.expr("count(purchase) AS n_purchases"),
            F.expr(f"{money_sum('purchase')} AS spent"),
        )
    )
    return (
        with_bin_rows(interval_stats, "least_cents", bounds, BIN_COUNTS)
        .groupBy("n_bins", "bin")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("min(min_balance) AS min_balance"),
            F.expr("max(max_balance) AS max_balance"),
            F.expr(f"{exact_mean('sum(spent)', 'sum(n_purchases)')} AS avg_purchase"),
        )
    )
