"""DuckDB SQL for the ledger views."""

from tierforge.plans.store_sql import (
    CLEAN_LEDGER,
    LISTED_CATEGORIES,
    BIN_RESOLUTIONS,
    equal_width_bin_sql,
    mean,
)

LEDGER_CLEAN = f"SELECT * FROM {CLEAN_LEDGER}"

_AMOUNT_AGGREGATES = f"""
    max(amount) AS amount_max, min(amount) AS amount_min, {mean("amount")} AS amount_avg,
    sum(amount)::DECIMAL(28, 2) AS amount_sum, count(amount) AS amount_num"""

CATEGORY_SPEND_STATS = f"""
SELECT id, txn_type, category, category IN {LISTED_CATEGORIES} AS listed, {_AMOUNT_AGGREGATES}
FROM {CLEAN_LEDGER} WHERE txn_type IS NOT NULL AND category IS NOT NULL GROUP BY ALL
"""

TXN_TYPE_STATS = f"""
SELECT id, txn_type, {_AMOUNT_AGGREGATES},
       max(diff) AS diff_max, min(diff) AS diff_min, {mean("diff")} AS diff_avg, sum(diff)::DECIMAL(29, 2) AS diff_sum
FROM {CLEAN_LEDGER} WHERE txn_type IS NOT NULL GROUP BY ALL
"""

LEDGER_DENSE_RANKS = f"""
SELECT *, dense_rank() OVER (ORDER BY amount) AS amount_ranking,
       dense_rank() OVER (ORDER BY balance) AS balance_ranking,
       CASE WHEN ts IS NOT NULL THEN dense_rank() OVER (ORDER BY ts NULLS LAST) END AS ts_ranking
FROM (SELECT id, ts, coalesce(amount, 0) AS amount, coalesce(balance, 0) AS balance FROM {CLEAN_LEDGER})
"""

BALANCE_EQUAL_WIDTH_BINS = f"""
WITH balances AS (
    SELECT balance, (balance::DECIMAL(30, 2) * 100)::HUGEINT AS cents,
           CASE WHEN txn_type = 'POS消费' THEN amount END AS purchase
    FROM {CLEAN_LEDGER} WHERE balance IS NOT NULL)
SELECT n_bins, bin, count(*) AS n_rows, min(balance) AS min_balance, max(balance) AS max_balance,
       {mean("purchase")} AS avg_purchase
FROM (SELECT *, {equal_width_bin_sql("cents")} AS bin FROM balances, {BIN_RESOLUTIONS}) GROUP BY ALL
"""
