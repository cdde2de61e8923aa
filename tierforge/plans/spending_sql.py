"""DuckDB SQL for the exact spending reports."""

from tierforge.plans.store_sql import CATEGORY_NAMES, CLEAN_LEDGER, BEST_SCORES

TIER_SPENDING_PROFILE = f"""
WITH buyers AS (
    SELECT money, category, id, sum(amount) AS spent, count(*) AS n
    FROM {CLEAN_LEDGER} JOIN subsidy_train USING (id) WHERE txn_type = 'POS消费' AND amount IS NOT NULL GROUP BY ALL),
cells AS (FROM (SELECT money, count(*) AS n_students FROM subsidy_train GROUP BY money), {CATEGORY_NAMES})
SELECT money, category, n_students, count(id) AS n_buyers, coalesce(sum(n), 0)::BIGINT AS n_purchases,
       coalesce(sum(spent), 0)::DECIMAL(28, 2) AS total_amount,
       coalesce(sum(spent) * 100, 0)::DOUBLE / (100 * n_students) AS mean_per_student,
       median((spent * 100)::DOUBLE) / 100 AS median_per_buyer
FROM cells LEFT JOIN buyers USING (money, category) GROUP BY money, category, n_students
"""

ACADEMY_RELATIVE_SPEND = f"""
WITH totals AS (
    SELECT id, academy, coalesce(sum(amount) FILTER (txn_type = 'POS消费'), 0)::DECIMAL(28, 2) AS pos_total
    FROM {BEST_SCORES} LEFT JOIN {CLEAN_LEDGER} USING (id) WHERE academy IS NOT NULL GROUP BY ALL)
SELECT *, max(pos_total) OVER peers AS academy_max,
       pos_total::DOUBLE / nullif(max(pos_total) OVER peers, 0)::DOUBLE AS ratio_to_max,
       dense_rank() OVER (peers ORDER BY pos_total) AS spend_rank
FROM totals WINDOW peers AS (PARTITION BY academy)
"""
