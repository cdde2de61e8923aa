"""DuckDB reference queries for the input audits."""

from tierforge.plans.store_sql import CLEAN_LEDGER, LISTED_CATEGORIES, STUDENTS

INPUT_KEY_AUDIT = f"""
WITH scores AS (FROM score_train UNION ALL FROM score_test), listed AS {STUDENTS}
SELECT id, 'in_both_lists' AS problem, 2::BIGINT AS n_rows FROM subsidy_train JOIN student_test USING (id)
UNION ALL SELECT id, 'conflicting_scores', count(*) FROM scores GROUP BY id
          HAVING count(DISTINCT [academy, score_rank]) > 1
UNION ALL SELECT id, 'no_score', 0 FROM listed ANTI JOIN scores USING (id)
UNION ALL SELECT id, 'no_ledger', 0 FROM listed ANTI JOIN card_ledger USING (id)
UNION ALL SELECT id, 'unlisted_score', count(*) FROM scores ANTI JOIN listed USING (id) GROUP BY id
UNION ALL SELECT id, 'unlisted_ledger', count(*) FROM card_ledger ANTI JOIN listed USING (id)
          WHERE id IS NOT NULL GROUP BY id
"""

LEDGER_QUALITY_REPORT = f"""
WITH once AS (SELECT *, count(*) AS copies FROM card_ledger GROUP BY ALL),
paired AS (
    SELECT *, count(*) OVER (PARTITION BY id, txn_type, location, category, ts, abs(amount), balance) AS signs
    FROM once)
SELECT ts::DATE AS day, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_repeats,
       count(*) FILTER (id IS NULL) AS n_null_id,
       count(*) FILTER (coalesce(txn_type, '') NOT IN
                        ('POS消费', '圈存转账', '支付领取', '卡片开户', '卡片销户', '卡挂失', '卡充值')) AS n_unknown_type,
       count(*) FILTER (txn_type = 'POS消费' AND coalesce(category, '') NOT IN {LISTED_CATEGORIES}) AS n_unlisted_purchase,
       count(*) FILTER (amount IS NULL) AS n_null_amount,
       count(*) FILTER (amount < 0) AS n_negative,
       count(*) FILTER (amount < 0 AND signs = 2) AS n_sign_twins
FROM paired GROUP BY ALL
"""

CARD_GATE_REJECTS = f"""
SELECT id, money,
       CASE WHEN count(found) = 0 THEN 'no_rows' WHEN bool_or(category IN {LISTED_CATEGORIES}) THEN 'null_type'
            ELSE 'no_listed_category' END AS reason,
       count(found) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS ignored_amount
FROM {STUDENTS} LEFT JOIN subsidy_train USING (id) LEFT JOIN (SELECT *, 1 AS found FROM {CLEAN_LEDGER}) USING (id)
GROUP BY id, money HAVING count(*) FILTER (txn_type IS NOT NULL AND category IN {LISTED_CATEGORIES}) = 0
"""

ACADEMY_RANK_SUMMARY = """
SELECT academy, max(score_rank) AS nstudent_of_academy, count(DISTINCT id) AS n_students,
       count(DISTINCT score_rank) AS n_ranks, count(DISTINCT score_rank) FILTER (holders > 1) AS n_tied_ranks,
       count(DISTINCT id) / nullif(max(score_rank), 0) AS coverage
FROM (SELECT *, count(*) OVER (PARTITION BY academy, score_rank) AS holders
      FROM (FROM score_train UNION FROM score_test))
WHERE academy IS NOT NULL GROUP BY academy
"""
