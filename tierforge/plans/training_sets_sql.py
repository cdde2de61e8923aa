"""DuckDB SQL for the stages' training sets and class sizes."""

from tierforge.plans.store_sql import FEATURE_MATRIX_LONG, STAGE_TIERS

STAGE_TRAINING_SETS = f"""
WITH cells AS (
    SELECT id, money, feature, coalesce(value, 0) AS value FROM {FEATURE_MATRIX_LONG} WHERE split = 'train'
    UNION ALL SELECT id, money, 'id', id FROM subsidy_train)
SELECT stage, id, (money > tier)::INT AS label, list(value ORDER BY feature) AS features
FROM cells JOIN {STAGE_TIERS} ON money >= tier
WHERE regexp_matches(CASE WHEN ends_with(feature, '_ranking') THEN upper(feature) ELSE feature END,
                     CASE WHEN tier = 0 THEN 'pos|balance|payget|recharge|lost|rank|academy|id|_RANKING'
                          ELSE 'pos|balance|rank|academy' END)
GROUP BY ALL
"""

STAGE_CLASS_COUNTS = f"""
WITH classes AS (
    SELECT stage, label,
           (SELECT count(*) FROM subsidy_train WHERE money >= tier AND (money > tier)::INT = label) AS n_before,
           (SELECT count(*) FROM subsidy_train WHERE money < tier) AS n_left_out
    FROM {STAGE_TIERS}, (VALUES (0), (1)) AS l(label))
SELECT stage, label, n_before, min(n_before) OVER (PARTITION BY stage) AS n_after, n_left_out,
       min(n_before) OVER (PARTITION BY stage) / nullif(n_before, 0) AS kept_share
FROM classes
"""
