"""DuckDB SQL for the exact feature diagnostics."""

from tierforge.plans.store_sql import (
    BASE_FEATURES_LONG,
    ID_BINS,
    MEAN_VALUE,
    STAGE_TIERS,
)

ID_BIN_TIER_RATES = f"""
SELECT n_bins, bin, count(*) AS n_students, count(money) AS n_labelled, count(*) FILTER (money > 0) AS n_paid,
       avg((money > 0)::INT) AS paid_rate, avg(money) AS mean_money
FROM {ID_BINS} LEFT JOIN subsidy_train USING (id) GROUP BY ALL
"""

TRAIN_TEST_FEATURE_DRIFT = f"""
WITH sides AS (SELECT id, 1 AS train, 0 AS test FROM subsidy_train UNION ALL SELECT id, 0, 1 FROM student_test),
shares AS (
    SELECT *, sum(train) OVER up_to / nullif(sum(train) OVER everyone, 0)
              - sum(test) OVER up_to / nullif(sum(test) OVER everyone, 0) AS gap
    FROM {BASE_FEATURES_LONG} JOIN sides USING (id)
    WINDOW everyone AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, {MEAN_VALUE} FILTER (train = 1) AS mean_train, {MEAN_VALUE} FILTER (test = 1) AS mean_test,
       avg((value = 0)::INT) FILTER (train = 1) AS zero_share_train,
       avg((value = 0)::INT) FILTER (test = 1) AS zero_share_test, max(abs(gap)) AS max_gap
FROM shares GROUP BY feature
"""

# AUC is computed from the sum of the positive class's mid-ranks, as in the Mann-Whitney U test.
FEATURE_STAGE_SEPARATION = f"""
WITH ranked AS (
    SELECT stage, feature, value, (money > tier)::INT AS label,
           rank() OVER (PARTITION BY stage, feature ORDER BY value)
           + (count(*) OVER (PARTITION BY stage, feature, value) - 1) / 2 AS mid_rank
    FROM {BASE_FEATURES_LONG} JOIN subsidy_train USING (id) JOIN {STAGE_TIERS} ON money >= tier)
SELECT stage, feature, {MEAN_VALUE} FILTER (label = 0) AS mean_lower, {MEAN_VALUE} FILTER (label = 1) AS mean_higher,
       (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked GROUP BY ALL
"""
