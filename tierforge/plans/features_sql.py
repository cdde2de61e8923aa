"""DuckDB SQL for the results of the feature jobs."""

from tierforge.campus import BIN_COUNTS
from tierforge.plans.store_sql import (
    BASE_FEATURES_LONG,
    CATEGORY_NAMES,
    CLEAN_LEDGER,
    ID_BINS,
    ID_FEATURES_LONG,
    FEATURE_MATRIX_LONG,
    MEAN_VALUE,
    RANKED_FEATURES_LONG,
    SCORE_ROWS,
    card_features_long_sql,
    card_feature_groups_sql,
    score_features_long_sql,
)

CARD_FEATURES_BUILD = (
    f"SELECT * EXCLUDE (reported) FROM {card_feature_groups_sql(CLEAN_LEDGER)}"
)

SCORE_FEATURES_BUILD = f"SELECT * FROM {SCORE_ROWS}"

ID_FEATURES_BUILD = f"""
SELECT id, {", ".join(f"max(bin) FILTER (k = {k}) AS id_{k}" for k in range(len(BIN_COUNTS)))}
FROM {ID_BINS} GROUP BY id
"""

RANKING_FEATURES_BUILD = f"SELECT id, feature, ranking FROM {RANKED_FEATURES_LONG}"

FEATURE_MATRIX_ASSEMBLE = f"SELECT * FROM {FEATURE_MATRIX_LONG}"

FEATURE_STORE_BUILD = f"""
SELECT feature_table, feature, count(*) AS n_rows, count(value) AS n_filled,
       min(value) AS min_value, max(value) AS max_value, {MEAN_VALUE} AS mean_value
FROM (SELECT 'card' AS feature_table, feature, value FROM {card_features_long_sql("card_ledger")}
      UNION ALL SELECT 'score', feature, value FROM {score_features_long_sql(SCORE_ROWS)}
      UNION ALL SELECT 'id', feature, value FROM {ID_FEATURES_LONG}
      UNION ALL SELECT 'ranking', feature || '_ranking', ranking FROM {RANKED_FEATURES_LONG})
GROUP BY ALL
"""

FEATURE_CSV_ROUND_TRIP = f"""
SELECT id, coalesce(feature[:4] || category || '_pos', feature) AS feature, value
FROM {card_features_long_sql("card_ledger")} AS cells LEFT JOIN {CATEGORY_NAMES} ON cells.feature[5:] = english || '_pos'
WHERE value IS NOT NULL
"""

_CUMULATIVE_LEDGER_BY_MONTH = f"""(
    SELECT * FROM {CLEAN_LEDGER}
    JOIN (SELECT DISTINCT last_day(ts) AS month_end FROM card_ledger WHERE id IS NOT NULL) ON ts::DATE <= month_end)"""

CARD_FEATURES_MONTH_END = f"SELECT * EXCLUDE (reported) FROM {card_feature_groups_sql(_CUMULATIVE_LEDGER_BY_MONTH, 'month_end, id')}"

FROZEN_RANKS_FOR_TEST_STUDENTS = f"""
WITH base AS {BASE_FEATURES_LONG},
known AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) AS ranking
    FROM (SELECT DISTINCT feature, value FROM base JOIN subsidy_train USING (id)))
SELECT id, asked.feature, asked.value,
       coalesce(ranking + (known.value < asked.value)::INT, 1) AS frozen_rank,
       coalesce(known.value = asked.value, false) AS seen
FROM (FROM base JOIN student_test USING (id)) AS asked
ASOF LEFT JOIN known ON asked.feature = known.feature AND asked.value >= known.value
"""
