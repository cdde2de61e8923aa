"""DuckDB reference queries for the final state of the incremental delivery jobs, expressed as full recomputations."""

from tierforge.plans.store_sql import (
    LEDGER_WITH_DELIVERIES,
    RANKED_FEATURES_LONG,
    card_feature_groups_sql,
    clean_ledger_sql,
    ranked_features_long_sql,
)

_INSERTED_ROWS = """(
    SELECT * EXCLUDE (delivered_on), min(delivered_on) AS delivered_on
    FROM (FROM card_batches UNION ALL SELECT *, NULL FROM card_ledger) AS offered
    WHERE id IS NOT NULL GROUP BY ALL HAVING count(offered.delivered_on) = count(*))"""

LEDGER_BATCH_MERGE = f"""
WITH delivered AS (
    SELECT delivered_on, count(*) AS n_delivered, count(*) - count(id) AS n_rejected FROM card_batches GROUP BY ALL),
inserted AS (
    SELECT delivered_on, count(*) AS n, count(*) FILTER (delivered_on - ts::DATE >= 2) AS late
    FROM {_INSERTED_ROWS} GROUP BY ALL)
SELECT delivered_on, n_delivered, n_rejected, coalesce(n, 0) AS n_inserted,
       n_delivered - n_rejected - coalesce(n, 0) AS n_skipped, coalesce(late, 0) AS n_late,
       ((SELECT count(*) FROM (SELECT DISTINCT * FROM card_ledger WHERE id IS NOT NULL))
        + sum(coalesce(n, 0)) OVER (ORDER BY delivered_on))::BIGINT AS n_stored
FROM delivered LEFT JOIN inserted USING (delivered_on)
"""

CARD_FEATURES_UPSERT = f"""
SELECT id, feature_group, last_delivery, max_value, min_value, avg_value, sum_value, num_value
FROM {card_feature_groups_sql(clean_ledger_sql(LEDGER_WITH_DELIVERIES))}
LEFT JOIN (SELECT id, max(delivered_on) AS last_delivery FROM {_INSERTED_ROWS} GROUP BY id) USING (id)
"""

RANKING_FEATURES_REFRESH = f"""
SELECT feature, count(*) FILTER (a.value != b.value) AS n_value_changed,
       count(*) FILTER (a.ranking != b.ranking) AS n_rank_changed,
       count(*) FILTER (a.ranking != b.ranking AND a.value = b.value) AS n_displaced,
       max(abs(a.ranking - b.ranking)) AS max_shift, max(a.ranking) AS old_top_rank, max(b.ranking) AS new_top_rank
FROM {RANKED_FEATURES_LONG} AS a JOIN {ranked_features_long_sql(LEDGER_WITH_DELIVERIES)} AS b USING (id, feature) GROUP BY feature
"""
