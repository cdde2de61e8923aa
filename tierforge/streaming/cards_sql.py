"""DuckDB SQL for the expected output of the card streaming jobs after all input has been processed."""

from tierforge.plans.features_sql import CARD_FEATURES_BUILD
from tierforge.plans.store_sql import CLEAN_LEDGER, clean_ledger_sql

STREAM_CARD_FEATURES = CARD_FEATURES_BUILD

STREAM_NEW_TRANSACTIONS = f"""
SELECT * FROM {clean_ledger_sql("(SELECT * EXCLUDE (delivered_on) FROM card_batches EXCEPT SELECT * FROM card_ledger)")}
"""

STREAM_DAILY_TIER_SPEND = f"""
SELECT ts::DATE AS day, money, count(*) AS n_purchases, sum(amount)::DECIMAL(28, 2) AS total_amount,
       max(amount) AS max_amount, coalesce(sum(amount) FILTER (category = '食堂'), 0)::DECIMAL(28, 2) AS canteen_amount
FROM {CLEAN_LEDGER} LEFT JOIN subsidy_train USING (id)
WHERE txn_type = 'POS消费' AND ts IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""

STREAM_CARD_STATE = """
WITH card_events(txn_type, event, priority) AS (
    VALUES ('卡片开户', 'opened', 1), ('卡挂失', 'lost', 2), ('卡片销户', 'closed', 3))
SELECT id, max(ts) AS last_ts, first(balance ORDER BY ts DESC, balance) FILTER (balance IS NOT NULL) AS balance,
       first(event ORDER BY ts DESC, priority DESC) FILTER (event IS NOT NULL) AS last_card_event,
       max(ts) FILTER (event IS NOT NULL) AS card_event_ts
FROM card_ledger LEFT JOIN card_events USING (txn_type) WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY id
"""
