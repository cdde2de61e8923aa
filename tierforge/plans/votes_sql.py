"""DuckDB SQL for subsidy tier assignments and classification metrics computed from tree votes."""

from tierforge.plans.store_sql import STAGE_TIERS

DEDUPLICATED_VOTES = """(
    SELECT studentid, stage, max(votes) AS votes FROM stage_votes
    WHERE stage IN ('0vsRest', '1vs23', '2vs3') AND votes BETWEEN 0 AND 500 GROUP BY ALL)"""

STUDENT_VOTES = f"""(
    SELECT studentid, max(votes) FILTER (stage = '0vsRest') AS a, max(votes) FILTER (stage = '1vs23') AS b,
           max(votes) FILTER (stage = '2vs3') AS c
    FROM {DEDUPLICATED_VOTES} GROUP BY studentid)"""

CASCADE_ROUTE_VOTES = f"""
SELECT studentid,
       CASE WHEN a <= 250 THEN 0 WHEN a > 250 AND b <= 250 THEN 1000 WHEN a > 250 AND b > 250 AND c <= 250 THEN 1500
            WHEN a > 250 AND b > 250 AND c > 250 THEN 2000 END AS subsidy,
       CASE WHEN a > 250 AND b > 250 THEN '2vs3' WHEN a > 250 THEN '1vs23' ELSE '0vsRest' END AS last_stage
FROM {STUDENT_VOTES}
"""

STAGE_THRESHOLD_CURVE = f"""
WITH outcomes AS (
    SELECT stage, threshold::INT AS threshold,
           count(*) FILTER (votes > threshold AND money > tier) AS tp,
           count(*) FILTER (votes > threshold AND money = tier) AS fp,
           count(*) FILTER (votes <= threshold AND money > tier) AS fn,
           count(*) FILTER (votes <= threshold AND money = tier) AS tn
    FROM (FROM {STAGE_TIERS}, range(501) AS t(threshold))
    LEFT JOIN (FROM {DEDUPLICATED_VOTES} JOIN subsidy_train ON id = studentid) USING (stage) GROUP BY ALL)
SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM outcomes
"""

STAGE_VOTE_CALIBRATION = f"""
WITH examples AS (
    SELECT stage, votes / 500 AS p, greatest(ceil(votes / 50) - 1, 0)::INT AS band, (money > tier)::INT AS label,
           avg((money > tier)::INT) OVER (PARTITION BY stage) AS base_rate
    FROM {DEDUPLICATED_VOTES} JOIN subsidy_train ON id = studentid JOIN {STAGE_TIERS} USING (stage) WHERE money >= tier)
SELECT stage, band, count(*) AS n_students, avg(p) AS vote_share,
       sum(p * base_rate / nullif(p * base_rate + (1 - p) * (1 - base_rate), 0)) / count(*) AS corrected_share,
       avg(label) AS observed_share
FROM examples GROUP BY ALL
"""

TIER_QUOTA_ASSIGN = f"""
WITH first_queue AS (
    SELECT *, count(*) OVER () AS n, row_number() OVER (ORDER BY a DESC, studentid) AS claim_position
    FROM {STUDENT_VOTES} WHERE a + b + c IS NOT NULL),
second_queue AS (
    SELECT *, row_number() OVER (ORDER BY claim_position > n * 1560 // 10885, b DESC, studentid) AS place2
    FROM first_queue),
third_queue AS (
    SELECT *, row_number() OVER (ORDER BY place2 > n * 819 // 10885, c DESC, studentid) AS place3 FROM second_queue)
SELECT studentid, claim_position,
       CASE WHEN place3 <= n * 354 // 10885 THEN 2000 WHEN place2 <= n * 819 // 10885 THEN 1500
            WHEN claim_position <= n * 1560 // 10885 THEN 1000 ELSE 0 END AS subsidy
FROM third_queue
"""
