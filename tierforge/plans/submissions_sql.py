"""DuckDB SQL for validating and scoring submitted predictions."""

_DEDUPLICATED_PREDICTIONS = """(
    SELECT run_date, fold, studentid, max(subsidy) AS subsidy FROM tier_submissions
    WHERE subsidy IN (0, 1000, 1500, 2000) GROUP BY ALL)"""
LABELLED_PREDICTIONS = (
    f"(FROM {_DEDUPLICATED_PREDICTIONS} JOIN subsidy_train ON id = studentid)"
)
_TIERS = "(VALUES (0), (1000), (1500), (2000))"


def _f1_sql(condition: str) -> str:
    n_predicted = f"count(*) FILTER (subsidy {condition})"
    n_true = f"count(*) FILTER (money {condition})"
    return f"coalesce(2 * count(*) FILTER (subsidy {condition} AND money {condition}) / nullif({n_predicted} + {n_true}, 0), 0)"


_WEIGHTED_F1_NUMERATOR = " + ".join(
    f"count(*) FILTER (money = {tier}) * {_f1_sql(f'= {tier}')}"
    for tier in (1000, 1500, 2000)
)
WEIGHTED_F1 = f"({_WEIGHTED_F1_NUMERATOR}) / count(*)"

SUBMISSION_SCORE_LOG = f"""
WITH folds AS (
    SELECT run_date, fold::VARCHAR AS fold, count(*) AS n_students, {_f1_sql("= 0")} AS label0, {_f1_sql("> 0")} AS label123,
           {_f1_sql("= 1000")} AS label1, {_f1_sql("= 1500")} AS label2, {_f1_sql("= 2000")} AS label3, {WEIGHTED_F1} AS macro_f1
    FROM {LABELLED_PREDICTIONS} GROUP BY ALL)
SELECT * FROM folds
UNION ALL
SELECT run_date, 'mean', sum(n_students)::BIGINT, avg(label0), avg(label123), avg(label1), avg(label2), avg(label3),
       avg(macro_f1)
FROM folds GROUP BY run_date
"""

TIER_F1_REPORT = f"""
WITH classes(tier_class, lo, hi) AS (
    VALUES ('unpaid', 0, 0), ('paid', 1000, 2000), ('1000', 1000, 1000), ('1500', 1500, 1500), ('2000', 2000, 2000)),
counts AS (
    SELECT run_date, fold, tier_class, count(*) FILTER (subsidy BETWEEN lo AND hi) AS n_predicted,
           count(*) FILTER (money BETWEEN lo AND hi) AS n_true,
           count(*) FILTER (subsidy BETWEEN lo AND hi AND money BETWEEN lo AND hi) AS n_hit
    FROM {LABELLED_PREDICTIONS}, classes GROUP BY ALL)
SELECT *, coalesce(n_hit / nullif(n_predicted, 0), 0) AS "precision", coalesce(n_hit / nullif(n_true, 0), 0) AS recall,
       coalesce(2 * n_hit / nullif(n_predicted + n_true, 0), 0) AS f1
FROM counts
"""

TIER_CONFUSION_MATRIX = f"""
WITH pairs AS {LABELLED_PREDICTIONS},
cells AS (FROM (SELECT DISTINCT run_date FROM pairs), {_TIERS} AS m(money), {_TIERS} AS s(subsidy))
SELECT run_date, money, subsidy, count(id) AS n_pairs,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY run_date, money), 0) AS share_of_true
FROM cells LEFT JOIN pairs USING (run_date, money, subsidy) GROUP BY run_date, money, subsidy
"""

PREDICTED_TIER_DISTRIBUTION = f"""
SELECT run_date, fold, tier AS subsidy, count(*) FILTER (g.subsidy = tier) AS n_students,
       count(*) FILTER (g.subsidy = tier) / count(*) AS share, count(*) * typical / 10885 AS n_expected
FROM {_DEDUPLICATED_PREDICTIONS} AS g, (VALUES (0, 9325), (1000, 741), (1500, 465), (2000, 354)) AS t(tier, typical)
GROUP BY run_date, fold, tier, typical
"""

ACADEMY_ERROR_REPORT = f"""
WITH academies AS (
    SELECT DISTINCT ON (id) id, academy FROM (FROM score_train UNION ALL FROM score_test)
    ORDER BY id, score_rank NULLS LAST, academy NULLS LAST)
SELECT run_date, academy, count(*) AS n_pairs, count(*) FILTER (money > 0 AND subsidy = 0) AS n_missed,
       count(*) FILTER (money = 0 AND subsidy > 0) AS n_wrongly_paid,
       count(*) FILTER (money > 0 AND subsidy > 0 AND money != subsidy) AS n_wrong_tier,
       coalesce(sum(subsidy - money) FILTER (subsidy > money), 0)::BIGINT AS overpaid,
       coalesce(sum(money - subsidy) FILTER (money > subsidy), 0)::BIGINT AS underpaid
FROM {LABELLED_PREDICTIONS} LEFT JOIN academies USING (id) GROUP BY ALL
"""

SUBMISSION_ALIGNMENT_AUDIT = """
WITH handed_in AS (
    SELECT *, ceil(fold / 2)::INT AS repeat_no, coalesce(subsidy IN (0, 1000, 1500, 2000), false) AS usable
    FROM tier_submissions),
repeats AS (SELECT run_date, repeat_no, count(*) AS n_rows, count(*) FILTER (NOT usable) AS n_invalid
            FROM handed_in GROUP BY ALL),
students AS (
    SELECT run_date, repeat_no, studentid, count(*) AS n, count(DISTINCT subsidy) AS tiers,
           count(DISTINCT fold) AS folds
    FROM handed_in WHERE usable GROUP BY ALL),
counts AS (
    SELECT run_date, repeat_no, n_rows, n_invalid, (SELECT count(*) FROM subsidy_train) - count(id) AS n_missing,
           count(studentid) - count(id) AS n_unknown, count(*) FILTER (n > 1) AS n_repeated,
           count(*) FILTER (tiers > 1) AS n_conflicting, count(*) FILTER (folds > 1) AS n_in_both_folds
    FROM repeats LEFT JOIN students USING (run_date, repeat_no) LEFT JOIN subsidy_train ON id = studentid
    GROUP BY run_date, repeat_no, n_rows, n_invalid)
SELECT *, n_invalid + n_missing + n_unknown + n_repeated + n_conflicting + n_in_both_folds = 0 AS aligned FROM counts
"""

SUBMISSION_VOTE_EXPORT = f"""
WITH winners AS (
    SELECT run_date, studentid, subsidy,
           sum(n_agree) OVER (PARTITION BY run_date, studentid)::BIGINT AS n_folds, n_agree
    FROM (SELECT run_date, studentid, subsidy, count(*) AS n_agree FROM {_DEDUPLICATED_PREDICTIONS} GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY run_date, studentid ORDER BY n_agree DESC, subsidy) = 1)
SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY studentid) AS line_no FROM winners
"""
