"""DuckDB SQL that computes each run's final score after all predictions have arrived."""

from tierforge.plans.submissions_sql import LABELLED_PREDICTIONS, WEIGHTED_F1

STREAM_SUBMISSION_SCORES = f"""
SELECT run_date, count(*) AS n_pairs, count(*) FILTER (subsidy = money) AS n_correct, {WEIGHTED_F1} AS macro_f1
FROM {LABELLED_PREDICTIONS} GROUP BY run_date
"""
