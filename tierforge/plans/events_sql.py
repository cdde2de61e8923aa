"""DuckDB SQL for the event profile."""


def _count_sql(event_type: str) -> str:
    return f"sum((size IS NOT NULL)::INT) FILTER (event_type = '{event_type}')::BIGINT AS num_{event_type}"


def _statistics_sql(event_type: str) -> str:
    filter_clause = f"FILTER (event_type = '{event_type}')"
    agg_exprs = [
        f"{func}(size) {filter_clause} AS {func}_{event_type}"
        for func in ("max", "min", "avg", "sum")
    ]
    return ", ".join([*agg_exprs, _count_sql(event_type)])


EVENT_PROFILE_FEATURES = f"""
WITH sized AS (
    SELECT *, CASE WHEN isfinite(value) THEN abs(value) END AS size
    FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL)),
users AS (
    SELECT user_id, {_statistics_sql("click")}, {_statistics_sql("view")}, {_statistics_sql("purchase")},
           {_count_sql("signup")}, {_count_sql("error")}
    FROM sized GROUP BY user_id HAVING bool_or(event_type IN ('click', 'view', 'purchase')))
SELECT *, dense_rank() OVER (ORDER BY coalesce(max_purchase, 0)) AS max_purchase_ranking FROM users
"""
