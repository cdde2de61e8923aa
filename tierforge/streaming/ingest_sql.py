"""DuckDB SQL for the expected streaming ingestion summary after all lines have been processed."""

from tierforge.plans.ingest_sql import VALIDATED_LINES

STREAM_FILE_INGEST = f"""
SELECT file_name, coalesce(reason, 'accepted') AS outcome, count(*) AS n_lines,
       CASE WHEN reason IS NULL THEN count(DISTINCT try_cast(f[1] AS BIGINT)) END AS n_ids,
       sum(try_cast(f[6] AS DECIMAL(18, 2))) FILTER (reason IS NULL)::DECIMAL(28, 2) AS total_amount
FROM {VALIDATED_LINES} GROUP BY file_name, reason
"""
