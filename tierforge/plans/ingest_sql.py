"""DuckDB SQL for the results of the ingestion jobs."""

VALIDATED_LINES = r"""(
    WITH fielded AS (
        SELECT file_name, line,
               CASE WHEN file_name IN ('card_train.txt', 'card_test.txt') THEN 7
                    WHEN file_name IN ('score_train.txt', 'score_test.txt') THEN 3
                    WHEN file_name = 'subsidy_train.txt' THEN 2
                    WHEN file_name = 'studentID_test.txt' THEN 1 END AS width,
               CASE WHEN file_name LIKE '%train.txt' THEN 'train' ELSE 'test' END AS split,
               regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') AS sound,
               [nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
        FROM raw_lines)
    SELECT *, CASE
        WHEN width IS NULL THEN 'unknown_file'
        WHEN line = '' THEN 'blank'
        WHEN NOT sound OR len(f) != width THEN 'shape'
        WHEN f[1] IS NULL OR f[1] NOT SIMILAR TO '[0-9]{1,18}' THEN 'id'
        WHEN width = 7 AND (f[6] NOT SIMILAR TO '-?[0-9]{1,16}(\.[0-9]{1,2})?'
                            OR f[7] NOT SIMILAR TO '-?[0-9]{1,16}(\.[0-9]{1,2})?') THEN 'value'
        WHEN width = 3 AND (f[2] NOT SIMILAR TO '[0-9]{1,9}' OR f[3] NOT SIMILAR TO '[0-9]{1,18}') THEN 'value'
        WHEN width = 2 AND coalesce(f[2], '') NOT IN ('0', '1000', '1500', '2000') THEN 'value' END AS reason
    FROM fielded)"""

LEDGER_FILE_INGEST = f"""
SELECT split, f[1]::BIGINT AS id, f[2] AS txn_type, f[3] AS location, f[4] AS category, f[5] AS ts,
       f[6]::DECIMAL(18, 2) AS amount, f[7]::DECIMAL(18, 2) AS balance
FROM {VALIDATED_LINES} WHERE width = 7 AND reason IS NULL
"""

SCORE_FILE_INGEST = f"""
SELECT f[1]::BIGINT AS id, f[2]::INT AS academy, f[3]::BIGINT AS score_rank,
       count(*) FILTER (split = 'train') AS train_lines, count(*) FILTER (split = 'test') AS test_lines
FROM {VALIDATED_LINES} WHERE width = 3 AND reason IS NULL GROUP BY ALL
"""

ROSTER_FILE_INGEST = f"""
SELECT split, id, max(money) AS money, count(*) AS n_lines, count(DISTINCT money) > 1 AS conflicting,
       count(*) OVER (PARTITION BY id) = 2 AS in_both
FROM (SELECT split, f[1]::BIGINT AS id, f[2]::INT AS money FROM {VALIDATED_LINES} WHERE width <= 2 AND reason IS NULL)
GROUP BY split, id
"""

RAW_LINE_QUARANTINE = (
    f"SELECT file_name, line, reason FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"
)
