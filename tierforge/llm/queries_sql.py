"""DuckDB reference SQL for the queries in :mod:`tierforge.llm.queries` that can be expressed in SQL."""

COPIED_WORDS_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
copied AS (SELECT doc_id, place FROM windows QUALIFY min(doc_id) OVER (PARTITION BY passage) < doc_id),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN (SELECT doc_id, place + unnest(range(13)) AS place FROM copied) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

URL_VERDICTS_SQL = """
WITH urls AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules (tier, decision, site, prefix) AS (
    VALUES (0, 'allow', 'com', '/'), (0, 'block', 'example.com', '/en/'), (0, 'allow', 'www.example.com', '/en/'),
        (0, 'block', 'net', '/es/'), (0, 'block', 'net', '/fr/'),
        (1, 'block', '*casino*', ''), (1, 'block', '*-bets.*', ''), (1, 'block', 'adult-*', ''),
        (1, 'block', '*porn*', ''), (1, 'block', 'xxx', ''), (1, 'block', '*cheap*pills*', ''),
        (1, 'block', 'spam-*', '')
)
SELECT page_id, host, path, if(tier = 0, site || prefix, NULL) AS rule, coalesce(decision, 'allow') AS verdict,
    if(tier = 1, site || prefix, NULL) AS keyword_rule
FROM urls LEFT JOIN rules ON ('.' || host) GLOB ('*.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY tier, length(site || prefix) DESC) = 1
"""
