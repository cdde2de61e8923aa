"""DuckDB SQL for the cleaned ledger and the feature tables, used as building blocks by the other queries."""

from tierforge.campus import BIN_COUNTS, CATEGORIES

LISTED_CATEGORIES = "(" + ", ".join(f"'{category}'" for category in CATEGORIES) + ")"
CATEGORY_NAMES = (
    "(VALUES " + ", ".join(map(str, CATEGORIES.items())) + ") AS c(category, english)"
)
BIN_RESOLUTIONS = (
    "(VALUES "
    + ", ".join(f"({k}, {n})" for k, n in enumerate(BIN_COUNTS))
    + ") AS r(k, n_bins)"
)
STAGE_TIERS = (
    "(VALUES ('0vsRest', 0), ('1vs23', 1000), ('2vs3', 1500)) AS s(stage, tier)"
)
# Sum as decimals so that large values of opposite sign cancel exactly.
MEAN_VALUE = "avg(value::DECIMAL(38, 15))"


def clean_ledger_sql(ledger: str) -> str:
    return f"""(
        SELECT id, txn_type, location, category, ts, abs(amount) AS amount, balance,
               (balance::DECIMAL(19, 2) - abs(amount))::DECIMAL(19, 2) AS diff
        FROM (SELECT DISTINCT * FROM {ledger} WHERE id IS NOT NULL))"""


def mean(column: str) -> str:
    """Return SQL for a mean that rounds only once, so equal fractions produce identical doubles."""
    return f"(sum({column}) * 100)::HUGEINT::DOUBLE / (100 * count({column}))"


def equal_width_bin_sql(value: str) -> str:
    """Return SQL that assigns an integer to one of ``n_bins`` equal-width bins spanning the range of all rows."""
    low = f"min({value}::HUGEINT) OVER ()"
    high = f"max({value}::HUGEINT) OVER ()"
    span = f"({high} - {low})"
    return f"CASE WHEN {value} = {low} THEN 0 ELSE (({value} - {low}) * n_bins + {span} - 1) // {span} - 1 END::INT"


def card_feature_groups_sql(cleaned_ledger: str, group_by: str = "id") -> str:
    """Return SQL for the card features of a cleaned ledger, one row per ``group_by`` key and feature group."""
    return f"""(
        WITH ledger AS {cleaned_ledger},
        kinds(txn_type, feature_group, reported) AS (VALUES
            ('POS消费', 'all_pos', 'max min avg sum num'), ('圈存转账', 'transfer', 'max min avg sum num'),
            ('支付领取', 'payget', 'max min avg sum num'), ('卡充值', 'account_recharge', 'max min avg sum num'),
            ('卡片开户', 'of_open_card', 'num'), ('卡片销户', 'of_close_card', 'num'), ('卡挂失', 'of_lost_card', 'num'),
            (NULL, 'diff_recharge', 'max min avg sum'), (NULL, 'balance', 'max min avg')),
        feature_groups AS (
            SELECT feature_group, reported FROM kinds
            UNION ALL SELECT english || '_pos', 'max min avg sum num' FROM {CATEGORY_NAMES}),
        measured AS (
            SELECT {group_by}, 'diff_recharge' AS feature_group, diff AS x FROM ledger WHERE txn_type = '卡充值'
            UNION ALL SELECT {group_by}, 'balance', balance FROM ledger
            UNION ALL SELECT {group_by}, feature_group, amount FROM ledger JOIN kinds USING (txn_type)
            UNION ALL SELECT {group_by}, english || '_pos', amount FROM ledger JOIN {CATEGORY_NAMES} USING (category)
                      WHERE txn_type = 'POS消费'),
        totals AS (
            SELECT {group_by}, feature_group, max(x) AS hi, min(x) AS lo, {mean("x")} AS mean, sum(x) AS total, count(x) AS n
            FROM measured GROUP BY ALL),
        wanted AS (
            FROM (SELECT DISTINCT {group_by} FROM ledger WHERE txn_type IS NOT NULL AND category IN {LISTED_CATEGORIES}), feature_groups)
        SELECT {group_by}, feature_group, reported,
               CASE WHEN 'max' IN reported THEN hi END AS max_value,
               CASE WHEN 'min' IN reported THEN lo END AS min_value,
               CASE WHEN 'avg' IN reported THEN mean END AS avg_value,
               CASE WHEN 'sum' IN reported THEN total END::DECIMAL(29, 2) AS sum_value,
               CASE WHEN 'num' IN reported THEN n END AS num_value
        FROM wanted LEFT JOIN totals USING ({group_by}, feature_group))"""


def card_features_long_sql(ledger: str) -> str:
    """Return SQL for the 85 card features in long format: ``id``, ``feature`` and ``value``."""
    return f"""(
        SELECT id, statistic || '_' || feature_group AS feature,
               CASE statistic WHEN 'max' THEN max_value::DOUBLE WHEN 'min' THEN min_value::DOUBLE
                              WHEN 'avg' THEN avg_value WHEN 'sum' THEN sum_value::DOUBLE
                              ELSE num_value::DOUBLE END AS value
        FROM (SELECT *, unnest(string_split(reported, ' ')) AS statistic FROM {card_feature_groups_sql(clean_ledger_sql(ledger))}))"""


def score_features_long_sql(scores: str) -> str:
    return f"""(
        SELECT id, unnest(['academy', 'score_rank', 'nstudent_of_academy', 'rate_rank']) AS feature,
               unnest([academy::DOUBLE, score_rank::DOUBLE, nstudent_of_academy::DOUBLE, rate_rank]) AS value
        FROM {scores})"""


CLEAN_LEDGER = clean_ledger_sql("card_ledger")
LEDGER_WITH_DELIVERIES = (
    "(FROM card_ledger UNION ALL SELECT * EXCLUDE (delivered_on) FROM card_batches)"
)
STUDENTS = "(SELECT id FROM subsidy_train UNION SELECT id FROM student_test)"
SCORE_ROWS = """(
    SELECT *, score_rank / nullif(nstudent_of_academy, 0) AS rate_rank
    FROM (SELECT *, CASE WHEN academy IS NOT NULL THEN max(score_rank) OVER (PARTITION BY academy) END
                    AS nstudent_of_academy
          FROM (FROM score_train UNION FROM score_test)))"""
BEST_SCORES = f"""(
    FROM {SCORE_ROWS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY score_rank NULLS LAST, academy NULLS LAST) = 1)"""
ID_BINS = f"(SELECT id, k, n_bins, {equal_width_bin_sql('id')} AS bin FROM {STUDENTS}, {BIN_RESOLUTIONS})"
ID_FEATURES_LONG = (
    f"(SELECT id, 'id_' || k AS feature, bin::DOUBLE AS value FROM {ID_BINS})"
)


def base_features_long_sql(ledger: str) -> str:
    """Return SQL for each student's 89 base features. ``stored`` preserves nulls and ``value`` fills them with 0."""
    return f"""(
        WITH cells AS (FROM {card_features_long_sql(ledger)} UNION ALL FROM {score_features_long_sql(BEST_SCORES)})
        SELECT id, feature, cells.value AS stored, coalesce(cells.value, 0) AS value
        FROM (FROM {STUDENTS}, (SELECT DISTINCT feature FROM cells)) LEFT JOIN cells USING (id, feature))"""


def ranked_features_long_sql(ledger: str) -> str:
    return f"(SELECT *, dense_rank() OVER (PARTITION BY feature ORDER BY value) AS ranking FROM {base_features_long_sql(ledger)})"


BASE_FEATURES_LONG = base_features_long_sql("card_ledger")
RANKED_FEATURES_LONG = ranked_features_long_sql("card_ledger")
FEATURE_MATRIX_LONG = f"""(
    WITH ranked AS {RANKED_FEATURES_LONG},
    cells AS (
        SELECT id, feature, stored AS value FROM ranked
        UNION ALL SELECT id, feature || '_ranking', ranking FROM ranked
        UNION ALL FROM {ID_FEATURES_LONG}),
    lists AS (SELECT 'train' AS split, id, money FROM subsidy_train UNION ALL SELECT 'test', id, NULL FROM student_test)
    SELECT split, id, money, feature, value FROM lists JOIN cells USING (id))"""
