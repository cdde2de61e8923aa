"""Tests that the approximate jobs stay within their documented error bounds of exact DuckDB results."""

from decimal import Decimal

import pytest

from tests.awkward_rows import make_transaction
from tests.support import table_to_tuples, run_sql, write_inputs
from tierforge.operators.sketches import approx_heavy_hitters, with_approx_percentile
from tierforge.plans.audits import ledger_heavy_keys_approx
from tierforge.plans.diagnostics import (
    correlated_feature_pruning,
    feature_quantiles_approx,
    feature_ranks_approx,
)
from tierforge.plans.spending import (
    category_active_cards_approx,
    student_median_spend_approx,
)
from tierforge.plans.store_sql import (
    BASE_FEATURES_LONG,
    CLEAN_LEDGER,
    LISTED_CATEGORIES,
    RANKED_FEATURES_LONG,
)


def is_within_rank_error(sorted_values, value, quantile, relative_error):
    """Return whether any occurrence of the value has a rank within the error bound of the target quantile."""
    positions = [
        position
        for position, other in enumerate(sorted_values, start=1)
        if other == value
    ]
    return any(
        abs(position - quantile * len(sorted_values))
        <= relative_error * len(sorted_values) + 1
        for position in positions
    )


def test_feature_quantiles(spark, campus, campus_work):
    values = dict(
        table_to_tuples(
            run_sql(
                campus,
                f"SELECT feature, list(value ORDER BY value) FROM {BASE_FEATURES_LONG} GROUP BY 1",
            )
        )
    )
    quantiles = table_to_tuples(feature_quantiles_approx(spark, campus, campus_work))
    assert len(quantiles) == 89 * 7
    assert all(
        is_within_rank_error(values[feature], value, percent / 100, 0.001)
        for feature, percent, value in quantiles
    )


def test_feature_percentiles(spark, campus, campus_work):
    percentile_sql = "(rank() OVER (PARTITION BY feature ORDER BY value) - 1) / count(*) OVER (PARTITION BY feature)"
    exact = run_sql(
        campus,
        f"SELECT id, feature, value, {percentile_sql} AS share FROM {BASE_FEATURES_LONG}",
    ).to_pandas()
    estimates = feature_ranks_approx(spark, campus, campus_work).toArrow().to_pandas()
    merged = exact.merge(estimates, on=["id", "feature"]).sort_values("value")
    assert len(merged) == len(exact) == len(estimates)
    assert (merged.percentile - merged.share).abs().max() <= 0.01
    assert merged.groupby("feature").percentile.is_monotonic_increasing.all()
    assert merged.groupby(["feature", "value"]).percentile.nunique().max() == 1


def test_percentiles_on_large_skewed_input(spark):
    df = spark.range(300_000).selectExpr(
        "0 AS feature", "double(IF(id BETWEEN 1e5 AND 2e5, 1e5, id)) AS value"
    )
    assert (
        with_approx_percentile(df, 0.01)
        .selectExpr("max(abs(percentile - value / 3e5))")
        .first()[0]
        <= 0.01
    )


def test_active_cardholder_counts(spark, campus):
    exact_sql = f"""
        SELECT category, date_trunc('week', ts)::DATE AS week, count(DISTINCT id) FROM card_ledger
        WHERE id IS NOT NULL AND ts IS NOT NULL AND txn_type = 'POS消费' AND category IN {LISTED_CATEGORIES}
        GROUP BY category, ROLLUP (week)"""
    expected = {
        row[:2]: pytest.approx(row[2], rel=0.05, abs=2)
        for row in table_to_tuples(run_sql(campus, exact_sql))
    }
    assert {
        row[:2]: row[2]
        for row in table_to_tuples(category_active_cards_approx(spark, campus))
    } == expected


def _check_purchase_sizes(spark, data_dir):
    exact_sql = f"""
        SELECT id, list(amount ORDER BY amount) FROM {CLEAN_LEDGER}
        WHERE txn_type = 'POS消费' AND amount IS NOT NULL GROUP BY id"""
    amounts = dict(table_to_tuples(run_sql(data_dir, exact_sql)))
    estimates = table_to_tuples(student_median_spend_approx(spark, data_dir))
    assert len(estimates) == len(amounts)
    for student_id, n_purchases, median, p90 in estimates:
        assert n_purchases == len(amounts[student_id]) and median <= p90
        assert is_within_rank_error(
            amounts[student_id], median, 0.5, 0.01
        ) and is_within_rank_error(amounts[student_id], p90, 0.9, 0.01)


def test_purchase_quantiles(spark, campus):
    _check_purchase_sizes(spark, campus)


def test_purchase_quantiles_preserve_amounts_beyond_double_precision(spark, tmp_path):
    rows = [
        make_transaction(1, amount=str(Decimal("9999999999999999.99") - 3 * n))
        for n in range(9)
    ] + [make_transaction(1), make_transaction(2)]
    _check_purchase_sizes(spark, write_inputs(tmp_path, {"card_ledger": rows}))


def test_heavy_keys(spark, awkward_campus):
    exact_sql = """
        SELECT kind, value, count(*), (SELECT count(*) FROM card_ledger)
        FROM (UNPIVOT (SELECT id::VARCHAR AS id, location FROM card_ledger) ON id, location INTO NAME kind VALUE value)
        GROUP BY kind, value"""
    estimates = {
        row[:2]: row[2]
        for row in table_to_tuples(ledger_heavy_keys_approx(spark, awkward_campus))
    }
    for kind, value, n_rows, total in table_to_tuples(
        run_sql(awkward_campus, exact_sql)
    ):
        estimate = estimates.pop((kind, value), None)
        if estimate is None:
            assert n_rows < 0.005 * total
        else:
            assert n_rows >= 0.004 * total and abs(estimate - n_rows) <= total / 1000
    assert not estimates


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 251 = 1 THEN -2 WHEN id % 3 > 0 THEN id END AS code"
    )
    assert table_to_tuples(approx_heavy_hitters(df, ["code"], 0.005, 0.0005)) == [
        ("code", "-1", pytest.approx(2000, abs=200))
    ]


def test_pruning_matches_pandas_correlations(spark, campus, campus_work):
    long_ranks = run_sql(
        campus,
        f"SELECT id, feature || '_ranking' AS name, ranking FROM {RANKED_FEATURES_LONG}",
    ).to_pandas()
    ranks = long_ranks.pivot(index="id", columns="name", values="ranking")
    correlations = ranks.corr()
    selected_features = []
    expected = []
    for name in sorted(ranks):
        correlated_feature = next(
            (
                other
                for other in selected_features
                if abs(correlations[name][other]) >= 0.95
            ),
            None,
        )
        if ranks[name].nunique() < 2:
            expected.append((name, "constant", None, None))
        elif correlated_feature:
            expected.append(
                (
                    name,
                    "redundant",
                    correlated_feature,
                    pytest.approx(correlations[name][correlated_feature]),
                )
            )
        else:
            selected_features.append(name)
            expected.append((name, "kept", None, None))
    assert (
        table_to_tuples(correlated_feature_pruning(spark, campus, campus_work))
        == expected
    )
