from decimal import Decimal

import pytest

from tests.awkward_rows import BATCHES, LEDGER, TOP_UP, make_transaction
from tests.support import assert_same_rows, get_query_plan, table_to_tuples
from tierforge.campus import CARD_PROFILE
from tierforge.operators import ledger
from tierforge.operators.profile import (
    FeatureGroup,
    ProfileSpec,
    compute_partial_totals,
    build_entity_profile,
    finalize_profile,
    merge_totals,
)
from tierforge.plans.store import card_features
from tierforge.session import create_local_df
from tierforge.sources.inputs import LEDGER_SCHEMA, SCHEMAS


def test_card_features_match_hand_computed_values(spark):
    rows = [
        *[make_transaction(1, amount="2.00", balance="98.00")] * 2,
        make_transaction(1, amount="-2.00", balance="98.00"),
        make_transaction(1, category=None, amount="8.00", balance="90.00"),
        make_transaction(1, TOP_UP, None, "50.00", "140.00"),
        make_transaction(1, "卡挂失", None, "0.00", "140.00"),
        make_transaction(2, TOP_UP, None, "20.00", "25.00"),
        make_transaction(3, "圈存转账", "其他", "30.00", "30.00"),
        make_transaction(4, None),
        make_transaction(5, amount=None, balance="7.00"),
    ]
    features = (
        card_features(create_local_df(spark, rows, LEDGER_SCHEMA))
        .toArrow()
        .sort_by("id")
        .to_pydict()
    )
    expected = {
        "id": [1, 3, 5],
        "num_canteen_pos": [2, None, 0],
        "sum_canteen_pos": [4, None, None],
        "num_all_pos": [3, None, 0],
        "avg_all_pos": [4, None, None],
        "max_diff_recharge": [90, None, None],
        "num_of_lost_card": [1, None, None],
        "sum_transfer": [None, 30, None],
        "avg_balance": [113.2, 30, 7],
    }
    assert len(features) == 86
    assert {name: features[name] for name in expected} == expected


def test_maximum_amounts_preserve_decimal_precision(spark):
    max_amount = "9999999999999999.99"
    rows = [
        make_transaction(
            1,
            TOP_UP,
            amount=f"-{max_amount}",
            balance=f"-{max_amount}",
            location=str(location_id),
        )
        for location_id in range(20)
    ]
    features = card_features(create_local_df(spark, rows, LEDGER_SCHEMA)).first()
    assert features.sum_account_recharge == 20 * Decimal(max_amount)
    assert (features.min_diff_recharge, features.sum_diff_recharge) == (
        -2 * Decimal(max_amount),
        -40 * Decimal(max_amount),
    )
    assert features.avg_balance == -float(max_amount)


def test_merged_partial_totals_match_full_aggregation(spark):
    clean_df = ledger.clean_ledger(create_local_df(spark, LEDGER, LEDGER_SCHEMA))
    first_totals_df, second_totals_df = (
        compute_partial_totals(
            clean_df.filter(f"pmod(hash(*), 2) = {bucket}"), CARD_PROFILE
        )
        for bucket in (0, 1)
    )
    merged_df = finalize_profile(
        merge_totals(first_totals_df.union(second_totals_df), CARD_PROFILE),
        CARD_PROFILE,
    )
    assert_same_rows(merged_df, build_entity_profile(clean_df, CARD_PROFILE).toArrow())


def test_profile_with_many_feature_groups_and_disjoint_entity_filter(spark):
    feature_groups = tuple(
        FeatureGroup(f"aisle{n}", f"aisle = {n}", "price", ("sum",)) for n in range(70)
    )
    rows = [
        ("a", 0, 1.5),
        ("a", 69, 2.0),
        ("a", 69, 3.0),
        ("a", 99, 9.0),
        ("b", 62, 1.0),
        ("c", 99, 1.0),
    ]
    sales_df = create_local_df(spark, rows, "shop string, aisle int, price double")
    profiles = (
        build_entity_profile(
            sales_df, ProfileSpec("shop", feature_groups, gate="aisle = 99")
        )
        .orderBy("shop")
        .collect()
    )
    non_null_values = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in profiles
    ]
    assert non_null_values == [
        {"shop": "a", "sum_aisle0": 1.5, "sum_aisle69": 5.0},
        {"shop": "c"},
    ]


@pytest.mark.parametrize(
    "broadcast_hashes",
    [0, 3, 1000],
    ids=["shuffled", "hits broadcast", "all broadcast"],
)
def test_select_first_arrivals_matches_set_difference(
    spark, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(ledger, "BROADCAST_HASHES", broadcast_hashes)
    history_df = create_local_df(spark, LEDGER, LEDGER_SCHEMA).selectExpr(
        "*", "date(NULL) AS delivered_on"
    )
    incoming_df = create_local_df(spark, BATCHES, SCHEMAS["card_batches"])
    new_rows = table_to_tuples(
        ledger.select_first_arrivals(
            incoming_df, ledger.with_pruning_columns(history_df)
        )
    )
    first_delivery_dates = {
        row[:-1]: row[-1]
        for row in reversed(BATCHES)
        if row[0] is not None and row[:-1] not in LEDGER
    }
    assert set(new_rows) == {
        (*row, day, None) for row, day in first_delivery_dates.items()
    } and len(new_rows) == len(first_delivery_dates)


def test_card_features_add_one_shuffle_after_cleaning(spark):
    ledger_df = create_local_df(spark, LEDGER, LEDGER_SCHEMA).repartition(3)
    features_df = card_features(ledger_df)
    clean_df = ledger.clean_ledger(ledger_df)
    assert (
        get_query_plan(features_df).count("Exchange")
        == get_query_plan(clean_df).count("Exchange") + 1
    )
    assert sorted(table_to_tuples(features_df)) == sorted(
        table_to_tuples(build_entity_profile(clean_df, CARD_PROFILE))
    )


def test_finalize_profile_avoids_sort_and_object_hash_aggregate(spark):
    totals_df = compute_partial_totals(
        ledger.clean_ledger(create_local_df(spark, LEDGER, LEDGER_SCHEMA)), CARD_PROFILE
    )
    plan = get_query_plan(finalize_profile(totals_df, CARD_PROFILE))
    assert "ObjectHashAggregate" not in plan and "Sort" not in plan
