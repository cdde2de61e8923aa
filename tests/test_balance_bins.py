"""Tests for balance binning on ledgers with high-cardinality balances."""

from decimal import Decimal

import pytest

from tests.support import assert_same_rows, run_sql, write_inputs
from tierforge.campus import BIN_COUNTS
from tierforge.plans import ledger, ledger_sql


@pytest.mark.parametrize("step", ["0.01", "250000000000.01"])
def test_aggregate_row_count_is_bounded_by_bin_count(spark, tmp_path, calls_of, step):
    # With 36,000 steps, some balances fall exactly on bin edges for every bin count.
    rows = [
        (
            n % 50,
            "POS消费" if n % 3 else "卡充值",
            None,
            None,
            None,
            Decimal(n % 7 - 3) or None,
            n * Decimal(step),
        )
        for n in range(-6_000, 30_001)
    ]
    data_dir = write_inputs(tmp_path, {"card_ledger": rows + rows[::10]})
    with_bin_rows_calls = calls_of(ledger, "with_bin_rows")
    bins_df = ledger.balance_equal_width_bins(spark, data_dir)
    assert_same_rows(bins_df, run_sql(data_dir, ledger_sql.BALANCE_EQUAL_WIDTH_BINS))
    [(totals_df, *_)] = with_bin_rows_calls
    assert totals_df.count() <= sum(BIN_COUNTS)
