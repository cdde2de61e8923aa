from datetime import date

from tests.awkward_rows import make_transaction
from tests.support import get_query_plan, table_to_tuples
from tierforge.session import create_local_df
from tierforge.sources.incremental import LedgerTable
from tierforge.sources.inputs import SCHEMAS


def test_delivery_credits_push_down_filter_to_skip_history(spark, tmp_path):
    early_date = date(2024, 6, 25)
    late_date = date(2024, 6, 27)
    rows = [
        (*make_transaction(1), None, None),
        (*make_transaction(2), early_date, late_date),
        (*make_transaction(3), None, late_date),
    ]
    ledger = LedgerTable(spark, str(tmp_path))
    ledger.insert(
        create_local_df(spark, rows, f"{SCHEMAS['card_batches']}, moved_from date"),
        "load",
    )
    credits_df = ledger.delivery_credits().drop("ts")
    assert (
        "PushedFilters: [Or(IsNotNull(delivered_on),IsNotNull(moved_from))]"
        in get_query_plan(credits_df)
    )
    assert sorted(table_to_tuples(credits_df)) == [
        (2, early_date, 1),
        (2, late_date, -1),
        (3, late_date, -1),
    ]
