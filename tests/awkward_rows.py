"""Edge-case rows for every rule. All data is synthetic, and the malformed text lines are intentional."""

from datetime import date, datetime
from decimal import Decimal

BUY, TOP_UP = "POS消费", "卡充值"
NOON = datetime(2024, 3, 1, 12)


def make_transaction(
    student_id,
    txn_type=BUY,
    category="食堂",
    amount="1.00",
    balance="10.00",
    ts=NOON,
    location="till",
):
    decimal_values = [
        None if value is None else Decimal(value) for value in (amount, balance)
    ]
    return (student_id, txn_type, location, category, ts, *decimal_values)


LEDGER = [
    # Exact duplicates, the same row with the amount negated, and rows that differ only by null vs. empty string.
    *[make_transaction(1, amount="2.00")] * 3,
    make_transaction(1, amount="-2.00"),
    make_transaction(1, location=None),
    make_transaction(1, location=""),
    make_transaction(1, TOP_UP, None, "50.00", "20.00"),
    make_transaction(1, TOP_UP, None, None, "20.00"),
    # Card events and balances with tied timestamps.
    make_transaction(
        1, "卡片开户", None, "0.00", "-3.00", datetime(2024, 7, 31, 23, 59, 59)
    ),
    make_transaction(
        1, "卡挂失", None, "0.00", "4.00", datetime(2024, 7, 31, 23, 59, 59)
    ),
    make_transaction(2, "卡挂失", None, None, None),
    make_transaction(2, "卡片销户", None, "0.00", None),
    # A student who passes the filter without a purchase, one excluded by a null type, and near-miss values.
    make_transaction(3, "圈存转账", "其他", "30.00"),
    make_transaction(4, None),
    make_transaction(5, amount=None, balance=None, ts=None),
    make_transaction(6, "pos消费", "食堂 "),
    make_transaction(6, "", ""),
    # Means that are equal in exact arithmetic but differ in floating point.
    make_transaction(7, amount="0.10"),
    make_transaction(7, amount="0.20"),
    make_transaction(8, amount="0.15"),
    # A history that starts before the first transaction in a listed category, with inactive months in between.
    make_transaction(9, TOP_UP, None, ts=datetime(2023, 11, 30, 23, 59, 59)),
    make_transaction(9, ts=datetime(2024, 4, 1)),
    make_transaction(-(2**63), amount="-90000000000.01", balance="-90000000000.00"),
    make_transaction(2**63 - 1, balance="90000000000.00"),
    make_transaction(77),
    make_transaction(None),
    *[(None,) * 7] * 2,
]

FIRST_DAY = date(2024, 6, 1)
LAST_DAY = date(2024, 9, 1)
BATCHES = [
    (*make_transaction(1, amount="2.00"), FIRST_DAY),
    (*make_transaction(1, amount="-1.00"), FIRST_DAY),
    (*make_transaction(1, amount="-1.00"), LAST_DAY),
    (*make_transaction(5, amount=None, balance=None, ts=None), FIRST_DAY),
    (*make_transaction(5, ts=None), FIRST_DAY),
    (*make_transaction(2, ts=datetime(2024, 5, 30, 23, 59, 59)), FIRST_DAY),
    (*make_transaction(88, ts=datetime(2024, 5, 31)), FIRST_DAY),
    *[(*make_transaction(None), LAST_DAY)] * 2,
]

RUN, VOID_RUN = date(2024, 1, 5), date(2024, 1, 6)
CARD_LINES = [
    *["\ufeff1,,,,,,"] * 2,
    '1,a,"b,""c""",,"",-0.5,"7"',
    "1,,,,,,",
    "1,,,,,9999999999999999.99,-9999999999999999.99",
    '1,a,"' + 'x""' * 3000 + '",c, ,1,2',
    "1,a\\,b,c\u2028,d,1,2",
    "",
    " ",
    "1,a,b,c,d,1",
    "1,a,b,c,d,1,2,",
    '1,a"b,c,d,e,1,2',
    '1,"a"b,c,d,e,1,2',
    '1,a,b,c,d,1,"2',
    '1,a,b,c,d,1,2,"',
    " 1,a,b,c,d,1,2",
    "１,a,b,c,d,1,2",
    "1234567890123456789,a,b,c,d,1,2",
    "1,a,b,c,d,1.234,2",
    "1,a,b,c,d,1e3,2",
    "1,a,b,c,d,.5,2",
    "1,a,b,c,d,1,2\u2028",
]

EDGE_CASE_ROWS = {
    "card_ledger": LEDGER,
    "card_batches": BATCHES,
    "score_train": [
        (1, 500, 4),
        (1, 500, 4),
        (1, 499, 4),
        (2, None, 1),
        (2, 500, None),
        (3, 501, 0),
        (66, 502, None),
    ],
    "score_test": [(1, 500, 4), (4, None, None), (7, 500, 2), (8, 503, 3), (9, 503, 6)],
    "subsidy_train": [(1, 0), (2, 1000), (3, 1500), (4, 2000), (7, 0), (-(2**63), 0)],
    "student_test": [(1,), (5,), (6,), (8,), (9,), (10,), (2**63 - 1,)],
    "raw_lines": [
        *[("card_test.txt", line) for line in CARD_LINES],
        *[
            ("score_train.txt", line)
            for line in ('007,"01",', "7,1,", "7,1234567890,1", "7,-1,1", ",1,1")
        ],
        *[
            ("subsidy_train.txt", line)
            for line in ("5,0", '5,"2000"', "5,", "5,01000", "5,1000 ", "5")
        ],
        *[("studentID_test.txt", line) for line in ("5", '"5"', '""', "5,0")],
        ("Card_train.txt", "1,,,,,,"),
        ("../notes.txt", ""),
    ],
    "tier_submissions": [
        (1, 0, RUN, 1),
        (1, 1500, RUN, 1),
        (1, 1000, RUN, 2),
        (2, None, RUN, 1),
        (2, 1000, RUN, 7),
        (99, 2000, RUN, 3),
        (1, -1, VOID_RUN, 1),
    ],
    "stage_votes": [
        (1, "0vsRest", 250),
        (2, "0vsRest", 251),
        (2, "2vs3", 500),
        (3, "1vs23", 0),
        (4, "0vsRest", 501),
        (4, "0VSREST", 300),
        *[
            (7, stage, votes)
            for stage in ("0vsRest", "1vs23", "2vs3")
            for votes in (None, -1, 10, 500)
        ],
    ],
    "events": [
        (1, NOON, -1, "click", float("nan"), None),
        (1, NOON, -1, "view", float("-inf"), None),
        *[(1, NOON, -2, "purchase", value, None) for value in (2.5, 2.5, -2.5, None)],
        (2, NOON, -3, "signup", 1.0, None),
        (3, None, -4, "Click", 1.0, None),
        (4, None, None, "click", 1.0, None),
    ],
}
