import random
from decimal import Decimal

from tests.support import get_query_plan, table_to_tuples
from tierforge.functions.arithmetic import to_minor_units
from tierforge.session import checkpoint, create_local_df


def test_to_minor_units_uses_doubles_and_is_exact_at_every_magnitude(spark):
    rng = random.Random(0)
    cents = [
        rng.randrange(1 - 10**digits, 10**digits)
        for digits in range(1, 19)
        for _ in range(500)
    ]
    cents += [sign * (10**14 + offset) for sign in (1, -1) for offset in (-1, 0, 1)]
    amounts = [[Decimal(value).scaleb(-2)] for value in cents]
    cents_df = checkpoint(
        create_local_df(spark, [*amounts, [None]], "amount decimal(18,2)")
    ).selectExpr(to_minor_units("amount"))
    assert "rint" in get_query_plan(cents_df)
    assert [value for (value,) in table_to_tuples(cents_df)] == [*cents, None]
