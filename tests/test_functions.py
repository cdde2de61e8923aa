import itertools
import math
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import table_to_tuples
from tierforge.campus import MATRIX_FEATURES, STAGES
from tierforge.functions.arithmetic import (
    equal_width_bin,
    exact_mean,
    to_minor_units,
    money_sum,
)
from tierforge.functions.delimited import unquote_field, line_matches, split_fields
from tierforge.functions.sql_text import literal, quoted
from tierforge.functions.stages import (
    exit_stage_sql,
    predicted_tier_sql,
    select_by_name,
)
from tierforge.session import create_local_df


@pytest.mark.parametrize(
    "values",
    [
        range(7),
        [5],
        [0, 1],
        range(-50, 51),
        [-(2**63), -1, 0, 1, 2**62, 2**63 - 2, 2**63 - 1],
    ],
    ids=str,
)
def test_equal_width_bins_are_exact_and_right_inclusive(spark, values):
    low = min(values)
    high = max(values)
    bin_counts = (2, 3, 10000)
    df = create_local_df(spark, [(value,) for value in [*values, None]], "x bigint")
    binned_df = df.selectExpr(
        "x", *[equal_width_bin("x", low, high, n) for n in bin_counts]
    )
    expected = [
        (
            x,
            *[
                max(math.ceil(Fraction((x - low) * n, high - low or 1)) - 1, 0)
                for n in bin_counts
            ],
        )
        for x in values
    ]
    assert table_to_tuples(binned_df) == [*expected, (None, None, None, None)]


def test_equal_fractions_give_equal_means(spark):
    totals = [
        ("0.30", 2),
        ("0.15", 1),
        ("1.05", 7),
        ("1.00", 3),
        ("29999999999999999.97", 3),
    ]
    df = create_local_df(
        spark,
        [(Decimal(total), n) for total, n in totals],
        "total decimal(29,2), n bigint",
    )
    assert table_to_tuples(df.selectExpr(exact_mean("total", "n"))) == [
        (float(Fraction(total) / n),) for total, n in totals
    ]


def test_money_sum_is_exact_beyond_64_bits(spark):
    amounts = [Decimal("9999999999999999.99")] * 30 + [
        Decimal("-0.07"),
        Decimal("-12345678901.23"),
    ]
    df = create_local_df(
        spark, [(amount,) for amount in amounts], "amount decimal(18,2)"
    )
    assert df.selectExpr(money_sum(to_minor_units("amount"))).first()[0] == sum(amounts)


def _reference_parse_fields(line):
    fields = []
    for token in line.split(","):
        if fields and fields[-1].count('"') % 2:
            fields[-1] += "," + token
        else:
            fields.append(token)
    for field in fields:
        is_quoted = (
            len(field) > 1
            and field[0] == field[-1] == '"'
            and '"' not in field[1:-1].replace('""', "")
        )
        if '"' in field and not is_quoted:
            return None
    return [
        (field[1:-1].replace('""', '"') if '"' in field else field) or None
        for field in fields
    ]


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    df = create_local_df(spark, [(line,) for line in lines], "line string")
    df = df.selectExpr("*", f"{split_fields('line')} AS f")
    is_valid = " OR ".join(line_matches("line", [None] * n) for n in range(1, 9))
    parsed_df = df.selectExpr(
        "line", f"IF({is_valid}, transform(f, x -> {unquote_field('x')}), NULL)"
    )
    assert dict(table_to_tuples(parsed_df)) == {
        line: _reference_parse_fields(line) for line in lines
    }


def test_sql_quoting_preserves_special_characters(spark):
    text = "it's a \\ `食堂`"
    row = spark.range(1).selectExpr(f"{literal(text)} AS {quoted(text)}").first()
    assert row.asDict() == {text: text}


def test_exit_stage_determines_predicted_tier(spark):
    votes = [(0, 1, 1), (1, 0, 1), (1, 1, 0), (1, 1, 1), (0, None, None), (1, None, 0)]
    pass_conditions = ["a = 1", "b = 1", "c = 1"]
    routed_df = create_local_df(spark, votes, "a int, b int, c int").selectExpr(
        predicted_tier_sql(STAGES, pass_conditions, 2000),
        exit_stage_sql(STAGES, pass_conditions),
    )
    expected = [
        (0, "0vsRest"),
        (1000, "1vs23"),
        (1500, "2vs3"),
        (2000, "2vs3"),
        (0, "0vsRest"),
        (None, "1vs23"),
    ]
    assert table_to_tuples(routed_df) == expected


def test_select_by_name_deduplicates_and_is_case_sensitive():
    assert select_by_name(
        ["b_pos_rank", "A_RANKING", "a_pos", "money"], ["pos", "rank"]
    ) == ("a_pos", "b_pos_rank")


def test_stage_inputs():
    assert len(MATRIX_FEATURES) == 189
    assert [len(stage.inputs) for stage in STAGES] == [183, 67, 67]
    unused_features = set(MATRIX_FEATURES) - set(STAGES[0].inputs)
    assert {name.split("_", 1)[1] for name in unused_features} == {
        "transfer",
        "of_open_card",
        "of_close_card",
    }
    assert not any(
        name.endswith("_ranking") or name.startswith("id") for name in STAGES[1].inputs
    )
