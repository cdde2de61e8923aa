from decimal import Decimal

from tests.support import get_query_plan, table_to_tuples
from tierforge.operators.cells import as_doubles, as_filled_array
from tierforge.session import checkpoint, create_local_df


def test_codegen_feature_arrays_match_interpreted_arrays(spark):
    rows = [(None, float("nan"), 3), (Decimal("0.29"), None, None)]
    df = checkpoint(
        create_local_df(
            spark, rows, "spent decimal(29,2), rate double, `n rows` bigint"
        )
    )
    codegen_df = df.selectExpr(as_doubles(df.columns))
    assert "lambda" not in get_query_plan(codegen_df)
    assert table_to_tuples(codegen_df) == table_to_tuples(
        df.selectExpr(as_filled_array(df.columns))
    )
    assert table_to_tuples(codegen_df) == [([0, 0, 3],), ([0.29, 0, 0],)]
