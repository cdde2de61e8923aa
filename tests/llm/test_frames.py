from pyspark.sql import functions as F

from tests.support import get_query_plan, table_to_tuples
from tierforge.llm.frames import with_group_aggregates


def test_group_aggregates_on_exploded_rows_avoid_broadcast_join(spark):
    exploded_df = spark.range(50).selectExpr("id", "explode(sequence(0, 33)) AS anchor")
    totals_df = with_group_aggregates(
        exploded_df, "anchor", "id", F.sum, guests=F.lit(1)
    )
    assert "Broadcast" not in get_query_plan(totals_df)
    assert table_to_tuples(totals_df.select("guests")) == [(50,)] * 50 * 34
