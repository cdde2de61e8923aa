from tests.support import get_query_plan, table_to_tuples
from tierforge.plans.store import FeatureStore, join_features
from tierforge.sources.students import CampusInputs


def test_feature_tables_are_never_broadcast(spark):
    joined_df = join_features(
        spark.range(3), [spark.range(2).selectExpr("id", "id + 5 AS spent")]
    )
    assert "Broadcast" not in get_query_plan(joined_df)
    assert sorted(table_to_tuples(joined_df)) == [(0, 5), (1, 6), (2, None)]


def test_feature_store_lowers_huge_method_limit_unless_configured(spark, tmp_path):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(conf_key, "20000")
    for session in (default_session, configured_session):
        FeatureStore(session, CampusInputs(), str(tmp_path))
    assert (
        default_session.conf.get(conf_key),
        configured_session.conf.get(conf_key),
    ) == ("8000", "20000")


def test_decimal_tables_are_joined_last_and_column_order_is_preserved(spark, calls_of):
    spend_df = spark.range(1).selectExpr(
        "id", "CAST(id + 2 AS DECIMAL(29, 2)) AS spent"
    )
    ranks_df = spark.range(1).selectExpr("id", "id + 1 AS place")
    join_calls = calls_of(type(spend_df), "join")
    assert table_to_tuples(join_features(spark.range(1), [spend_df, ranks_df])) == [
        (0, 2, 1)
    ]
    assert [call[1].columns for call in join_calls] == [
        ranks_df.columns,
        spend_df.columns,
    ]
