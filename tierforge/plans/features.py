"""Jobs that build, store and export features."""

import datetime
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import (
    BASE_FEATURES,
    CARD_PROFILE,
    CATEGORIES,
    FEATURE_FAMILIES,
    MATRIX_FEATURES,
    RANKING_FEATURES,
)
from tierforge.functions.arithmetic import stable_weighted_mean
from tierforge.functions.sql_text import literal
from tierforge.operators.cells import (
    EXACT_VALUE_COLUMNS,
    as_array,
    reindex_features,
    melt_exact,
    melt,
    name_features,
)
from tierforge.operators.ledger import clean_ledger
from tierforge.operators.profile import (
    STATISTICS,
    compute_cumulative_totals,
    compute_partial_totals,
    finalize_profile,
    unpivot_profile,
)
from tierforge.operators.ranking import rank_against_reference, rank_distinct_values
from tierforge.plans.store import FeatureStore, card_features
from tierforge.session import resolve_work_dir
from tierforge.sources.csv_tables import read_csv_table, write_csv_table
from tierforge.sources.inputs import read_input


def feature_store_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the card, score, id and ranking tables, and return summary statistics for their 189 stored features."""

    def summarize_table(family: str, df: DataFrame) -> DataFrame:
        columns = FEATURE_FAMILIES[family]
        summary = (
            melt(df, [], as_array(columns))
            .groupBy("feature")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("count(value) AS n_filled"),
                F.expr("min(value) AS min_value"),
                F.expr("max(value) AS max_value"),
                F.expr(f"{stable_weighted_mean('value', '1')} AS mean_value"),
            )
        )
        return reindex_features(spark, summary, columns).selectExpr(
            f"{literal(family)} AS feature_table", "*"
        )

    tables = FeatureStore.open(spark, data_dir, work_dir).tables()
    stats_df = reduce(
        DataFrame.union, [summarize_table(family, df) for family, df in tables.items()]
    )
    return stats_df.fillna(0, ["n_rows", "n_filled"])


def card_features_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the 85 card features per cardholder, and return one row per cardholder and feature group."""
    return unpivot_profile(
        FeatureStore.open(spark, data_dir, work_dir, "ledger").card(), CARD_PROFILE
    )


def score_features_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each academic rank, normalized by the maximum rank in its academy."""
    return FeatureStore.open(spark, data_dir, work_dir, "scores").score()


def id_features_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the bin indices of every student ID on the roster at eleven resolutions."""
    return FeatureStore.open(
        spark, data_dir, work_dir, "labelled", "unlabelled"
    ).id_bins()


def ranking_features_build(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the dense rank of each base feature for every student on the roster, and return the ranks in long format."""
    ranks_df = melt(
        FeatureStore.open(spark, data_dir, work_dir).ranking(),
        ["id"],
        as_array(RANKING_FEATURES, "bigint"),
    )
    return name_features(ranks_df, BASE_FEATURES).withColumnRenamed("value", "ranking")


def feature_matrix_assemble(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the 189-feature model input matrix, and return it in long format."""
    matrix = FeatureStore.open(spark, data_dir, work_dir).matrix()
    return name_features(
        melt(matrix, ["split", "id", "money"], as_array(MATRIX_FEATURES)),
        MATRIX_FEATURES,
    )


def feature_csv_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the card features to CSV with Chinese category names, and read the non-null values back in long format."""
    chinese_names = {
        f"{statistic}_{english_name}_pos": f"{statistic}_{category}_pos"
        for category, english_name in CATEGORIES.items()
        for statistic in STATISTICS
    }
    features = card_features(read_input(spark, data_dir, "card_ledger"))
    features = features.toDF(
        *[chinese_names.get(name, name) for name in features.columns]
    )
    csv_dir = f"{resolve_work_dir(spark, work_dir)}/csv"
    feature_names = features.columns[1:]
    write_csv_table(features, csv_dir, "card_features")
    long_df = melt(
        read_csv_table(spark, csv_dir, "card_features", features.schema),
        ["id"],
        as_array(feature_names),
    )
    return name_features(long_df.filter("value IS NOT NULL"), feature_names)


def card_features_month_end(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    only: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Write point-in-time snapshots of the card features at each month end, so training can exclude later transactions.

    The ledger is aggregated once by month, then accumulated across months. Each snapshot is a partition;
    ``only`` selects the month-end partitions to overwrite and leaves the others unchanged.
    """
    ledger = read_input(spark, data_dir, "card_ledger").filter(
        "id IS NOT NULL AND ts IS NOT NULL"
    )
    if only:
        ledger = ledger.filter(f"date(ts) <= DATE '{max(only)}'")
    month_end_expr = "unix_date(last_day(date(ts)))"
    epoch_days = sorted(
        day for (day,) in ledger.selectExpr(month_end_expr).distinct().collect()
    )
    month_ends_array = f"CAST(array({', '.join(map(str, epoch_days))}) AS ARRAY<INT>)"

    transactions = clean_ledger(ledger).selectExpr(
        "*", f"int(array_position({month_ends_array}, {month_end_expr})) AS period"
    )
    totals = compute_cumulative_totals(
        compute_partial_totals(transactions, CARD_PROFILE, ["period"]),
        CARD_PROFILE,
        "period",
        len(epoch_days),
    )
    snapshots = (
        finalize_profile(totals, CARD_PROFILE, ["period"])
        .selectExpr(
            "*",
            f"date_from_unix_date(element_at({month_ends_array}, period)) AS month_end",
        )
        .drop("period")
    )
    partition_filter = (
        F.col("month_end").isin(list(only))
        if only
        else F.expr("unix_date(month_end)").isin(epoch_days)
    )
    path = f"{resolve_work_dir(spark, work_dir)}/card_snapshots"
    writer = snapshots.filter(partition_filter).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="month_end")
    stored_df = (
        spark.read.schema(snapshots.schema).parquet(path).filter(partition_filter)
    )
    return unpivot_profile(
        stored_df.selectExpr("month_end", "* EXCEPT (month_end)"), CARD_PROFILE
    )


def frozen_ranks_for_test_students(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rank unlabelled students against the training set only, so that new students do not change training ranks.

    The training values and their ranks are written to the ``frozen_ranks`` feature table.
    """
    store = FeatureStore.open(spark, data_dir, work_dir)
    long_df = melt_exact(
        store.base(), ["id", "in_train", "in_test"], BASE_FEATURES, reused=True
    )
    train_ranks = rank_distinct_values(
        long_df.filter("in_train"), ["feature"], EXACT_VALUE_COLUMNS
    )
    named_ranks = name_features(
        train_ranks.selectExpr("*", "feature AS feature_index"), BASE_FEATURES
    )
    frozen_ranks = store.table("frozen_ranks").replace(named_ranks)
    test_ranks = rank_against_reference(
        long_df.filter("in_test"),
        frozen_ranks.withColumn("feature", F.col("feature_index")),
    )
    return name_features(test_ranks, BASE_FEATURES).select(
        "id", "feature", "value", "frozen_rank", "seen"
    )
