"""Feature diagnostics: distributions, drift, correlation and class separation."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import BASE_FEATURES, BIN_COUNTS, RANKING_FEATURES, STAGES
from tierforge.functions.arithmetic import ratio, stable_weighted_mean
from tierforge.functions.sql_text import literal, sql_literals
from tierforge.operators.cells import (
    EXACT_VALUE_COLUMNS,
    as_filled_array,
    reindex_features,
    melt_exact,
    melt,
    name_features,
)
from tierforge.operators.correlation import correlation_matrix
from tierforge.operators.metrics import auc_expr
from tierforge.operators.ordering import running_totals
from tierforge.operators.scaling import get_value_range, with_bin_rows
from tierforge.operators.sketches import (
    approx_feature_quantiles,
    with_approx_percentile,
)
from tierforge.plans.store import FeatureStore
from tierforge.session import checkpoint, create_local_df
from tierforge.sources.students import read_students

PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def _weighted_mean_expr(weight_col: str) -> str:
    """Return a SQL aggregate for the mean of a feature's distinct values, weighted by ``weight_col``."""
    return stable_weighted_mean("value", weight_col)


def id_bin_tier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subsidy rate per student ID bin, to show which bin resolutions are predictive."""
    students = read_students(spark, data_dir)
    return (
        with_bin_rows(students, "id", get_value_range(students, "id"), BIN_COUNTS)
        .groupBy("n_bins", "bin")
        .agg(
            F.expr("count(*) AS n_students"),
            F.expr("count(money) AS n_labelled"),
            F.expr("count_if(money > 0) AS n_paid"),
            F.expr(f"{ratio('count_if(money > 0)', 'count(money)')} AS paid_rate"),
            F.expr("avg(money) AS mean_money"),
        )
    )


def train_test_feature_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Measure each base feature's drift between the train (labelled) and test (unlabelled) splits.

    ``max_gap`` is the exact Kolmogorov-Smirnov distance between the two splits.
    """
    value_counts = (
        melt_exact(
            FeatureStore.open(spark, data_dir, work_dir).base(),
            ["in_train", "in_test"],
            BASE_FEATURES,
        )
        .groupBy("feature", *EXACT_VALUE_COLUMNS)
        .agg(F.expr("count_if(in_train) AS train"), F.expr("count_if(in_test) AS test"))
    )
    splits = ("train", "test")
    train_cdf, test_cdf = (
        ratio(f"{split}_before + {split}", f"{split}_total") for split in splits
    )
    drift_df = (
        running_totals(value_counts, ["feature"], EXACT_VALUE_COLUMNS, splits)
        .groupBy("feature")
        .agg(
            *[
                F.expr(f"{_weighted_mean_expr(split)} AS mean_{split}")
                for split in splits
            ],
            *[
                F.expr(
                    f"{ratio(f'sum(IF(value = 0, {s}, 0))', f'sum({s})')} AS zero_share_{s}"
                )
                for s in splits
            ],
            F.expr(f"max(abs({train_cdf} - {test_cdf})) AS max_gap"),
        )
    )
    return reindex_features(spark, drift_df, BASE_FEATURES)


def feature_stage_separation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the class means and exact univariate AUC for each base feature and cascade stage."""
    train_df = FeatureStore.open(spark, data_dir, work_dir).base().filter("in_train")
    count_exprs, metric_exprs = [], []
    for index, stage in enumerate(STAGES):
        lower = f"lower{index}"
        higher = f"higher{index}"
        label = stage.label("money")
        count_exprs += [
            f"count_if({label} = 0) AS {lower}",
            f"count_if({label} = 1) AS {higher}",
        ]
        auc = auc_expr(lower, f"{lower}_before", higher)
        metric_exprs.append(
            f"struct({_weighted_mean_expr(lower)} AS mean_lower, {_weighted_mean_expr(higher)} AS mean_higher, {auc} AS auc) AS stage{index}"
        )
    counts = (
        melt_exact(train_df, ["money"], BASE_FEATURES)
        .groupBy("feature", *EXACT_VALUE_COLUMNS)
        .agg(*map(F.expr, count_exprs))
    )
    cumulative_df = running_totals(
        counts,
        ["feature"],
        EXACT_VALUE_COLUMNS,
        [f"lower{index}" for index in range(len(STAGES))],
    )
    stack_args = ", ".join(
        f"{literal(stage.name)}, stage{index}" for index, stage in enumerate(STAGES)
    )
    return (
        reindex_features(
            spark,
            cumulative_df.groupBy("feature").agg(*map(F.expr, metric_exprs)),
            BASE_FEATURES,
        )
        .selectExpr(
            "feature", f"stack({len(STAGES)}, {stack_args}) AS (stage, measures)"
        )
        .select("stage", "feature", "measures.*")
    )


def feature_quantiles_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute seven approximate quantiles per base feature, with a relative rank error of at most 0.05%."""
    long_df = melt(
        FeatureStore.open(spark, data_dir, work_dir).base(),
        [],
        as_filled_array(BASE_FEATURES),
    )
    quantiles = approx_feature_quantiles(
        long_df, [percent / 100 for percent in PERCENTS], error=0.0005
    )
    return (
        reindex_features(spark, quantiles, BASE_FEATURES)
        .selectExpr(
            "*", f"posexplode(array({sql_literals(PERCENTS)})) AS (at, percent)"
        )
        .selectExpr("feature", "percent", "quantiles[at] AS value")
    )


def feature_ranks_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Approximate each student's percentile rank per base feature to within 0.01, avoiding the sort that exact ranks need."""
    base_df = FeatureStore.open(spark, data_dir, work_dir).base()
    features_df = checkpoint(
        base_df.selectExpr("id", f"{as_filled_array(BASE_FEATURES)} AS features")
    )
    percentiles_df = with_approx_percentile(
        melt(features_df, ["id"], "features"), error=0.01
    )
    return name_features(percentiles_df.drop("value"), BASE_FEATURES)


def correlated_feature_pruning(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold: float = 0.95,
) -> DataFrame:
    """Mark each ranking feature, in name order, as constant, redundant (correlated with an earlier kept one) or kept.

    Spark computes the correlation matrix; selection needs only that 89 x 89 matrix, so it runs on the driver.
    """
    feature_names = sorted(RANKING_FEATURES)
    ranks_df = FeatureStore.open(spark, data_dir, work_dir).ranking()
    correlations = correlation_matrix(ranks_df, feature_names)
    non_constant = set(np.flatnonzero(~np.isnan(correlations.diagonal())))

    selected, results = [], []
    for index, name in enumerate(feature_names):
        if index not in non_constant:
            results.append((name, "constant", None, None))
        elif correlated := [
            other for other in selected if abs(correlations[index, other]) >= threshold
        ]:
            results.append(
                (
                    name,
                    "redundant",
                    feature_names[correlated[0]],
                    float(correlations[index, correlated[0]]),
                )
            )
        else:
            selected.append(index)
            results.append((name, "kept", None, None))
    return create_local_df(
        spark,
        results,
        "feature string, status string, partner string, correlation double",
    )
