"""Evaluation metrics for predicted tiers. All F1 metrics use a confusion matrix, which has a few rows per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.arithmetic import f1_score, ratio, ratio_or_zero
from tierforge.functions.sql_text import literal, sql_literals
from tierforge.operators.ordering import running_totals


def confusion_counts(
    df: DataFrame, group_cols: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Count rows as ``n_pairs`` per group, true label (``truth``) and predicted label (``guess``)."""
    class_cols = [F.col(label_col).alias("truth"), F.col(prediction_col).alias("guess")]
    return df.groupBy(*group_cols, *class_cols).agg(F.expr("count(*) AS n_pairs"))


def _class_count_exprs(class_tiers: Sequence[int]) -> tuple[str, str, str]:
    """Return SQL aggregates for the true positive, predicted and actual counts of a class made up of the given tiers."""
    is_predicted = f"guess IN ({sql_literals(class_tiers)})"
    is_actual = f"truth IN ({sql_literals(class_tiers)})"
    return tuple(
        f"sum(IF({condition}, n_pairs, 0))"
        for condition in (f"{is_predicted} AND {is_actual}", is_predicted, is_actual)
    )


def classification_report(
    confusion_df: DataFrame,
    group_cols: Sequence[str],
    classes: Mapping[str, Sequence[int]],
) -> DataFrame:
    """Compute counts, precision, recall and F1 per group and ``tier_class``, a named set of tiers."""
    class_structs = []
    for name, class_tiers in classes.items():
        tp, predicted, actual = _class_count_exprs(class_tiers)
        count_fields = f"{predicted} AS n_predicted, {actual} AS n_true, {tp} AS n_hit"
        class_structs.append(f"struct({literal(name)} AS tier_class, {count_fields})")
    return (
        confusion_df.groupBy(*group_cols)
        .agg(F.expr(f"array({', '.join(class_structs)}) AS classes"))
        .selectExpr(*group_cols, "inline(classes)")
        .selectExpr(
            "*",
            f"{ratio_or_zero('n_hit', 'n_predicted')} AS precision",
            f"{ratio_or_zero('n_hit', 'n_true')} AS recall",
            f"{f1_score('n_hit', 'n_predicted', 'n_true')} AS f1",
        )
    )


def weighted_f1_expr(tiers: Sequence[int]) -> str:
    """Return a SQL aggregate over a confusion matrix that weights each tier's F1 by its share of the true labels.

    The lowest tier contributes nothing, so perfect predictions score the combined share of the other tiers.
    """
    count_exprs = [_class_count_exprs([tier]) for tier in tiers[1:]]
    weighted_sum = " + ".join(
        f"{actual} * {f1_score(tp, predicted, actual)}"
        for tp, predicted, actual in count_exprs
    )
    return ratio_or_zero(weighted_sum, "sum(n_pairs)")


def compute_f1_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str], tiers: Sequence[int]
) -> DataFrame:
    """Compute ``n_pairs``, per-class F1 and ``macro_f1`` (see :func:`weighted_f1_expr`) for each group.

    Classes are named by tier index: with four tiers, ``label0`` is the lowest, ``label123`` is the
    other three combined, and ``label1`` to ``label3`` are those three individually.
    """
    upper_indices = range(1, len(tiers))
    classes = {
        "label0": tiers[:1],
        "label" + "".join(map(str, upper_indices)): tiers[1:],
    }
    classes |= {f"label{index}": [tiers[index]] for index in upper_indices}
    return confusion_df.groupBy(*group_cols).agg(
        F.expr("sum(n_pairs) AS n_pairs"),
        *[
            F.expr(f"{f1_score(*_class_count_exprs(class_tiers))} AS {name}")
            for name, class_tiers in classes.items()
        ],
        F.expr(f"{weighted_f1_expr(tiers)} AS macro_f1"),
    )


def with_fold_means(metrics_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Cast ``fold`` to string and add a 'mean' row per group that sums ``n_pairs`` and averages the other metrics."""
    metric_cols = [
        name
        for name in metrics_df.columns
        if name not in (*group_cols, "fold", "n_pairs")
    ]
    return (
        metrics_df.withColumn("fold", F.expr("explode(array(string(fold), 'mean'))"))
        .groupBy(*group_cols, "fold")
        .agg(
            F.expr("sum(n_pairs) AS n_pairs"),
            *[F.expr(f"avg({name}) AS {name}") for name in metric_cols],
        )
    )


def weighted_f1_with_std_error(
    confusion_df: DataFrame,
    group_cols: Sequence[str],
    unit_col: str,
    tiers: Sequence[int],
) -> DataFrame:
    """Compute ``macro_f1`` per group and its ``std_error`` when the ``n_units`` units are resampled with replacement.

    ``confusion_df`` is grouped by ``group_cols`` and ``unit_col``. The score is a smooth function of a few totals, so
    by the delta method its variance is the sum of each unit's squared first-order effect on it. Expanding that
    square requires only sums of products of each unit's counts, so it takes one pass where a bootstrap takes hundreds.
    """
    count_exprs, gradients, weighted_terms = {"n": "sum(n_pairs)"}, {}, []
    for index, tier in enumerate(tiers[1:]):
        tp = f"hit{index}"
        predicted = f"predicted{index}"
        actual = f"true{index}"
        count_exprs |= dict(zip((tp, predicted, actual), _class_count_exprs([tier])))
        f1 = f1_score(tp, predicted, actual)
        actual_share = ratio_or_zero(actual, f"{predicted} + {actual}")
        weighted_terms.append(f"{actual} * {f1}")
        gradients |= {
            tp: f"2 * {actual_share}",
            predicted: f"-{f1} * {actual_share}",
            actual: f"{f1} * (1 - {actual_share})",
        }
    score = ratio_or_zero(" + ".join(weighted_terms), "n")
    gradients["n"] = f"-{score}"

    count_pairs = [
        (left, right) for left in count_exprs for right in count_exprs if left <= right
    ]
    variance = " + ".join(
        f"{1 if left == right else 2} * slope_{left} * slope_{right} * {left}_{right}"
        for left, right in count_pairs
    )
    return (
        confusion_df.groupBy(*group_cols, unit_col)
        .agg(*[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()])
        .groupBy(*group_cols)
        .agg(
            F.expr("count(*) AS n_units"),
            *[F.expr(f"sum({name}) AS {name}") for name in count_exprs],
            *[
                F.expr(f"sum({left} * {right}) AS {left}_{right}")
                for left, right in count_pairs
            ],
        )
        .selectExpr(
            "*",
            *[f"{gradient} AS slope_{name}" for name, gradient in gradients.items()],
        )
        .selectExpr(
            *group_cols,
            "n_units",
            f"{score} AS macro_f1",
            f"sqrt(greatest({variance}, 0)) / n AS std_error",
        )
    )


def auc_expr(negatives: str, negatives_before: str, positives: str) -> str:
    """Return a SQL aggregate over distinct scores: the share of concordant positive-negative pairs, ties counting half."""
    doubled_pairs_per_positive = (
        f"CAST(2 * ({negatives_before}) + {negatives} AS DECIMAL(19, 0))"
    )
    doubled_concordant_pairs = (
        f"sum(CAST({positives} AS DECIMAL(18, 0)) * {doubled_pairs_per_positive})"
    )
    return ratio(
        doubled_concordant_pairs, f"2 * double(sum({positives})) * sum({negatives})"
    )


def area_under_roc(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute the exact ``auc`` and ``n_rows`` per group for 0/1 labels. The AUC is null if either label is absent."""
    counts_df = scored_df.groupBy(*group_cols, score_col).agg(
        F.expr(f"count_if({label_col} = 0) AS negatives"),
        F.expr(f"count_if({label_col} = 1) AS positives"),
    )
    return (
        running_totals(counts_df, group_cols, [score_col], ["negatives"])
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(negatives + positives) AS n_rows"),
            F.expr(f"{auc_expr('negatives', 'negatives_before', 'positives')} AS auc"),
        )
    )
