"""Convert a three-stage model's raw tree votes into tiers by majority vote, tuned thresholds or quota."""

from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import EXPECTED_COUNTS, STAGES, TIERS
from tierforge.functions.arithmetic import equal_width_bin, f1_score, ratio
from tierforge.functions.sql_text import literal, sql_literals
from tierforge.functions.stages import exit_stage_sql, predicted_tier_sql
from tierforge.operators.quotas import assign_by_quota
from tierforge.session import checkpoint, create_local_df
from tierforge.sources.inputs import read_input

NUM_TREES = 500
MAJORITY_THRESHOLD = NUM_TREES // 2
THRESHOLD_STEP = 10

_STAGE_NAMES = sql_literals(stage.name for stage in STAGES)
_VOTE_COLUMNS = [f"votes{index}" for index in range(len(STAGES))]


def _read_student_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the votes to one row per student, keeping the highest valid vote count for each stage."""
    return (
        read_input(spark, data_dir, "stage_votes")
        .filter(f"stage IN ({_STAGE_NAMES}) AND votes BETWEEN 0 AND {NUM_TREES}")
        .groupBy("studentid")
        .agg(
            *[
                F.expr(
                    f"max(votes) FILTER (WHERE stage = {literal(stage.name)}) AS {column}"
                )
                for stage, column in zip(STAGES, _VOTE_COLUMNS)
            ]
        )
    )


def _read_labelled_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_input(spark, data_dir, "subsidy_train").withColumnRenamed(
        "id", "studentid"
    )
    return _read_student_votes(spark, data_dir).join(labels, "studentid")


def _read_stage_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to ``stage``, ``votes`` and true ``label`` per student and stage, dropping rows with nulls."""
    stack_args = ", ".join(
        f"{literal(stage.name)}, {column}, {stage.label('money')}"
        for stage, column in zip(STAGES, _VOTE_COLUMNS)
    )
    stacked = _read_labelled_votes(spark, data_dir).selectExpr(
        f"stack({len(STAGES)}, {stack_args}) AS (stage, votes, label)"
    )
    return stacked.dropna()


def cascade_route_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each student the tier of the first stage where no majority votes for a higher tier.

    A student who reaches a stage with missing votes exits there with a null tier.
    """
    pass_conditions = [f"{column} > {MAJORITY_THRESHOLD}" for column in _VOTE_COLUMNS]
    return _read_student_votes(spark, data_dir).selectExpr(
        "studentid",
        f"{predicted_tier_sql(STAGES, pass_conditions, TIERS[-1])} AS subsidy",
        f"{exit_stage_sql(STAGES, pass_conditions)} AS last_stage",
    )


def stage_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's confusion counts and F1 at every vote threshold.

    Training on balanced classes causes a simple majority threshold to award too many subsidies.
    """
    threshold_grid = spark.range(NUM_TREES + 1, numPartitions=1).selectExpr(
        f"explode(array({_STAGE_NAMES}))", "int(id)", "int(NULL)"
    )
    # The windows run over one row per threshold, not one per student.
    cumulative_window = "OVER (PARTITION BY stage ORDER BY threshold)"
    stage_window = "OVER (PARTITION BY stage)"
    return (
        _read_stage_examples(spark, data_dir)
        .union(threshold_grid)
        .groupBy("stage", F.expr("votes AS threshold"))
        .agg(
            F.expr("count_if(label = 0) AS negatives"),
            F.expr("count_if(label = 1) AS positives"),
        )
        .selectExpr(
            "stage",
            "threshold",
            f"sum(positives) {stage_window} - sum(positives) {cumulative_window} AS tp",
            f"sum(negatives) {stage_window} - sum(negatives) {cumulative_window} AS fp",
            f"sum(positives) {cumulative_window} AS fn",
            f"sum(negatives) {cumulative_window} AS tn",
        )
        .selectExpr("*", f"{f1_score('tp', 'tp + fp', 'tp + fn')} AS f1")
    )


def stage_vote_calibration(
    spark: SparkSession, data_dir: str, num_bins: int = 10
) -> DataFrame:
    """Compute each stage's probability calibration curve over equal-width bins of the vote count.

    A forest trained on balanced classes overestimates the minority class. ``corrected_share`` compensates by scaling
    the odds by the stage's true class priors; unlike ``vote_share``, it should be close to ``observed_share``.
    """
    # The windows run over one row per vote count, not one per student.
    positive_weight = "votes * sum(higher) OVER (PARTITION BY stage)"
    negative_weight = (
        f"({NUM_TREES} - votes) * sum(n - higher) OVER (PARTITION BY stage)"
    )
    return (
        _read_stage_examples(spark, data_dir)
        .groupBy("stage", "votes")
        .agg(F.expr("count(*) AS n"), F.expr("sum(label) AS higher"))
        .selectExpr(
            "*",
            f"{ratio(positive_weight, f'{positive_weight} + {negative_weight}')} AS corrected",
        )
        .groupBy(
            "stage",
            F.expr(f"{equal_width_bin('votes', 0, NUM_TREES, num_bins)} AS band"),
        )
        .agg(
            F.expr("sum(n) AS n_students"),
            F.expr(f"sum(votes * n) / ({NUM_TREES} * sum(n)) AS vote_share"),
            F.expr("sum(corrected * n) / sum(n) AS corrected_share"),
            F.expr("sum(higher) / sum(n) AS observed_share"),
        )
    )


def tier_quota_assign(
    spark: SparkSession, data_dir: str, shares: Mapping[int, int] = EXPECTED_COUNTS
) -> DataFrame:
    """Assign tiers in the proportions given by ``shares`` to meet a fixed budget.

    Each stage advances the students with the most votes, up to its quota. ``claim_position`` is the student's rank
    in the first stage.
    """
    complete_votes = _read_student_votes(spark, data_dir).dropna()
    return assign_by_quota(
        complete_votes, "studentid", _VOTE_COLUMNS, shares
    ).withColumnRenamed("tier", "subsidy")


def cascade_threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the vote thresholds by coordinate ascent until the weighted F1 stops improving; return one row per sweep."""
    # Vote counts between adjacent candidate thresholds are equivalent, so binning them bounds the aggregate's size.
    binned_votes = [
        F.expr(f"int(ceil({column} / {THRESHOLD_STEP})) * {THRESHOLD_STEP} AS {column}")
        for column in _VOTE_COLUMNS
    ]
    counts = checkpoint(
        _read_labelled_votes(spark, data_dir)
        .dropna()
        .groupBy("money", *binned_votes)
        .count()
    )

    thresholds = [MAJORITY_THRESHOLD] * len(STAGES)
    previous = None
    sweeps = [
        (
            0,
            *thresholds,
            float(_score_thresholds(counts, thresholds, 0)[MAJORITY_THRESHOLD]),
        )
    ]
    while thresholds != previous:
        previous = list(thresholds)
        for stage_index, current in enumerate(previous):
            scores = _score_thresholds(counts, thresholds, stage_index)
            # Break ties in favour of the current threshold, then the lowest candidate.
            thresholds[stage_index] = max([current, *scores], key=scores.get)
        sweeps.append((len(sweeps), *thresholds, float(scores[thresholds[-1]])))
    threshold_fields = ", ".join(
        f"threshold_{stage.name.lower()} int" for stage in STAGES
    )
    return create_local_df(
        spark, sweeps, f"round_no int, {threshold_fields}, macro_f1 double"
    )


def _score_thresholds(
    counts: DataFrame, thresholds: Sequence[int], stage_index: int
) -> dict[int, Fraction]:
    """Return the weighted F1 for each candidate threshold of one stage, as fractions so that ties are exact."""

    def build_tier_expr(stage_condition: str) -> str:
        pass_conditions = [
            f"{column} > {threshold}"
            for column, threshold in zip(_VOTE_COLUMNS, thresholds)
        ]
        pass_conditions[stage_index] = stage_condition
        return predicted_tier_sql(STAGES, pass_conditions, TIERS[-1])

    # Safe to collect: at most one row per candidate threshold, true tier and pair of outcomes.
    outcomes = counts.groupBy(
        _VOTE_COLUMNS[stage_index],
        "money",
        F.expr(build_tier_expr("false")),
        F.expr(build_tier_expr("true")),
    ).sum("count")
    rows = outcomes.collect()
    scores = {}
    for candidate in range(0, NUM_TREES + 1, THRESHOLD_STEP):
        support, predicted_counts, true_positives = Counter(), Counter(), Counter()
        for votes, true_tier, tier_if_exited, tier_if_passed, n in rows:
            predicted_tier = tier_if_passed if votes > candidate else tier_if_exited
            support[true_tier] += n
            predicted_counts[predicted_tier] += n
            true_positives[predicted_tier] += n * (predicted_tier == true_tier)
        weighted_f1_sum = sum(
            Fraction(
                2 * true_positives[t] * support[t], predicted_counts[t] + support[t]
            )
            for t in TIERS[1:]
            if true_positives[t]
        )
        scores[candidate] = Fraction(weighted_f1_sum, support.total() or 1)
    return scores
