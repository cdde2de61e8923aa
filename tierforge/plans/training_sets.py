"""Training sets and validation folds for the cascade stages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tierforge.campus import STAGES
from tierforge.functions.arithmetic import ratio
from tierforge.functions.sql_text import literal
from tierforge.functions.stages import Stage
from tierforge.models.forest import ForestSettings
from tierforge.operators.cells import as_doubles
from tierforge.operators.sampling import assign_stratified_folds, balanced_draw
from tierforge.plans.store import FeatureStore
from tierforge.session import parallel_map, create_local_df
from tierforge.sources.inputs import read_input
from tierforge.sources.tables import VersionedTable


def _label_for_stage(stage: Stage, students: DataFrame, *extra_exprs: str) -> DataFrame:
    labelled = students.selectExpr(
        f"{literal(stage.name)} AS stage",
        "id",
        f"{stage.label('money')} AS label",
        *extra_exprs,
    )
    return labelled.filter("label IS NOT NULL")


def stage_training_sets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write each stage's training rows (label and feature array) and a companion table of feature names."""
    store = FeatureStore.open(spark, data_dir, work_dir)
    train = store.train()

    def write_training_set(stage: Stage) -> DataFrame:
        stage_dir = f"{store.work_dir}/training_sets/{stage.name}"
        feature_names = create_local_df(
            spark, enumerate(stage.inputs), "position int, feature string"
        )
        VersionedTable(spark, f"{stage_dir}/feature_names").replace(
            feature_names.coalesce(1)
        )
        training_set = _label_for_stage(
            stage, train, f"{as_doubles(stage.inputs)} AS features"
        )
        return VersionedTable(spark, f"{stage_dir}/rows").replace(training_set)

    return reduce(DataFrame.union, parallel_map(spark, write_training_set, STAGES))


def stage_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes of each stage's two classes before and after 1:1 undersampling."""
    stage_structs = ", ".join(
        f"struct({literal(stage.name)} AS stage, count_if(({stage.label('money')}) = 0) AS lower,"
        f" count_if(({stage.label('money')}) = 1) AS higher, count(*) AS everyone)"
        for stage in STAGES
    )
    return (
        read_input(spark, data_dir, "subsidy_train")
        .selectExpr(f"array({stage_structs}) AS stages")
        .selectExpr("inline(stages)")
        .selectExpr("*", "posexplode(array(lower, higher)) AS (label, n_before)")
        .selectExpr(
            "stage",
            "label",
            "n_before",
            "least(lower, higher) AS n_after",
            "everyone - lower - higher AS n_left_out",
            f"{ratio('least(lower, higher)', 'n_before')} AS kept_share",
        )
    )


def stage_undersample(
    spark: SparkSession, data_dir: str, seed: int = ForestSettings.seed
) -> DataFrame:
    """Return each stage's students, with ``kept`` flagging the class-balanced sample used to train its forest."""
    students = read_input(spark, data_dir, "subsidy_train")

    def flag_sampled_rows(stage: Stage) -> DataFrame:
        sample = balanced_draw(students, "id", stage.label("money"), (0, 1), seed)
        return _label_for_stage(stage, students, f"{sample.kept} AS kept")

    return reduce(DataFrame.union, parallel_map(spark, flag_sampled_rows, STAGES))


def stratified_folds(
    spark: SparkSession, data_dir: str, repeats: int = 3, folds: int = 2
) -> DataFrame:
    """Assign each labelled student to one validation fold per repeat, stratified by tier."""
    return assign_stratified_folds(
        read_input(spark, data_dir, "subsidy_train"),
        "id",
        "money",
        folds,
        range(repeats),
    )
