"""Ordinal tier classification with a cascade of class-balanced binary random forests.

When most entities are in the lowest tier, a single classifier learns to ignore the minority tiers. A cascade instead
trains one binary classifier per stage, on balanced classes, to predict whether an entity belongs to that stage's tier
or a higher one.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.sql_text import literal, sql_literals, quoted
from tierforge.functions.stages import Stage, exit_stage_sql, predicted_tier_sql
from tierforge.models.forest import (
    SUBFOREST_SCHEMA,
    BalancedForest,
    BalancedForestModel,
    ClassCount,
    ForestSettings,
    BinnedSample,
    predict_positive_probabilities,
    collect_subforests,
    draw_samples,
)
from tierforge.session import checkpoint, parallel_map, create_local_df
from tierforge.sources.tables import VersionedTable


def probability_column(stage: Stage) -> str:
    return f"p_{stage.name.lower()}"


class Cascade(Estimator):
    """Estimator for the label column ``tier``, whose values must be a stage's tier or the highest tier, ``top_tier``.

    Each stage is trained on the true tiers rather than the previous stage's predictions, so all are fitted in parallel.
    """

    def __init__(
        self,
        stages: Sequence[Stage],
        top_tier: int,
        tier: str,
        key: str = "id",
        settings: ForestSettings = ForestSettings(),
    ):
        super().__init__()
        self.stages = tuple(stages)
        self.top_tier = top_tier
        self.tier = tier
        self.key = key
        self.settings = settings

    def stage_forest(self, stage: Stage) -> BalancedForest:
        return BalancedForest(
            stage.name,
            stage.inputs,
            stage.label(self.tier),
            key=self.key,
            settings=self.settings,
        )

    def _fit(self, dataset: DataFrame) -> "CascadeModel":
        return self.fit_samples(self.samples(dataset))

    def samples(self, dataset: DataFrame) -> list[BinnedSample]:
        """Draw a class-balanced sample for every stage in a single scan of the features."""
        tiers = [*[stage.tier for stage in self.stages], self.top_tier]
        labels = checkpoint(dataset.select(self.key, self.tier))
        n_invalid = labels.filter(
            f"({self.tier} IN ({sql_literals(tiers)})) IS NOT TRUE"
        ).count()
        if n_invalid:
            raise ValueError(
                f"{n_invalid} training rows have a {self.tier} other than {tiers}."
            )
        return draw_samples(
            [self.stage_forest(stage) for stage in self.stages], labels, dataset
        )

    def fit_samples(self, samples: Sequence[BinnedSample]) -> "CascadeModel":
        """Fit on precomputed :meth:`samples`, which may come from a cascade whose stages have additional inputs."""

        def fit_stage(index: int) -> BalancedForestModel:
            return self.stage_forest(self.stages[index]).fit_sample(samples[index])

        forests = parallel_map(
            samples[0].bands.sparkSession, fit_stage, range(len(self.stages))
        )
        return CascadeModel(self.stages, self.top_tier, forests)


class CascadeModel(Model):
    """A fitted cascade. Adds ``p_<stage>`` (the probability of a higher tier), ``prediction`` and ``last_stage``."""

    def __init__(
        self,
        stages: Sequence[Stage],
        top_tier: int,
        forests: Sequence[BalancedForestModel],
    ):
        super().__init__()
        self.stages = tuple(stages)
        self.top_tier = top_tier
        self.forests = tuple(forests)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probabilities = {
            probability_column(stage): F.col("_chances")[i]
            for i, stage in enumerate(self.stages)
        }
        scored_df = dataset.withColumn(
            "_chances", predict_positive_probabilities(self.forests, dataset)
        )
        dataset = scored_df.withColumns(probabilities).drop("_chances")
        pass_conditions = [
            f"{quoted(probability_column(stage))} > 0.5" for stage in self.stages
        ]
        return dataset.withColumns(
            {
                "prediction": F.expr(
                    predicted_tier_sql(self.stages, pass_conditions, self.top_tier)
                ),
                "last_stage": F.expr(exit_stage_sql(self.stages, pass_conditions)),
            }
        )

    def route(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` along with ``prediction``, ``last_stage`` and that stage's ``probability``.

        Predicts the same tiers as :meth:`transform` at about half the cost, because each stage scores only the rows
        that reach it. Stages are evaluated eagerly, so streaming DataFrames are not supported.
        """
        stage_outputs = []
        for index, (stage, forest) in enumerate(zip(self.stages, self.forests)):
            later_inputs = {
                name for later in self.stages[index + 1 :] for name in later.inputs
            } - set(keep_columns)
            # Checkpoint features only for the rows that advance to the next stage.
            features_sql = f"IF(probability > 0.5, struct({', '.join(map(quoted, sorted(later_inputs)))}), NULL)"
            predictions_df = forest.transform(df).withColumn(
                "probability", F.expr("probabilities[1]")
            )
            scored_df = checkpoint(
                predictions_df.selectExpr(
                    *map(quoted, keep_columns),
                    "probability",
                    f"{features_sql} AS _carried",
                )
            )
            prediction_sql = (
                f"IF(probability > 0.5, {self.top_tier}, {stage.tier}) AS prediction"
            )
            exited_df = (
                scored_df
                if stage == self.stages[-1]
                else scored_df.filter("probability <= 0.5")
            )
            output_exprs = [
                prediction_sql,
                f"{literal(stage.name)} AS last_stage",
                "probability",
            ]
            stage_outputs.append(
                exited_df.selectExpr(*map(quoted, keep_columns), *output_exprs)
            )
            df = scored_df.filter("probability > 0.5").selectExpr(
                *map(quoted, keep_columns), "_carried.*"
            )
        return reduce(DataFrame.union, stage_outputs)

    def class_counts(self) -> list[tuple[str, int, int, int]]:
        """Return the stage name, label, and row counts before and after balancing for each class of each stage."""
        return [
            (stage.name, *count)
            for stage, forest in zip(self.stages, self.forests)
            for count in forest.class_counts
        ]


class CascadeStore:
    """Persists a cascade in a directory. Metadata is committed last, so a partially saved model is never loaded."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._description = VersionedTable(spark, f"{path}/description")

    def exists(self) -> bool:
        return bool(self._description.tags())

    def save(self, model: CascadeModel) -> None:
        """Save the forests with their input names and tiers, replacing any previously saved cascade."""

        def save_stage(index: int) -> dict:
            forest = model.forests[index]
            folder = f"forests/{uuid.uuid4().hex}"
            create_local_df(self._spark, forest.groves, SUBFOREST_SCHEMA).write.parquet(
                f"{self._path}/{folder}"
            )
            return asdict(model.stages[index]) | {
                "groves": folder,
                "class_counts": forest.class_counts,
            }

        stages = parallel_map(self._spark, save_stage, range(len(model.stages)))
        metadata = json.dumps({"stages": stages, "top_tier": model.top_tier})
        self._description.replace(
            create_local_df(self._spark, [[metadata]], "description string")
        )

    def load(self) -> CascadeModel:
        metadata = json.loads(self._description.read().first().description)

        def load_forest(stage: dict) -> BalancedForestModel:
            if "groves" not in stage:
                raise ValueError(
                    f"The cascade at {self._path} is stored in MLlib's format. Fit and save it again."
                )
            subforests = collect_subforests(
                self._spark.read.schema(SUBFOREST_SCHEMA).parquet(
                    f"{self._path}/{stage['groves']}"
                )
            )
            return BalancedForestModel(
                stage["inputs"],
                subforests,
                [ClassCount(*row) for row in stage["class_counts"]],
            )

        stages = [
            Stage(stage["name"], stage["tier"], tuple(stage["inputs"]))
            for stage in metadata["stages"]
        ]
        forests = parallel_map(self._spark, load_forest, metadata["stages"])
        return CascadeModel(stages, metadata["top_tier"], forests)
