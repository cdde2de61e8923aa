"""A random forest trained on a class-balanced sample.

Spark partitions the sample by feature for binning, then splits the trees into subforests and trains one per task. Fully
grown forests have millions of nodes. MLlib shuffles a histogram for each node and keeps each as an object on the
driver, whereas here a node stays within its task until it is serialized to a few bytes.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierforge.functions.sql_text import quoted
from tierforge.models.trees import (
    bin_inputs,
    forest_probabilities,
    grow_tree,
    to_feature_major,
    to_row_arrays,
)
from tierforge.operators.cells import as_doubles, melt
from tierforge.operators.sampling import BalancedSample, balanced_draw
from tierforge.session import checkpoint, parallel_map, limit_codegen_method_size

logger = logging.getLogger(__name__)

# Target workload (trees * rows) per subforest. Each one receives a copy of the binned sample, at one byte per value.
_WORK_PER_GROVE = 250_000
_MAX_SUBFORESTS = 24
_INPUTS_PER_BAND = 16
# Spark holds several copies of the data it transfers to Python, so a forest is collected in this many partitions.
_FETCHES = 4

_BAND_SCHEMA = "band int, edges array<array<double>>, codes binary, labels binary"
SUBFOREST_SCHEMA = "seed long, edges array<array<double>>, trees array<binary>, sizes array<array<long>>, importances array<double>"


@dataclass(frozen=True)
class ForestSettings:
    """Sampling and training hyperparameters for a forest.

    Trees are fully grown, down to single rows or to ``max_depth``. ``ratio`` caps each class at that multiple of the
    smallest class. A tree has at most as many leaves as rows, so ``max_class_rows`` bounds the size of the broadcast
    model: larger classes are downsampled to that many rows by a seeded hash, which the class counts reflect.
    """

    trees: int = 500
    max_depth: int = 30
    min_leaf: int = 1
    bins: int = 32
    ratio: int = 1
    max_class_rows: int = 20_000
    seed: int = 2016

    def __post_init__(self):
        if self.trees < 1 or self.max_depth < 0 or self.min_leaf < 1 or self.bins < 2:
            raise ValueError(
                "A forest needs a tree, a depth from 0, a row per leaf and two bins."
            )


class ClassCount(NamedTuple):
    """The size of a class before and after balancing."""

    label: int
    n_before: int
    n_after: int


class MissingClassError(ValueError):
    """Raised when a class has no examples in the training data."""


class BinnedSample(NamedTuple):
    """A balanced sample, binned and stored as one row per band (a group of consecutive ``inputs``)."""

    draw: BalancedSample
    inputs: tuple[str, ...]
    bands: DataFrame


class Subforest(NamedTuple):
    """The serialized trees from one task, with the feature bin edges, tree sizes and summed feature importances."""

    seed: int
    edges: list[list[float]]
    trees: list[bytes]
    sizes: list[list[int]]
    importances: list[float]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def getSeed(self) -> int:
        return self.seed


def collect_subforests(rows: DataFrame) -> list[Subforest]:
    """Collect a forest's subforests to the driver, sorted by seed. The forest's settings bound the result size."""
    return sorted(
        (Subforest(*row) for row in rows.coalesce(_FETCHES).toLocalIterator()),
        key=Subforest.getSeed,
    )


def _require_inputs(rows: DataFrame, inputs: Sequence[str]) -> None:
    missing = sorted(set(inputs) - set(rows.columns))
    if missing:
        raise ValueError(
            f"The rows lack feature columns that the model needs: {', '.join(missing)}"
        )


def _input_array(rows: DataFrame, inputs: Sequence[str]) -> Column:
    _require_inputs(rows, inputs)
    limit_codegen_method_size(rows.sparkSession)
    return F.expr(as_doubles(inputs))


def model_rows(
    rows: DataFrame, passthrough_cols: Sequence[str], inputs: Sequence[str]
) -> DataFrame:
    """Select ``passthrough_cols`` unchanged, plus the remaining ``inputs`` with decimals cast to double.

    Intended for data that is stored and read repeatedly: a high-precision decimal is much slower to decode than a
    double, and the forest only uses doubles.
    """
    _require_inputs(rows, inputs)
    decimals = {
        name for name, dtype in rows.dtypes if dtype.startswith("decimal")
    } - set(passthrough_cols)
    names = dict.fromkeys([*passthrough_cols, *inputs])
    return rows.selectExpr(
        *[
            f"double({quoted(n)}) AS {quoted(n)}" if n in decimals else quoted(n)
            for n in names
        ]
    )


def _train_subforests(
    sample: BinnedSample,
    inputs: Sequence[str],
    n_subforests: int,
    settings: ForestSettings,
) -> DataFrame:
    """Train on some or all of the sample's features and return one row per subforest."""
    feature_indices = [sample.inputs.index(name) for name in inputs]
    n_trees = settings.trees
    n_bins = settings.bins
    limits = (settings.max_depth, settings.min_leaf)
    seeds = [
        settings.seed + subforest_id * 2**20 for subforest_id in range(n_subforests)
    ]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row for batch in batches for row in batch.to_pylist()),
            key=lambda row: row["band"],
        )
        for subforest_id in {row["grove"] for row in rows}:
            band_rows = [row for row in rows if row["grove"] == subforest_id]
            labels = np.frombuffer(band_rows[0]["labels"], np.int32).astype(np.intp)
            codes = np.frombuffer(
                b"".join(row["codes"] for row in band_rows), np.min_scalar_type(n_bins)
            )
            # Trees read several bin codes of a row at a time, so keep each row's codes contiguous in memory.
            codes = np.asfortranarray(codes.reshape(-1, len(labels))[feature_indices])
            rng = np.random.default_rng(seeds[subforest_id] % 2**64)
            results = [
                grow_tree(codes, labels, rng, *limits)
                for _ in range(subforest_id, n_trees, n_subforests)
            ]
            trees, sizes, importances = zip(*results)
            edges = [
                feature_edges for row in band_rows for feature_edges in row["edges"]
            ]
            subforest = (
                seeds[subforest_id],
                [edges[i] for i in feature_indices],
                trees,
                sizes,
                sum(importances),
            )
            yield pa.record_batch([[field] for field in subforest], schema)

    schema = to_arrow_schema(StructType.fromDDL(SUBFOREST_SCHEMA))
    return (
        sample.bands.withColumn(
            "grove", F.expr(f"explode(sequence(0, {n_subforests - 1}))")
        )
        .repartitionById(n_subforests, "grove")
        .mapInArrow(train_partition, SUBFOREST_SCHEMA)
    )


class BalancedForest(Estimator):
    """Random forest classifier that predicts ``label`` from the numeric columns ``inputs``.

    ``label`` is a SQL expression with values from 0 to ``n_classes - 1``, and ``key`` is a unique integer column.
    Rows with a null label are dropped and missing feature values are treated as 0. Training is deterministic for the
    same rows and settings, regardless of partitioning or row order.
    """

    def __init__(
        self,
        name: str,
        inputs: Sequence[str],
        label: str,
        n_classes: int = 2,
        key: str = "id",
        settings: ForestSettings = ForestSettings(),
    ):
        super().__init__()
        self.name = name
        self.inputs = tuple(inputs)
        self.label = label
        self.n_classes = n_classes
        self.key = key
        self.settings = settings

    @property
    def sampling(self) -> tuple:
        """The parameters that determine which rows are sampled and how their values are binned."""
        params = self.settings
        return (
            self.key,
            self.label,
            self.n_classes,
            params.seed,
            params.ratio,
            params.max_class_rows,
            params.bins,
        )

    def draw(self, labels: DataFrame) -> BalancedSample:
        """Draw the class-balanced training sample."""
        seed = self.settings.seed
        ratio = self.settings.ratio
        max_class_rows = self.settings.max_class_rows
        return balanced_draw(
            labels,
            self.key,
            self.label,
            range(self.n_classes),
            seed,
            ratio,
            max_class_rows,
        )

    def _fit(self, dataset: DataFrame) -> "BalancedForestModel":
        return self.fit_drawn_from(dataset, dataset)

    def fit_drawn_from(
        self, labels: DataFrame, dataset: DataFrame
    ) -> "BalancedForestModel":
        """Fit on ``dataset``, selecting the sample from ``labels``, a cheaper copy of its key and label columns."""
        return self.fit_sample(*draw_samples([self], labels, dataset))

    def fit_sample(self, sample: BinnedSample) -> "BalancedForestModel":
        """Fit on a sample from :func:`draw_samples`.

        The sample may also come from a forest with the same sampling parameters and a superset of these inputs.
        """
        settings, draw = self.settings, sample.draw
        counts = [
            ClassCount(label, size, draw.after[label])
            for label, size in draw.before.items()
        ]
        n_rows = sum(draw.after.values())
        n_subforests = min(
            math.ceil(settings.trees * n_rows / _WORK_PER_GROVE),
            _MAX_SUBFORESTS,
            settings.trees,
        )
        subforests_df = checkpoint(
            _train_subforests(sample, self.inputs, n_subforests, settings)
        )
        return BalancedForestModel(
            self.inputs, collect_subforests(subforests_df), counts
        )


def _validated_draw(estimator: BalancedForest, labels: DataFrame) -> BalancedSample:
    draw = estimator.draw(labels)
    logger.info(
        "%s: class sizes %s before balancing, %s after",
        estimator.name,
        draw.before,
        draw.after,
    )
    if not all(draw.before.values()):
        raise MissingClassError(
            f"Cannot fit {estimator.name}: it lacks a class. Rows per label: {draw.before}"
        )
    return draw


def draw_samples(
    estimators: Sequence[BalancedForest], labels: DataFrame, dataset: DataFrame
) -> list[BinnedSample]:
    """Return a binned sample per estimator, selecting rows from ``labels`` and scanning ``dataset`` only once.

    Estimators with the same sampling parameters share one sample containing the union of their inputs.
    """
    groups = {}
    for estimator in estimators:
        groups.setdefault(estimator.sampling, []).append(estimator)
    inputs = [
        tuple(sorted({name for estimator in group for name in estimator.inputs}))
        for group in groups.values()
    ]
    samples = dict(
        zip(
            groups,
            _build_binned_samples(
                [group[0] for group in groups.values()], inputs, labels, dataset
            ),
        )
    )
    return [samples[estimator.sampling] for estimator in estimators]


def _build_binned_samples(
    estimators: Sequence[BalancedForest],
    inputs: Sequence[tuple[str, ...]],
    labels: DataFrame,
    dataset: DataFrame,
) -> list[BinnedSample]:
    _require_inputs(dataset, [name for names in inputs for name in names])
    limit_codegen_method_size(dataset.sparkSession)
    draws = parallel_map(
        dataset.sparkSession,
        lambda estimator: _validated_draw(estimator, labels),
        estimators,
    )
    bands, bins_per_band, band_filters = [], [], []
    for estimator, names, draw in zip(estimators, inputs, draws):
        first_band = len(bands)
        key_label_sql = f"{estimator.key} AS key, int({estimator.label}) AS label"
        for start in range(0, len(names), _INPUTS_PER_BAND):
            values = as_doubles(names[start : start + _INPUTS_PER_BAND])
            bands.append(
                f"IF({draw.kept}, struct({len(bands)} AS band, {key_label_sql}, {values} AS values), NULL)"
            )
            bins_per_band.append(estimator.settings.bins)
        band_filters.append(f"band >= {first_band} AND band < {len(bands)}")
    binned_df = checkpoint(
        melt(
            dataset.where(" OR ".join(draw.kept for draw in draws)),
            [],
            f"array({', '.join(bands)})",
        )
        .where("value IS NOT NULL")
        .select("value.*")
        .groupBy("band")
        .applyInArrow(
            lambda rows: bin_inputs(rows, bins_per_band[rows["band"][0].as_py()]),
            _BAND_SCHEMA,
        )
    )
    return [
        BinnedSample(draw, names, binned_df.where(cond))
        for draw, names, cond in zip(draws, inputs, band_filters)
    ]


class BalancedForestModel(Model):
    """Fitted forest that adds a ``probabilities`` array column: one entry per class, averaged over all trees."""

    def __init__(
        self,
        inputs: Sequence[str],
        groves: Sequence[Subforest],
        class_counts: Sequence[ClassCount],
    ):
        super().__init__()
        self.inputs = tuple(inputs)
        self.groves = tuple(groves)
        self.class_counts = list(class_counts)

    @cached_property
    def shipped(self) -> Broadcast:
        """A cached broadcast of the bin edges, which all subforests share, and the serialized trees."""
        edges = [
            np.array(feature_edges, float) for feature_edges in self.groves[0].edges
        ]
        trees = [tree for subforest in self.groves for tree in subforest.trees]
        return SparkSession.active().sparkContext.broadcast((edges, trees))

    def values_of(self, rows: DataFrame) -> Column:
        """Return the input features as one array column, with missing values replaced by 0."""
        return _input_array(rows, self.inputs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.values_of(dataset)
        forest_bc = self.shipped

        @F.arrow_udf("array<double>")
        def predict_proba(batch: pa.Array) -> pa.Array:
            edges, trees = forest_bc.value
            return to_row_arrays(
                forest_probabilities(to_feature_major(batch, len(edges)), edges, trees)
            )

        return dataset.withColumn("probabilities", predict_proba(features))

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature with its share of the impurity reduction, sorted descending with ties broken by name."""
        totals = np.sum([subforest.importances for subforest in self.groves], 0)
        normalized = totals / (totals.sum() or 1)
        return sorted(
            zip(self.inputs, normalized.tolist(), strict=True),
            key=lambda pair: (-pair[1], pair[0]),
        )

    def tree_sizes(self) -> list[tuple[int, int]]:
        """Return the depth and leaf count of each tree."""
        return [
            (depth, n_leaves)
            for subforest in self.groves
            for depth, n_leaves in subforest.sizes
        ]


def predict_positive_probabilities(
    models: Sequence[BalancedForestModel], rows: DataFrame
) -> Column:
    """Return an array column of each model's probability of label 1. Shared features are converted only once."""
    inputs = sorted({name for model in models for name in model.inputs})
    features = _input_array(rows, inputs)
    forests = [
        (model.shipped, [inputs.index(name) for name in model.inputs])
        for model in models
    ]

    @F.arrow_udf("array<double>")
    def predict_positive(batch: pa.Array) -> pa.Array:
        matrix = to_feature_major(batch, len(inputs))
        return to_row_arrays(
            np.array(
                [
                    forest_probabilities(matrix[idx], *forest.value)[1]
                    for forest, idx in forests
                ]
            )
        )

    return predict_positive(features)
