"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes (Wang and Manning, 2012).

An n-gram's log-count ratio says how much likelier it is to appear in a toxic text than in a clean one. The count of
each telling n-gram in a text is scaled by that ratio, and a regularised logistic regression weighs the products. The
scaling makes it cheap for the regression to trust what naive Bayes trusts. Counts are damped but not divided by the
text's length, so an insult weighs the same in a long text as in a short one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tierforge.llm.frames import stored, to_utf8_bytes
from tierforge.llm.grams import (
    NgramHasher,
    count_ngrams,
    saturate_counts,
    normalize_texts,
)

_MIN_COUNT = 3
_STANDARD_ERRORS = 2.0
_MIN_LOG_RATIO = 0.5
_EXAMPLES_PER_TASK = 20_000
_SPARSE_VECTOR_TYPE = 0


class ToxicityModel(NamedTuple):
    """The n-gram ``buckets`` that count, and what one occurrence of each adds to the log odds ``bias``."""

    grams: NgramHasher
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def _features(
    texts: pa.Array, grams: NgramHasher, buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, which of the ascending ``buckets`` its n-grams fall into, and their damped counts."""
    is_feature = np.zeros(2**grams.bits, bool)
    is_feature[buckets] = True
    for codes in normalize_texts(texts):
        telling = np.concatenate(
            [run[is_feature.take(run)] for run in grams.runs(codes)]
        )
        found, counts = np.unique(telling, return_counts=True)
        yield buckets.searchsorted(found).astype(np.int32), saturate_counts(counts)


def select_features_by_log_ratio(
    counts: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """The buckets whose log-count ratio is farthest from 0 after allowing for chance, and their ratios."""
    seen = np.flatnonzero(counts.sum(axis=0) >= _MIN_COUNT)
    totals = counts.sum(axis=1, dtype=np.float64, keepdims=True) + 1
    # Smoothing in proportion to the classes pulls a rare n-gram's ratio towards 0 however uneven they are.
    clean, toxic = counts[:, seen] + (2 * totals / totals.sum()).astype(np.float32)
    ratios = np.log(toxic / clean) - np.float32(np.log(totals[1, 0] / totals[0, 0]))
    assured = np.abs(ratios) - _STANDARD_ERRORS * np.sqrt(1 / clean + 1 / toxic)
    telling = np.flatnonzero(assured > _MIN_LOG_RATIO)
    best = np.sort(telling[np.argsort(-assured[telling], kind="stable")[:max_features]])
    return seen[best], ratios[best].astype(np.float64)


def _build_feature_vectors(
    examples: DataFrame, grams: NgramHasher, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _features(batch["text"], grams, buckets)
            vectors = [
                (_SPARSE_VECTOR_TYPE, len(buckets), some, ratios[some] * counts)
                for some, counts in found
            ]
            yield pa.record_batch(
                {"label": batch["label"], "features": pa.array(vectors, vector_type)}
            )

    return examples.mapInArrow(
        vectorise, StructType().add("label", "integer").add("features", VectorUDT())
    )


def fit_toxicity_model(
    labelled: DataFrame,
    label: str = "toxic",
    text: str = "text",
    grams: NgramHasher = NgramHasher(3, 7, 21),
    max_features: int = 20_000,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Learn from all rows whose ``label`` is not null; any value but 0 means toxic.

    Equal texts with equal labels count once, so that a large group of copies teaches no more than one of them. If
    no n-gram tells the classes apart, as with one class or no rows, every score is the smoothed share of toxic texts.
    ``penalty`` weighs an elastic net against the summed loss, and so matters less the more examples there are.
    """
    is_toxic = F.col(label).cast("boolean").cast("int").alias("label")
    examples = stored(
        labelled.select(is_toxic, to_utf8_bytes(text).alias("text"))
        .where("label IS NOT NULL")
        .distinct()
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    buckets, ratios = select_features_by_log_ratio(
        count_ngrams(examples, 2, grams, damp=True), max_features
    )
    if not (len(buckets) and 0 < n_toxic < n_examples):
        return ToxicityModel(
            grams,
            buckets[:0],
            ratios[:0],
            float(np.log((n_toxic + 1) / (n_examples - n_toxic + 1))),
        )

    # Every iteration is a job, so the narrow vectors are held in few tasks.
    vectors = stored(_build_feature_vectors(examples, grams, buckets, ratios)).coalesce(
        1 + n_examples // _EXAMPLES_PER_TASK
    )
    fitted = LogisticRegression(
        regParam=penalty / n_examples,
        elasticNetParam=0.5,
        standardization=False,
        family="binomial",
        tol=1e-5,
    ).fit(vectors)
    weights = fitted.coefficients.toArray() * ratios
    return ToxicityModel(
        grams, buckets[weights != 0], weights[weights != 0], fitted.intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``toxicity``, the probability that the whole text is toxic. Nothing is shuffled.

    A null or empty text gets the score of one without any telling n-gram. Equal texts get equal scores.
    """

    @F.arrow_udf("double")
    def log_odds(texts: pa.Array) -> pa.Array:
        found = _features(texts, model.grams, model.buckets)
        return pa.array(
            [
                model.bias + (model.weights[some] * counts).sum()
                for some, counts in found
            ],
            pa.float64(),
        )

    return docs.withColumn("toxicity", 1 / (1 + F.exp(-log_odds(to_utf8_bytes(text)))))
