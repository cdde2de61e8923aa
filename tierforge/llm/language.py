"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 values. Each bit splits the languages into a positive and a negative class,
and is predicted by a binary naive Bayes classifier on character n-grams. Loss-weighted decoding (Escalera et al.,
2010) then selects the codeword with the lowest loss, weighting each bit by its classifier's accuracy on that language.
A text is ambiguous if the second-best codeword has almost the same loss.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.llm.frames import pack_columns, unpack_columns, to_utf8_bytes
from tierforge.llm.grams import NgramHasher, count_ngrams, normalize_texts

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_SMOOTHING = 0.01


class LanguageModel(NamedTuple):
    """A fitted language identification model.

    ``codewords`` and ``trust`` (the reliability of each bit) have one row per language, and ``weights`` has one row
    per hash bucket. All three have one column per bit.
    """

    grams: NgramHasher
    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each bit's log odds divided by sqrt(n-gram count), since overlapping n-grams are not independent."""
        margins = np.zeros((len(texts), self.codewords.shape[1]))
        for margin, char_codes in zip(margins, normalize_texts(texts)):
            n_grams = 0
            for buckets in self.grams.runs(char_codes):
                margin += np.ones(len(buckets), np.float32) @ self.weights.take(
                    buckets, axis=0
                )
                n_grams += len(buckets)
            margin /= max(n_grams, 1) ** 0.5
        return margins

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each row of margins against each codeword."""
        rows = zip(self.codewords, self.trust)
        return np.column_stack(
            [
                (np.logaddexp(0, -margins * codeword) * reliability).sum(axis=1)
                for codeword, reliability in rows
            ]
        )


def codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for a small number of languages, otherwise the best separated of 200 random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        split_masks = np.arange(1, max(2, 2 ** (n_languages - 1)))
        return (split_masks >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    n_bits = int(np.ceil(10 * np.log2(n_languages)))
    balanced_splits = np.tile(np.arange(n_languages)[:, None] % 2 * 2 - 1, n_bits)
    candidates = [rng.permuted(balanced_splits, axis=0) for _ in range(200)]
    return min(
        candidates,
        key=lambda code_matrix: (code_matrix @ code_matrix.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def _fit_bit_classifiers(counts: np.ndarray, code_matrix: np.ndarray) -> np.ndarray:
    """Return the log ratio of n-gram frequencies between each bit's positive and negative class.

    Languages within a class are weighted equally, regardless of how much training data they have.
    """
    frequencies = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    smoothing = _SMOOTHING * (frequencies.mean(axis=0) + 1 / counts.shape[1])

    def log_frequencies(class_mask: np.ndarray) -> np.ndarray:
        return np.log(
            frequencies.T
            @ (class_mask / class_mask.sum(axis=0).clip(min=1)).astype(np.float32)
            + smoothing[:, None]
        )

    return log_frequencies(code_matrix > 0) - log_frequencies(code_matrix < 0)


def _estimate_bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit's accuracy on each language's examples, normalized to sum to 1 per language."""

    @F.arrow_udf("array<boolean>")
    def flag_correct_bits(labels: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(model.margins(texts) * model.codewords[labels.to_numpy()] > 0),
            pa.list_(pa.bool_()),
        )

    outcomes = examples.select(
        "label",
        F.posexplode_outer(flag_correct_bits("label", "text")).alias("bit", "right"),
    )
    correct_counts = np.ones(model.codewords.shape)
    for label, bit, n_correct in (
        outcomes.groupBy("label", "bit").agg(F.count_if("right")).collect()
    ):
        correct_counts[label, bit] += n_correct
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled: DataFrame,
    label: str = "lang",
    text: str = "text",
    hasher: NgramHasher = NgramHasher(1, 4, 17),
    reliability_sample_size: int = 2000,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a model on all rows that have a non-null ``label`` and at least one letter in their text.

    If there are no such rows, the model classifies every text as undetermined. The classifiers are trained on all of
    these rows, and their reliability is estimated on a hash-based sample of about ``reliability_sample_size`` texts
    per language. Raises ``ValueError`` for more than ``max_languages`` labels, since the model grows with their number.
    """
    training_rows = labelled.select(
        F.col(label).cast("string").alias("lang"), F.col(text).alias("text")
    )
    training_rows = training_rows.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    label_counts = dict(
        training_rows.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    ) or {UNDETERMINED: 1}
    if len(label_counts) > max_languages:
        raise ValueError(f"{label} holds more than {max_languages} languages.")
    label_index = (F.array_position(F.lit(list(label_counts)), F.col("lang")) - 1).cast(
        "int"
    )
    examples = training_rows.select(
        label_index.alias("label"), to_utf8_bytes("text").alias("text")
    )

    code_matrix = codewords(len(label_counts))
    weights = _fit_bit_classifiers(
        count_ngrams(examples, len(label_counts), hasher, damp=False), code_matrix
    )
    model = LanguageModel(
        hasher,
        list(label_counts),
        code_matrix,
        weights,
        np.full(code_matrix.shape, 1 / code_matrix.shape[1]),
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(list(label_counts.values()))[F.col("label")])
        < reliability_sample_size
    )
    return model._replace(
        trust=_estimate_bit_reliability(examples.filter(is_sampled), model)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_gap: float = 0.25
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``ambiguous`` columns based on the full text, without a shuffle.

    A text is ambiguous if the second-best language's loss is within ``min_gap`` of the best. Ties go to the language
    that sorts first. A text that is null or has no letters is labelled ``und``, scored 0 and flagged as ambiguous.
    """

    @F.arrow_udf("lang string, score double, gap double")
    def decode(texts: pa.Array) -> pa.Array:
        losses = model.losses(model.margins(texts))
        loss_gaps = np.sort(losses - losses.min(axis=1, keepdims=True), axis=1)
        predictions = pa.array(model.languages).take(losses.argmin(axis=1))
        columns = (
            predictions,
            1 / np.exp(-loss_gaps).sum(axis=1),
            loss_gaps[:, 1:].min(axis=1, initial=np.inf),
        )
        return pa.StructArray.from_arrays(columns, ["lang", "score", "gap"])

    is_known = F.col("has_letter") & (F.col("decoded.lang") != UNDETERMINED)
    return unpack_columns(
        pack_columns(
            docs,
            decoded=decode(to_utf8_bytes(text)),
            has_letter=F.col(text).rlike(LETTER_PATTERN),
        ),
        lang_pred=F.when(is_known, F.col("decoded.lang")).otherwise(UNDETERMINED),
        lang_score=F.when(is_known, F.col("decoded.score")).otherwise(0.0),
        ambiguous=F.when(is_known, F.col("decoded.gap") < min_gap).otherwise(True),
    )
