"""Pipeline stages that turn raw documents into a training mix. Each consumes the previous stage's full output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.decontamination import find_leaks
from tierforge.llm.frames import (
    pack_columns,
    set_default_arrow_batch_size,
    unpack_columns,
)
from tierforge.llm.language import (
    LETTER_PATTERN,
    fit_language_model,
    identify_languages,
)
from tierforge.llm.mixing import apply_mix, plan_mix
from tierforge.llm.queries import SOURCE_WEIGHTS, read_table
from tierforge.llm.simhash import drop_near_duplicates
from tierforge.llm.suffix_dedup import remove_repeated_passages


def _pack_for_operator(docs: DataFrame) -> DataFrame:
    """Expose the id and text, and pack the full row into a struct to avoid collisions with an operator's columns."""
    set_default_arrow_batch_size(docs.sparkSession)
    return pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters or an ambiguous language, using a model trained on the input's own labels.

    If there are no labels to train on, only documents with no letters are dropped.
    """
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    if labelled.isEmpty():
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    return unpack_columns(
        identify_languages(
            _pack_for_operator(docs), fit_language_model(labelled)
        ).filter("NOT ambiguous")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated spans of over 50 words or at least 400 bytes, and drop any document this leaves blank.

    Adjacent or overlapping repeats of at least 101 bytes merge into one span, wherever their other occurrences are.
    """
    # Clear the text in the packed row so that it passes through the join only once.
    packed_df = _pack_for_operator(docs).withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped_df = remove_repeated_passages(packed_df)
    deduped_df = deduped_df.filter(r"size(removed) = 0 OR kept_text RLIKE '\\S'")
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    n_chars = F.when(F.size("removed") > 0, F.length(text)).otherwise(
        F.col("row.n_chars")
    )
    return unpack_columns(deduped_df, text=text, n_chars=n_chars)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``."""
    return unpack_columns(
        find_leaks(
            _pack_for_operator(docs), read_table(spark, data_dir, "benchmark")
        ).filter("size(leaks) = 0")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights, numbering each ``copy``."""
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))
