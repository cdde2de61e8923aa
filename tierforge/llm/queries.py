"""Queries that apply the corpus operators to the tables in a data directory, using production settings.

``documents`` has ``doc_id, text, lang, source, n_chars``; ``labels`` has ``doc_id, toxic``; ``benchmark`` has
``item_id, text``; ``embeddings`` has ``vec_id, embedding``; and ``pages`` has ``page_id, url, html``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm.decontamination import find_leaks
from tierforge.llm.frames import (
    set_default_arrow_batch_size,
    stored,
    to_utf8_bytes,
    split_words,
)
from tierforge.llm.html_extraction import extract_main_text
from tierforge.llm.language import fit_language_model, identify_languages
from tierforge.llm.mixing import plan_mix
from tierforge.llm.neighbours import build_index, search
from tierforge.llm.simhash import near_duplicate_groups
from tierforge.llm.substring_dedup import remove_copied_words
from tierforge.llm.suffix_dedup import remove_repeated_bytes, remove_repeated_passages
from tierforge.llm.toxicity import fit_toxicity_model, score_toxicity
from tierforge.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from tierforge.operators.lookup import lookup_join
from tierforge.sources.inputs import input_path

# Weights are assigned cyclically to the sources, sorted in code-point order.
SOURCE_WEIGHTS = (1, 2, 3)

# Site-specific rules, followed by fallback wildcard rules that block gambling, adult and spam sites.
SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
KEYWORD_RULES = (
    Rule(BLOCK, "*casino*"),
    Rule(BLOCK, "*-bets.*"),
    Rule(BLOCK, "adult-*"),
    Rule(BLOCK, "*porn*"),
    Rule(BLOCK, "xxx"),
    Rule(BLOCK, "*cheap*pills*"),
    Rule(BLOCK, "spam-*"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(input_path(data_dir, table))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the given holdout fold. Documents with a null id are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _total_removed_length() -> Column:
    return F.expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained on the labels of an 80% split."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, 5)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    doc_labels = stored(
        train_labels.groupBy("doc_id").agg(
            F.max("toxic").alias("toxic"), F.count("*").alias("count")
        )
    )
    model = fit_toxicity_model(lookup_join(docs, doc_labels, ["doc_id"], "count"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix of the same total size, with at most three copies."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and minimum edit distance."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(leaks) AS n_items",
        "array_join(CAST(leaks.item_id AS ARRAY<STRING>), ',') AS item_ids",
        "array_min(leaks.edits) AS least_edits",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 400-byte substrings that occur more than once.

    A repeated passage of over 50 words is kept if it is shorter than 400 bytes. ``n_passage_bytes`` counts the bytes
    that would be removed if those passages were included, so it exceeds ``n_removed`` wherever one remains.
    """
    passages = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    docs = passages.select(
        "doc_id", "text", _total_removed_length().alias("n_passage_bytes")
    )
    return remove_repeated_bytes(docs, 400).select(
        "doc_id",
        F.octet_length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        _total_removed_length().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_bytes",
    )


def copied_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 13-word sequences that appear in an earlier document."""
    deduped_df = remove_copied_words(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 13
    )
    return deduped_df.select(
        "doc_id",
        _total_removed_length().alias("n_removed"),
        split_words("kept_text").alias("kept"),
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained on a 75% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "ambiguous",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to a ``keyword_rule``. The default is to allow."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        [SITE_RULES, KEYWORD_RULES],
    )
    rule = "if(tier = 0, rule, NULL) AS rule"
    keyword_rule = "if(tier = 1, rule, NULL) AS keyword_rule"
    return verdicts.selectExpr("page_id", "host", "path", rule, "verdict", keyword_rule)
