"""Define and run the ordered pipeline stages that turn raw documents into a training mix."""

from pyspark.sql import DataFrame, SparkSession

from tierforge.llm import stages
from tierforge.llm.frames import stored
from tierforge.llm.queries import read_table

STAGES = [
    ("language_id", stages.keep_identified_languages),
    ("simhash_near_dedup", stages.keep_one_of_near_copies),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("source_mixing", stages.mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
