"""Schemas and readers for the input tables. Each is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierforge.sources import files

LEDGER_SCHEMA = (
    "id bigint, txn_type string, location string, category string, ts timestamp_ntz,"
    " amount decimal(18,2), balance decimal(18,2)"
)
SCORE_SCHEMA = "id bigint, academy int, score_rank bigint"
SCHEMAS = {
    "card_ledger": LEDGER_SCHEMA,
    "card_batches": LEDGER_SCHEMA + ", delivered_on date",
    "score_train": SCORE_SCHEMA,
    "score_test": SCORE_SCHEMA,
    "subsidy_train": "id bigint, money int",
    "student_test": "id bigint",
    "raw_lines": "file_name string, line string",
    "tier_submissions": "studentid bigint, subsidy int, run_date date, fold int",
    "stage_votes": "studentid bigint, stage string, votes int",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
}

# Approximate input size per core for each micro-batch when processing a backlog.
_STREAM_BYTES_PER_CORE = 256 * 2**20


class SchemaError(ValueError):
    """Raised when an input does not match its declared schema."""


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def _column_types(schema: StructType) -> dict[str, str]:
    # Whether Parquet timestamps are inferred with a time zone depends on session config, so it is not a mismatch.
    return {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in schema
    }


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. A missing or mistyped column raises instead of being read as nulls."""
    path = input_path(data_dir, table)
    expected_schema = StructType.fromDDL(SCHEMAS[table])
    df = spark.read.parquet(path)
    actual_types = _column_types(df.schema)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in _column_types(expected_schema).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{path}: {'; '.join(mismatches)}")
    return (
        df
        if df.schema == expected_schema
        else spark.read.schema(expected_schema)
        .parquet(path)
        .select(*expected_schema.names)
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a streaming DataFrame that picks up new files in its directory."""
    path = input_path(data_dir, table)
    if files.is_file(spark, path):
        # The streaming file source accepts a directory or a glob pattern, but not the path of a single file.
        path = f"{data_dir}/{{{table}.parquet}}"
    batch_bytes = _STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    schema = StructType.fromDDL(SCHEMAS[table])
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
    return stream_df.select(*schema.names)
