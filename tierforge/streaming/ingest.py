"""Streaming ingestion of raw text lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.sql_text import literal
from tierforge.session import checkpoint, parallel_map, resolve_work_dir
from tierforge.sources.inputs import stream_input
from tierforge.sources.raw_text import (
    TABLE_FIELDS,
    get_table_files,
    validate_lines,
    table_schema,
    parse_valid_lines,
)
from tierforge.sources.tables import VersionedTable
from tierforge.streaming.running import for_each_batch

_SCHEMAS = {table: table_schema(table) for table in TABLE_FIELDS}
_SCHEMAS["quarantine"] = "file_name string, line string, reason string"


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Route each incoming line to its typed table or to quarantine exactly once, and return an ingestion summary.

    A single stream feeds all four tables, so each line is read and validated only once.
    """
    job_dir = f"{resolve_work_dir(spark, work_dir)}/streams/file_ingest"
    tables = {
        name: VersionedTable(spark, f"{job_dir}/{name}", schema)
        for name, schema in _SCHEMAS.items()
    }

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        validated_df = checkpoint(validate_lines(batch_df))
        dfs_by_table = {
            table: parse_valid_lines(validated_df.filter("reason IS NULL"), table)
            for table in TABLE_FIELDS
        }
        dfs_by_table["quarantine"] = validated_df.filter("reason IS NOT NULL")

        def write_table(name: str) -> None:
            tables[name].compact()
            tables[name].append(dfs_by_table[name], tag)

        parallel_map(spark, write_table, tables)

    for_each_batch(
        stream_input(spark, data_dir, "raw_lines"), process_batch, job_dir, interval
    )
    *parsed_dfs, quarantine_df = (table.read() for table in tables.values())

    def select_summary_columns(table: str, df: DataFrame) -> DataFrame:
        branches = " ".join(
            f"WHEN {literal(file.split)} THEN {literal(file.name)}"
            for file in get_table_files(table)
        )
        amount_expr = "amount" if "amount" in df.columns else "NULL AS amount"
        return df.selectExpr(
            f"CASE split {branches} END AS file_name",
            "'accepted' AS outcome",
            "id",
            amount_expr,
        )

    accepted_df = (
        reduce(DataFrame.union, map(select_summary_columns, TABLE_FIELDS, parsed_dfs))
        .groupBy("file_name", "outcome")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(DISTINCT id) AS n_ids"),
            F.expr("sum(amount) AS total_amount"),
        )
    )
    rejected_df = quarantine_df.groupBy("file_name", F.expr("reason AS outcome")).agg(
        F.expr("count(*) AS n_lines")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
