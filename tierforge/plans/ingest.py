"""Jobs that ingest the raw text files into typed tables and quarantine malformed lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.session import parallel_map, run_concurrently, resolve_work_dir
from tierforge.sources import raw_text
from tierforge.sources.files import fingerprint
from tierforge.sources.inputs import input_path, read_input
from tierforge.sources.raw_text import RAW_FILES, RawFile
from tierforge.sources.reports import report
from tierforge.sources.students import CampusInputs, VersionedSource
from tierforge.sources.tables import VersionedTable


def deduplicate_scores(df: DataFrame) -> DataFrame:
    """Deduplicate the accepted scores, counting each one's occurrences in the train and test files."""
    return df.groupBy("id", "academy", "score_rank").agg(
        F.expr("count_if(split = 'train') AS train_lines"),
        F.expr("count_if(split = 'test') AS test_lines"),
    )


def build_roster(df: DataFrame) -> DataFrame:
    """Return one row per split and accepted ID, with its highest tier, line count and data quality flags."""
    students = df.groupBy("split", "id").agg(
        F.expr("max(money) AS money"),
        F.expr("count(*) AS n_lines"),
        F.expr("(min(money) < max(money)) IS TRUE AS conflicting"),
    )
    return students.selectExpr("*", "count(*) OVER (PARTITION BY id) = 2 AS in_both")


def load_text_table(
    spark: SparkSession, text_dir: str, work_dir: str, table_name: str
) -> DataFrame:
    """Load ``ledger``, ``scores`` or ``students`` from its two text files, and quarantine the rejected lines.

    Existing tables are reused if the source files are unchanged.
    """
    raw_files = raw_text.get_table_files(table_name)
    version = fingerprint_text_files(spark, text_dir, raw_files)
    lines = raw_text.read_lines(spark, text_dir, raw_files)
    valid_df, path = (
        raw_text.parse_accepted_rows(lines, table_name),
        f"{work_dir}/loaded/{table_name}",
    )
    if table_name == "ledger":
        target_table = VersionedTable(
            spark, path, raw_text.table_schema(table_name), partition_by=["split"]
        )
    else:
        target_table = VersionedTable(spark, path)
        valid_df = (
            deduplicate_scores(valid_df)
            if table_name == "scores"
            else build_roster(valid_df)
        )
    quarantine_table = VersionedTable(spark, f"{work_dir}/quarantine/{table_name}")
    stored_df, _ = run_concurrently(
        spark,
        lambda: target_table.ensure(version, lambda: valid_df),
        lambda: quarantine_table.ensure(
            version, lambda: raw_text.get_rejected_lines(lines)
        ),
    )
    return stored_df.select(*valid_df.columns)


def load_text_inputs(spark: SparkSession, text_dir: str, work_dir: str) -> CampusInputs:
    """Load all six text files as feature store inputs."""

    def load_source(table_name: str) -> VersionedSource:
        df = load_text_table(spark, text_dir, work_dir, table_name)
        return VersionedSource(
            df,
            fingerprint_text_files(
                spark, text_dir, raw_text.get_table_files(table_name)
            ),
        )

    ledger, scores, students = parallel_map(
        spark, load_source, ["ledger", "scores", "students"]
    )
    return CampusInputs(
        ledger=VersionedSource(ledger.rows.drop("split"), ledger.version),
        scores=VersionedSource(
            scores.rows.select("id", "academy", "score_rank"), scores.version
        ),
        labelled=VersionedSource(
            students.rows.filter("split = 'train'").select("id", "money"),
            students.version,
        ),
        unlabelled=VersionedSource(
            students.rows.filter("split = 'test'").select("id"), students.version
        ),
    )


def fingerprint_text_files(
    spark: SparkSession, text_dir: str, raw_files: Sequence[RawFile]
) -> str:
    return fingerprint(
        spark,
        [raw_text.resolve_input_path(spark, text_dir, file) for file in raw_files],
    )


def unpack_raw_lines(
    spark: SparkSession, data_dir: str, work_dir: str, table_name: str | None = None
) -> str:
    """Write ``raw_lines`` back out as text files, either one table's or all six, and return the output directory.

    When all six are unpacked, lines from unknown files are quarantined.
    """
    version = fingerprint(spark, [input_path(data_dir, "raw_lines")])
    lines = read_input(spark, data_dir, "raw_lines")
    raw_files = raw_text.get_table_files(table_name) if table_name else RAW_FILES
    if not table_name:
        unknown_file_lines = raw_text.get_rejected_lines(
            lines.filter(f"NOT {raw_text.file_filter_expr(RAW_FILES)}")
        )
        VersionedTable(spark, f"{work_dir}/quarantine/unknown_files").ensure(
            version, lambda: unknown_file_lines
        )
    return raw_text.write_raw_files(
        lines, f"{work_dir}/text/{table_name or 'all'}-{version}", raw_files
    )


def _ingest_table(
    spark: SparkSession, data_dir: str, work_dir: str | None, table_name: str
) -> DataFrame:
    work_dir = resolve_work_dir(spark, work_dir)
    return load_text_table(
        spark,
        unpack_raw_lines(spark, data_dir, work_dir, table_name),
        work_dir,
        table_name,
    )


def ledger_file_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the two card files into a typed ledger partitioned by split, preserving duplicates and signed amounts."""
    return _ingest_table(spark, data_dir, work_dir, "ledger")


def score_file_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the two score files into one deduplicated table, with each row's line count per source file."""
    return _ingest_table(spark, data_dir, work_dir, "scores")


def roster_file_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the label file and the unlabelled ID file into one student roster."""
    return _ingest_table(spark, data_dir, work_dir, "students")


def raw_line_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid line with its rejection reason, and report accepted and rejected counts per file."""
    work_dir = resolve_work_dir(spark, work_dir)
    lines = read_input(spark, data_dir, "raw_lines")
    rejected_df = VersionedTable(spark, f"{work_dir}/quarantine/all").replace(
        raw_text.get_rejected_lines(lines)
    )
    # Group unknown file names under 'other' to cap the report at seven rows for any input.
    file_name_expr = (
        f"IF({raw_text.file_filter_expr(RAW_FILES)}, file_name, 'other') AS file_name"
    )
    counts = (
        lines.selectExpr(file_name_expr, "1 AS line", "0 AS rejected")
        .union(rejected_df.selectExpr(file_name_expr, "0", "1"))
        .groupBy("file_name")
        .agg(
            F.expr("sum(line - rejected) AS n_accepted"),
            F.expr("sum(rejected) AS n_rejected"),
        )
    )
    report(counts, work_dir, "line_counts")
    return rejected_df
