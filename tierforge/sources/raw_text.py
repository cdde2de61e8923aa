"""Layouts, line validation and parsing for the six headerless text files that a campus delivers."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import TIERS
from tierforge.functions.delimited import unquote_field, line_matches, split_fields
from tierforge.functions.sql_text import literal, sql_literals
from tierforge.sources import files


@dataclass(frozen=True)
class Field:
    """A positional field. Its value, even if empty, must match ``pattern``; without one, any value is valid."""

    name: str
    kind: str = "string"
    pattern: str | None = None


@dataclass(frozen=True)
class RawFile:
    name: str
    table: str
    split: str
    fields: tuple[Field, ...]


_ID = Field("id", "bigint", "[0-9]{1,18}")
_MONEY = r"(?:-?[0-9]{1,16}(?:\.[0-9]{1,2})?)?"
TABLE_FIELDS = {
    "ledger": (
        _ID,
        Field("txn_type"),
        Field("location"),
        Field("category"),
        Field("ts"),
        Field("amount", "decimal(18,2)", _MONEY),
        Field("balance", "decimal(18,2)", _MONEY),
    ),
    "scores": (
        _ID,
        Field("academy", "int", "[0-9]{0,9}"),
        Field("score_rank", "bigint", "[0-9]{0,18}"),
    ),
    "students": (_ID, Field("money", "int", "|".join(map(str, TIERS)))),
}
RAW_FILES = (
    RawFile("card_train.txt", "ledger", "train", TABLE_FIELDS["ledger"]),
    RawFile("card_test.txt", "ledger", "test", TABLE_FIELDS["ledger"]),
    RawFile("score_train.txt", "scores", "train", TABLE_FIELDS["scores"]),
    RawFile("score_test.txt", "scores", "test", TABLE_FIELDS["scores"]),
    RawFile("subsidy_train.txt", "students", "train", TABLE_FIELDS["students"]),
    RawFile("studentID_test.txt", "students", "test", (_ID,)),
)
_BOM = "\ufeff"


def get_table_files(table: str) -> list[RawFile]:
    return [file for file in RAW_FILES if file.table == table]


def table_schema(table: str) -> str:
    """Return the DDL schema of the :func:`parse_accepted_rows` output for ``table``."""
    return ", ".join(
        [
            "split string",
            *[f"{field.name} {field.kind}" for field in TABLE_FIELDS[table]],
        ]
    )


def file_filter_expr(raw_files: Sequence[RawFile]) -> str:
    """Build a SQL predicate that matches lines from any of ``raw_files``."""
    return f"file_name IN ({sql_literals(file.name for file in raw_files)})"


def write_raw_files(
    lines_df: DataFrame, base_dir: str, raw_files: Sequence[RawFile] = RAW_FILES
) -> str:
    """Write ``file_name`` and ``line`` rows as raw text files in a single pass and return the output directory.

    If ``base_dir`` already contains a committed output, return that directory without writing.
    """
    spark = lines_df.sparkSession
    if committed_ids := files.list_dir_names(spark, f"{base_dir}/_finished"):
        return f"{base_dir}/{committed_ids[0]}"
    attempt_id = uuid.uuid4().hex
    # Readers strip one BOM at the start of a file. Double a line's leading BOM so it survives at any file position.
    escaped_line = F.expr(f"IF(startswith(line, '{_BOM}'), '{_BOM}' || line, line)")
    writer = (
        lines_df.filter(file_filter_expr(raw_files))
        .withColumn("line", escaped_line)
        .write
    )
    writer.partitionBy("file_name").text(f"{base_dir}/{attempt_id}")
    for file in raw_files:
        files.create_dir(spark, f"{base_dir}/{attempt_id}/file_name={file.name}")
    files.create_empty_file(spark, f"{base_dir}/_finished/{attempt_id}")
    return f"{base_dir}/{attempt_id}"


def resolve_input_path(spark: SparkSession, input_dir: str, file: RawFile) -> str:
    """Return the path of a raw input, which is either a single file or a directory of part files.

    Checks ``input_dir``, then its ``train`` or ``test`` subdirectory, then the partition directory written by
    :func:`write_raw_files`.
    """
    for relative_path in (
        file.name,
        f"{file.split}/{file.name}",
        f"file_name={file.name}",
    ):
        if files.exists(spark, f"{input_dir}/{relative_path}"):
            return f"{input_dir}/{relative_path}"
    raise FileNotFoundError(f"{file.name} is missing from {input_dir}")


def read_lines(
    spark: SparkSession, input_dir: str, raw_files: Sequence[RawFile] = RAW_FILES
) -> DataFrame:
    """Read the UTF-8 text inputs into a DataFrame of ``file_name`` and ``line``."""
    line_expr = f"IF(startswith(value, '{_BOM * 2}'), substr(value, 2), value) AS line"
    file_dfs = [
        spark.read.text(resolve_input_path(spark, input_dir, file)).selectExpr(
            f"{literal(file.name)} AS file_name", line_expr
        )
        for file in raw_files
    ]
    return reduce(DataFrame.union, file_dfs)


def _is_valid_line_expr(checked_fields: int | None = None) -> str:
    """Build a SQL predicate that validates a line's layout and its first ``checked_fields`` values (default: all)."""
    branches = []
    for fields in dict.fromkeys(file.fields for file in RAW_FILES):
        patterns = [
            field.pattern if field in fields[:checked_fields] else None
            for field in fields
        ]
        file_filter = file_filter_expr(
            [file for file in RAW_FILES if file.fields == fields]
        )
        branches.append(f"WHEN {file_filter} THEN {line_matches('line', patterns)}")
    return f"CASE {' '.join(branches)} ELSE false END"


def parse_valid_lines(valid_lines_df: DataFrame, table: str) -> DataFrame:
    """Parse the already validated lines that belong to ``table`` into typed rows, adding their file's ``split``."""
    raw_files = get_table_files(table)
    split_branches = " ".join(
        f"WHEN {literal(file.name)} THEN {literal(file.split)}" for file in raw_files
    )
    cast_exprs = [
        f"try_cast({unquote_field(f'get(fields, {index})')} AS {field.kind}) AS {field.name}"
        for index, field in enumerate(TABLE_FIELDS[table])
    ]
    return (
        valid_lines_df.filter(file_filter_expr(raw_files))
        .selectExpr("file_name", f"{split_fields('line')} AS fields")
        .selectExpr(f"CASE file_name {split_branches} END AS split", *cast_exprs)
    )


def parse_accepted_rows(lines_df: DataFrame, table: str) -> DataFrame:
    """Filter to the valid lines of ``table`` and parse them with :func:`parse_valid_lines`."""
    return parse_valid_lines(
        lines_df.filter(
            f"{file_filter_expr(get_table_files(table))} AND {_is_valid_line_expr()}"
        ),
        table,
    )


def _rejection_reason_expr() -> str:
    """Build a SQL expression for the first rejection reason that applies to an invalid line."""
    return f"""
        CASE WHEN NOT {file_filter_expr(RAW_FILES)} THEN 'unknown_file'
             WHEN line = '' THEN 'blank'
             WHEN NOT {_is_valid_line_expr(checked_fields=0)} THEN 'shape'
             WHEN NOT {_is_valid_line_expr(checked_fields=1)} THEN 'id'
             ELSE 'value'
        END"""


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that :func:`parse_accepted_rows` accepts for no table, each with its rejection ``reason``."""
    return lines_df.filter(f"NOT {_is_valid_line_expr()}").selectExpr(
        "file_name", "line", f"{_rejection_reason_expr()} AS reason"
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return every line with its rejection ``reason``, which is null for valid lines."""
    return lines_df.selectExpr(
        "file_name",
        "line",
        f"IF({_is_valid_line_expr()}, NULL, {_rejection_reason_expr()}) AS reason",
    )
