"""Readers for the student inputs that combine the labelled (train) and unlabelled (test) splits."""

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.session import parallel_map
from tierforge.sources.files import exists, fingerprint
from tierforge.sources.inputs import input_path, read_input

_SOURCE_TABLES = {
    "ledger": ("card_ledger",),
    "scores": ("score_train", "score_test"),
    "labelled": ("subsidy_train",),
    "unlabelled": ("student_test",),
}


class VersionedSource(NamedTuple):
    """An input DataFrame with an opaque ``version`` string that changes whenever its data does."""

    rows: DataFrame
    version: str


@dataclass(frozen=True)
class CampusInputs:
    """The source data for feature engineering. Unavailable inputs are None."""

    ledger: VersionedSource | None = None
    scores: VersionedSource | None = None
    labelled: VersionedSource | None = None
    unlabelled: VersionedSource | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, *names: str) -> "CampusInputs":
        """Read the named inputs. Defaults to both student lists, plus the ledger and scores if they exist."""

        def get_paths(name: str) -> list[str]:
            return [input_path(data_dir, table) for table in _SOURCE_TABLES[name]]

        def read_source(name: str) -> VersionedSource:
            df = reduce(
                DataFrame.union,
                [read_input(spark, data_dir, table) for table in _SOURCE_TABLES[name]],
            )
            return VersionedSource(df, fingerprint(spark, get_paths(name)))

        if not names:
            available = [
                name
                for name in ("ledger", "scores")
                if any(exists(spark, path) for path in get_paths(name))
            ]
            names = (*available, "labelled", "unlabelled")
        return cls(**dict(zip(names, parallel_map(spark, read_source, names))))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test score tables, keeping duplicates."""
    return read_input(spark, data_dir, "score_train").union(
        read_input(spark, data_dir, "score_test")
    )


def read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_student_lists(
        read_input(spark, data_dir, "subsidy_train"),
        read_input(spark, data_dir, "student_test"),
    )


def union_student_lists(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Union both student lists as ``split``, ``id`` and ``money``. An id in both lists appears twice."""
    train_df = labelled_df.selectExpr("'train' AS split", "id", "money")
    return train_df.union(unlabelled_df.selectExpr("'test'", "id", "int(NULL)"))


def merge_student_lists(labelled_df: DataFrame, unlabelled_df: DataFrame) -> DataFrame:
    """Return one row per id in either list, with its ``money`` and the ``in_train`` and ``in_test`` flags."""
    return (
        union_student_lists(labelled_df, unlabelled_df)
        .groupBy("id")
        .agg(
            F.expr("max(money) AS money"),
            F.expr("bool_or(split = 'train') AS in_train"),
            F.expr("bool_or(split = 'test') AS in_test"),
        )
    )
