"""The feature store: four feature tables and the matrix that joins them, each rebuilt when its own inputs change."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import (
    BASE_FEATURES,
    BIN_COUNTS,
    CARD_PROFILE,
    FEATURE_FAMILIES,
    SCORE_FEATURES,
)
from tierforge.functions.sql_text import quoted
from tierforge.operators.ledger import clean_ledger, with_absolute_amount
from tierforge.operators.lookup import semi_join, require_same_keys
from tierforge.operators.profile import build_entity_profile
from tierforge.operators.ranking import rank_features
from tierforge.operators.scaling import (
    get_value_range,
    with_bin_columns,
    with_ratio_to_group_max,
)
from tierforge.session import (
    checkpoint,
    checkpoint_to_parquet,
    limit_codegen_method_size,
    run_concurrently,
    resolve_work_dir,
)
from tierforge.sources.incremental import LedgerTable, ProfileTable
from tierforge.sources.students import (
    CampusInputs,
    merge_student_lists,
    union_student_lists,
)
from tierforge.sources.tables import VersionedTable, compute_version_tag


def card_features(ledger: DataFrame) -> DataFrame:
    """Build the 85 spending, top-up, card-event and balance features for each cardholder with a known category."""
    return build_entity_profile(clean_ledger(ledger), CARD_PROFILE, clustered=True)


def build_score_features(scores: DataFrame) -> DataFrame:
    """Deduplicate scores, then add each academy's maximum rank (a proxy for its size) and each rank's ratio to it."""
    return with_ratio_to_group_max(
        scores.distinct(), "academy", "score_rank", "nstudent_of_academy", "rate_rank"
    )


def build_id_features(students: DataFrame) -> DataFrame:
    """Bin the student id so that a model can learn patterns shared by nearby ids."""
    ids = students.select("id")
    return with_bin_columns(ids, "id", get_value_range(ids, "id"), BIN_COUNTS)


def select_best_scores(scores: DataFrame) -> DataFrame:
    """Keep the score row with the lowest rank per id, breaking ties by lowest academy. Nulls sort last."""
    sort_key = "struct(score_rank IS NULL, score_rank, academy IS NULL, academy)"
    feature_columns = ", ".join(
        name for name in scores.columns if name in SCORE_FEATURES
    )
    return (
        scores.groupBy("id")
        .agg(F.expr(f"min_by(struct({feature_columns}), {sort_key}) AS best"))
        .select("id", "best.*")
    )


def join_features(spine: DataFrame, tables: Sequence[DataFrame]) -> DataFrame:
    """Left join feature tables onto the spine by ``id``. Each table must have one row per id."""
    columns = [
        "id",
        *[name for table in (spine, *tables) for name in table.columns if name != "id"],
    ]
    # Each join copies all accumulated columns and decimals are by far the most expensive to copy, so join them last.
    ordered_tables = sorted(
        tables,
        key=lambda table: sum(dtype.startswith("decimal") for _, dtype in table.dtypes),
    )
    # Force a sort-merge join: feature tables compress so well that Spark would broadcast them even when far too large.
    joined = reduce(
        lambda acc, table: acc.join(table.hint("merge"), "id", "left"),
        ordered_tables,
        spine,
    )
    return joined.selectExpr(*map(quoted, columns))


def build_base_features(
    students: DataFrame, card: DataFrame, score: DataFrame
) -> DataFrame:
    """Join the 89 card and score features onto the students, leaving missing features null."""
    return join_features(students, [card, select_best_scores(score)])


def build_ranking_features(base: DataFrame) -> DataFrame:
    """Compute each student's dense rank for every base feature. Adding students can change all existing ranks."""
    return rank_features(base, "id", BASE_FEATURES)


def feature_table(
    spark: SparkSession, work_dir: str | None, name: str
) -> VersionedTable:
    partition_by = ["split"] if name == "matrix" else []
    return VersionedTable(
        spark,
        f"{resolve_work_dir(spark, work_dir)}/features/{name}",
        partition_by=partition_by,
    )


class FeatureStore:
    """Serves stored feature tables, building them first if they are missing or their inputs or definitions changed.

    If the inputs include no ledger or no scores, the stored card or score table is used as is. Batch and streaming
    loads append to ``ledger``, the stored copy of all transactions. Once it exists, the card table is updated
    incrementally from it, and a changed input ledger is merged in like any other load, so no ingested row is lost.
    """

    def __init__(
        self, spark: SparkSession, inputs: CampusInputs, work_dir: str | None = None
    ):
        limit_codegen_method_size(spark)
        self.inputs = inputs
        self.spark = spark
        self.work_dir = resolve_work_dir(spark, work_dir)
        self.ledger = LedgerTable(spark, f"{self.work_dir}/ledger")
        self._tables: dict[str, VersionedTable] = {}

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        work_dir: str | None = None,
        *inputs: str,
    ) -> "FeatureStore":
        return cls(spark, CampusInputs.read(spark, data_dir, *inputs), work_dir)

    def table(self, name: str) -> VersionedTable:
        return self._tables.setdefault(
            name, feature_table(self.spark, self.work_dir, name)
        )

    @property
    def history_tag(self) -> str:
        """The version tag of the input ledger's load, also used for a card table built from that ledger alone."""
        return compute_version_tag(self.inputs.ledger.version, CARD_PROFILE)

    def version(self) -> str:
        """Return a version tag covering every input of the ranking and matrix tables, including incremental loads."""
        run_concurrently(self.spark, self._update_card, self._update_score)
        return compute_version_tag(
            self.table("card").tags()[-1:],
            self.table("score").tags()[-1:],
            self._lists_tag(),
        )

    def load_history(self) -> None:
        """Idempotently merge the input ledger into the stored ledger, so later loads can be deduplicated against it."""
        self.ledger.merge(self.inputs.ledger.rows, self.history_tag)

    def students(self) -> DataFrame:
        return merge_student_lists(
            self.inputs.labelled.rows, self.inputs.unlabelled.rows
        )

    def card(self) -> DataFrame:
        self._update_card()
        return self.table("card").read(["id"])

    def score(self) -> DataFrame:
        self._update_score()
        return self.table("score").read()

    def id_bins(self) -> DataFrame:
        return self.table("id").ensure(
            self._lists_tag(), lambda: build_id_features(self.students())
        )

    def base(self, student_filter: str | None = None) -> DataFrame:
        """Run :func:`build_base_features` on the stored card and score tables.

        ``student_filter`` is an SQL predicate on :meth:`students`. If few students match, the features of the rest
        are never shuffled.
        """
        students, tables = self.students(), run_concurrently(
            self.spark, self.card, self.score
        )
        if student_filter:
            students = checkpoint(students.filter(student_filter))
            tables = [semi_join(table, students, ["id"]) for table in tables]
        return build_base_features(students, *tables)

    def ranking(self, base: DataFrame | None = None) -> DataFrame:
        """Return the stored ranking features. Pass ``base`` to reuse an already computed :meth:`base` result."""
        return self.table("ranking").ensure(
            self.version(), lambda: build_ranking_features(base or self.base())
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all four feature tables, keyed by feature family."""
        ranking, id_bins = run_concurrently(self.spark, self.ranking, self.id_bins)
        return dict(
            zip(FEATURE_FAMILIES, (self.card(), self.score(), id_bins, ranking))
        )

    def features_of(self, spine: DataFrame) -> DataFrame:
        """Join the 189 features onto a spine of students from the train or test list."""

        def build_base_and_ranking() -> tuple[DataFrame, DataFrame]:
            base = checkpoint_to_parquet(self.base().select("id", *BASE_FEATURES))
            return base, self.ranking(base)

        (base, ranking), id_bins = run_concurrently(
            self.spark, build_base_and_ranking, self.id_bins
        )
        return join_features(spine, [base, id_bins, ranking])

    def matrix(self) -> DataFrame:
        """Return ``id``, ``money``, the 189 features and partition column ``split``, one row per student and split."""
        spine = union_student_lists(
            self.inputs.labelled.rows, self.inputs.unlabelled.rows
        )

        def validate_keys(matrix: DataFrame) -> None:
            require_same_keys(
                spine,
                matrix,
                ["split", "id"],
                "Each student needs exactly one matrix row per list",
            )

        return self.table("matrix").ensure(
            self.version(), lambda: self.features_of(spine), validate_keys
        )

    def train(self) -> DataFrame:
        return self.matrix().filter("split = 'train'")

    def test(self) -> DataFrame:
        return self.matrix().filter("split = 'test'")

    def _lists_tag(self) -> str:
        return compute_version_tag(
            self.inputs.labelled.version, self.inputs.unlabelled.version, BIN_COUNTS
        )

    def _update_card(self) -> None:
        input_ledger = self.inputs.ledger
        if not self.ledger.tags():
            if input_ledger and self.table("card").origin() != self.history_tag:
                self.table("card").replace(
                    card_features(input_ledger.rows), self.history_tag
                )
            return
        if input_ledger and self.history_tag not in self.ledger.tags():
            self.load_history()
        profiles = ProfileTable(
            self.table("card_totals"), self.table("card"), CARD_PROFILE
        )
        processed_tags = profiles.tags()
        for tag in self.ledger.tags():
            if tag not in processed_tags:
                profiles.add(with_absolute_amount(self.ledger.read(tag)), tag)

    def _update_score(self) -> None:
        scores = self.inputs.scores
        if scores and self.table("score").origin() != scores.version:
            self.table("score").replace(
                build_score_features(scores.rows), scores.version
            )
