"""Tables loaded incrementally from deliveries or micro-batches. Loads are idempotent per tag."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.ledger import (
    deduplicate_transactions,
    select_first_arrivals,
    with_pruning_columns,
)
from tierforge.operators.lookup import semi_join_ids
from tierforge.operators.profile import (
    ProfileSpec,
    compute_partial_totals,
    finalize_profile,
    merge_totals,
)
from tierforge.sources.inputs import LEDGER_SCHEMA
from tierforge.sources.tables import VersionedTable

_METADATA_COLUMNS = {
    "delivered_on": "date",
    "moved_from": "date",
    "load": "string",
    "row_hash": "bigint",
    "day": "int",
    "month": "int",
}


class LedgerTable:
    """Deduplicated transactions, each attributed to the earliest delivery that contains it, if any.

    Files are partitioned by month and sorted by day, so a load is compared only against row hashes for the days it
    covers. If a row is later found in an earlier delivery, a correction entry with ``moved_from`` updates only its
    attribution.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join([LEDGER_SCHEMA, *map(" ".join, _METADATA_COLUMNS.items())])
        self.table = VersionedTable(spark, path, schema, partition_by=["month"])

    def tags(self) -> list[str]:
        return self.table.tags()

    def entries(self, tag: str | None = None) -> DataFrame:
        """Return the transactions and corrections from the load with ``tag``, or from all loads by default."""
        return (
            self.table.read()
            if tag is None
            else self.table.read_since(tag).filter(F.col("load") == tag)
        )

    def read(self, tag: str | None = None) -> DataFrame:
        """Return the transactions inserted by the load with ``tag``, or by all loads by default."""
        return self.entries(tag).filter("moved_from IS NULL").drop(*_METADATA_COLUMNS)

    def as_of(self, day: datetime.date) -> DataFrame:
        """Return all transactions except those first delivered after ``day``. The result may contain duplicates."""
        return (
            self.entries()
            .filter(f"delivered_on IS NULL OR delivered_on <= DATE '{day}'")
            .drop(*_METADATA_COLUMNS)
        )

    def credits(self, tag: str | None = None) -> DataFrame:
        """Return ``id``, ``ts``, ``delivered_on`` and ``credit``: 1 if the delivery gained the row, -1 if it lost it."""
        return _delivery_changes(self.entries(tag))

    def delivery_credits(self) -> DataFrame:
        """Return the :meth:`credits` with a delivery date. The scan skips the historical files, which have none."""
        dated_df = self.entries().filter(
            "delivered_on IS NOT NULL OR moved_from IS NOT NULL"
        )
        return _delivery_changes(dated_df).dropna(subset="delivered_on")

    def arrivals(self, incoming_df: DataFrame) -> DataFrame:
        """Return the entries that loading ``incoming_df`` would add. It must have a ``delivered_on`` column."""
        return select_first_arrivals(incoming_df, self.table.read())

    def insert(self, new_entries_df: DataFrame, tag: str) -> None:
        self.table.compact(_sort_by_day)
        self.table.append(
            _sort_by_day(
                with_pruning_columns(new_entries_df.withColumn("load", F.lit(tag)))
            ),
            tag,
        )

    def merge(self, incoming_df: DataFrame, tag: str) -> DataFrame:
        """Insert the rows not already stored, with no delivery date, and return the transactions added by this load."""
        committed_tags = self.tags()
        null_date = F.lit(None).cast("date")
        undated_df = incoming_df.withColumn("delivered_on", null_date)
        if not committed_tags:
            self.insert(
                deduplicate_transactions(undated_df).withColumn(
                    "moved_from", null_date
                ),
                tag,
            )
        elif tag not in committed_tags:
            self.insert(self.arrivals(undated_df), tag)
        return self.read(tag)


def _delivery_changes(entries: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, delivered_on, 1, moved_from, -1) AS (delivered_on, credit)"
    return entries.selectExpr("id", "ts", unpivot_expr).filter(
        "credit = 1 OR delivered_on IS NOT NULL"
    )


def _sort_by_day(entries: DataFrame) -> DataFrame:
    return entries.sortWithinPartitions("month", "day")


class ProfileTable:
    """Entity profiles updated incrementally from partial aggregates, so a load never rescans earlier input rows."""

    def __init__(
        self, totals: VersionedTable, features: VersionedTable, profile: ProfileSpec
    ):
        self._profile = profile
        self._totals = totals
        self._features = features

    def tags(self) -> set[str]:
        """Return the tags of the loads committed to both the totals and the features table."""
        return set(self._totals.tags()) & set(self._features.tags())

    def add(self, df: DataFrame, tag: str) -> None:
        """Aggregate new rows and upsert only the affected entities. ``df`` must not overlap with earlier loads.

        The first load overwrites the features, unless they were already built from it under the same tag.
        """
        key, profile = self._profile.key, self._profile
        if tag not in self._totals.tags():
            self._totals.compact(
                lambda partials_df: merge_totals(
                    partials_df, profile
                ).sortWithinPartitions(key)
            )
        new_totals_df = self._totals.append(
            compute_partial_totals(df, profile).sortWithinPartitions(key), tag
        )
        if self._totals.tags() == [tag]:
            self._features.ensure(tag, lambda: finalize_profile(new_totals_df, profile))
        else:
            updated_totals_df = merge_totals(
                semi_join_ids(self._totals.read(), new_totals_df, key), profile
            )
            self._features.upsert(
                finalize_profile(updated_totals_df, profile), [key], tag
            )
