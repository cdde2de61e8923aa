"""Clean transactions and deduplicate incoming ones against those already stored."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.session import checkpoint

# Maximum number of 64-bit row hashes to broadcast when filtering existing rows. Larger sets use a shuffle join.
BROADCAST_HASHES = 2_000_000
# Each task holds its distinct rows in memory, at a few hundred bytes per row.
_ROWS_PER_TASK = 500_000
# An id is a hot key once it has a tenth of a task's rows. About this many of those rows are sampled to detect it.
_SAMPLES_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 1000

_TRANSACTION_COLUMNS = (
    "id",
    "txn_type",
    "location",
    "category",
    "ts",
    "amount",
    "balance",
)
# Rows with a null delivery date are treated as the earliest.
_NULL_DATE_SENTINEL = 1 - 2**31
_ARRIVAL_DAY_SQL = f"coalesce(unix_date(delivered_on), {_NULL_DATE_SENTINEL})"


def repartition_with_salt(ledger: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    """Repartition to a bounded partition size, so grouping by ``_lane`` and ``salt_cols`` needs no further shuffle.

    Rows with the same id stay together, which keeps later partial aggregation by id effective. Hot keys are salted by
    hashing ``salt_cols``, which must include the id. They are detected by sampling, which only affects row placement.
    """
    n_tasks = math.ceil(ledger.count() / _ROWS_PER_TASK)
    if n_tasks < 2:
        return ledger.withColumn("_lane", F.lit(0))
    id_hash = F.xxhash64("id")
    sample_df = ledger.select(id_hash.alias("holder")).sample(
        10 * _SAMPLES_PER_HOT_KEY / _ROWS_PER_TASK, seed=0
    )
    hot_keys = (
        sample_df.groupBy("holder")
        .count()
        .filter(f"count >= {_SAMPLES_PER_HOT_KEY}")
        .take(_MAX_HOT_KEYS)
    )
    is_hot_key = (
        id_hash.isin([row.holder for row in hot_keys])
        if len(hot_keys) < _MAX_HOT_KEYS
        else F.lit(True)
    )
    salted_df = ledger.withColumn(
        "_lane", F.when(is_hot_key, F.xxhash64(*salt_cols)).otherwise(id_hash)
    )
    n_cores = ledger.sparkSession.sparkContext.defaultParallelism
    return salted_df.repartition(math.ceil(n_tasks / n_cores) * n_cores, "_lane")


def deduplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Drop exact duplicates and rows with a null id."""
    return (
        repartition_with_salt(ledger, ["*"])
        .filter("id IS NOT NULL")
        .distinct()
        .drop("_lane")
    )


def with_absolute_amount(transactions: DataFrame) -> DataFrame:
    """Replace ``amount`` with its absolute value and add ``diff``, the balance minus that value."""
    return transactions.withColumns(
        {"amount": F.abs("amount"), "diff": F.expr("balance - abs(amount)")}
    )


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Deduplicate before taking absolute amounts, so that a purchase and its refund are both kept."""
    return with_absolute_amount(deduplicate_transactions(ledger))


def with_pruning_columns(transactions: DataFrame) -> DataFrame:
    """Add ``row_hash``, ``day`` and ``month``. Duplicates share these values, so storing them enables scan pruning."""
    return transactions.selectExpr(
        "*",
        f"xxhash64({', '.join(_TRANSACTION_COLUMNS)}) AS row_hash",
        "coalesce(unix_date(date(ts)), 0) AS day",
        "coalesce(year(date(ts)) * 100 + month(date(ts)), 0) AS month",
    )


def find_candidate_duplicates(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return existing rows whose pruning columns match an incoming row. Only the incoming rows' days are scanned."""
    day_counts = (
        incoming_df.groupBy("month", "day").agg(F.expr("count(*) AS n_rows")).collect()
    )
    hashes_df = incoming_df.select("row_hash").distinct()
    if sum(row.n_rows for row in day_counts) <= BROADCAST_HASHES:
        hashes_df = F.broadcast(hashes_df)

    def in_incoming(name: str) -> Column:
        return F.col(name).isin(sorted({row[name] for row in day_counts}))

    return existing_df.filter(in_incoming("month") & in_incoming("day")).join(
        hashes_df, "row_hash", "left_semi"
    )


def select_first_arrivals(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows with a non-null id that are new, or stored only under a later delivery.

    Both inputs need ``delivered_on``, and ``existing_df`` also needs the columns from :func:`with_pruning_columns`.
    Each output row has its earliest delivery date, and ``moved_from`` holds the later date it was stored under, if any.
    """
    incoming_df = checkpoint(
        with_pruning_columns(deduplicate_transactions(incoming_df))
    )
    # Match existing rows on the hash first, then read full rows only for the days that have a match.
    matches_df = checkpoint(
        find_candidate_duplicates(existing_df, incoming_df).select(
            "row_hash", "day", "month"
        )
    )
    return (
        incoming_df.withColumn("_known", F.lit(False))
        .unionByName(
            find_candidate_duplicates(existing_df, matches_df)
            .select(*incoming_df.columns)
            .withColumn("_known", F.lit(True))
        )
        .groupBy(*_TRANSACTION_COLUMNS)
        .agg(
            F.expr(f"min({_ARRIVAL_DAY_SQL}) FILTER (WHERE NOT _known) AS _offered"),
            F.expr(f"min({_ARRIVAL_DAY_SQL}) FILTER (WHERE _known) AS _stored"),
        )
        .filter("_stored IS NULL OR _offered < _stored")
        .selectExpr(
            *_TRANSACTION_COLUMNS,
            f"date_from_unix_date(nullif(_offered, {_NULL_DATE_SENTINEL})) AS delivered_on",
            "date_from_unix_date(_stored) AS moved_from",
        )
    )
