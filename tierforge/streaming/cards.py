"""Streaming jobs that incrementally update tables from card transactions.

Duplicates must be dropped and late rows counted no matter how late they arrive, so a watermark cannot bound the
deduplication state. Previously seen rows and their hashes are therefore kept in a table instead of the state store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.campus import (
    CANTEEN,
    CARD_CLOSED,
    CARD_LOST,
    CARD_OPENED,
    CARD_PROFILE,
    IS_PURCHASE,
)
from tierforge.functions.arithmetic import to_major_units, to_minor_units, money_sum
from tierforge.functions.sql_text import sql_literals
from tierforge.operators.ledger import with_absolute_amount
from tierforge.operators.profile import unpivot_profile
from tierforge.plans.store import FeatureStore, card_features
from tierforge.session import checkpoint, resolve_work_dir
from tierforge.sources.incremental import LedgerTable
from tierforge.sources.inputs import LEDGER_SCHEMA, read_input, stream_input
from tierforge.sources.students import CampusInputs
from tierforge.sources.tables import VersionedTable
from tierforge.streaming.running import for_each_batch

# Maps transaction type to card event. For events in the same second, later entries take precedence.
CARD_EVENTS = {CARD_OPENED: "opened", CARD_LOST: "lost", CARD_CLOSED: "closed"}

_STATE_SCHEMA = "id bigint, last_ts timestamp_ntz, balance decimal(18,2), last_card_event string, card_event_ts timestamp_ntz"
_DAILY_SCHEMA = (
    "day date, money int, n_purchases bigint, total_amount decimal(28,2), max_amount decimal(18,2),"
    " canteen_amount decimal(28,2)"
)


def stream_new_transactions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append incoming rows to a clean ledger, deduplicating against the historical ledger and earlier batches.

    The historical ledger is loaded into the deduplication table once, and reloaded only if it changes.
    """
    job_dir = f"{resolve_work_dir(spark, work_dir)}/streams/new_transactions"
    dedup_table = LedgerTable(spark, f"{job_dir}/seen")
    dedup_table.merge(*CampusInputs.read(spark, data_dir, "ledger").ledger)
    clean_table = VersionedTable(
        spark, f"{job_dir}/clean_ledger", LEDGER_SCHEMA + ", diff decimal(19,2)"
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        clean_table.compact()
        clean_table.append(with_absolute_amount(dedup_table.merge(batch_df, tag)), tag)

    for_each_batch(
        stream_input(spark, data_dir, "card_batches").drop("delivered_on"),
        process_batch,
        job_dir,
        interval,
    )
    return clean_table.read()


def stream_card_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update all 85 card features, upserting only the cardholders with new rows in each batch.

    The features are stored in the card table under ``work_dir``, which the ranking and prediction jobs read.
    """
    store = FeatureStore(spark, CampusInputs(), work_dir)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        store.ledger.merge(batch_df, tag)
        store.card()

    job_dir = f"{store.work_dir}/streams/card_features"
    for_each_batch(
        stream_input(spark, data_dir, "card_ledger"), process_batch, job_dir, interval
    )
    return unpivot_profile(
        store.card() if store.ledger.tags() else card_features(store.ledger.read()),
        CARD_PROFILE,
    )


def stream_daily_tier_spend(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally aggregate purchases by day and subsidy tier, updating past days when late rows arrive."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/streams/daily_tier_spend"
    labelled_df = read_input(spark, data_dir, "subsidy_train")
    dedup_table = LedgerTable(spark, f"{job_dir}/seen")
    daily_table = VersionedTable(spark, f"{job_dir}/daily", _DAILY_SCHEMA)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        if tag in daily_table.tags():
            return
        # Pre-aggregate per cardholder so that a high-volume account does not skew the join.
        batch_totals_df = (
            dedup_table.merge(batch_df, tag)
            .selectExpr(
                "id",
                "date(ts) AS day",
                "category",
                f"abs({to_minor_units('amount')}) AS cents",
            )
            .selectExpr("*", f"IF(category = '{CANTEEN}', cents, 0) AS canteen_cents")
            .groupBy("id", "day")
            .agg(
                F.expr("count(*) AS n_purchases"),
                F.expr(f"{money_sum('cents')} AS total_amount"),
                F.expr(f"{to_major_units('max(cents)', 18)} AS max_amount"),
                F.expr(f"{money_sum('canteen_cents')} AS canteen_amount"),
            )
            .join(labelled_df, "id", "left")
            .drop("id")
        )
        updated_totals_df = (
            daily_table.read()
            .unionByName(batch_totals_df)
            .groupBy("day", "money")
            .agg(
                F.expr("sum(n_purchases) AS n_purchases"),
                F.expr("CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_amount"),
                F.expr("max(max_amount) AS max_amount"),
                F.expr("CAST(sum(canteen_amount) AS DECIMAL(28, 2)) AS canteen_amount"),
            )
        )
        daily_table.replace(updated_totals_df, tag)

    purchases_df = (
        stream_input(spark, data_dir, "card_ledger")
        .filter(IS_PURCHASE)
        .dropna(subset=["id", "ts", "amount"])
    )
    for_each_batch(purchases_df, process_batch, job_dir, interval)
    return daily_table.read()


def latest_card_state(transactions_df: DataFrame) -> DataFrame:
    """Return each cardholder's latest timestamp, balance and card event from a batch or streaming DataFrame.

    All three are max-by-timestamp aggregates, so duplicates and out-of-order rows do not affect the result.
    """
    return (
        transactions_df.filter("id IS NOT NULL AND ts IS NOT NULL")
        .selectExpr(
            "id",
            "ts",
            "balance",
            f"int(array_position(array({sql_literals(CARD_EVENTS)}), txn_type)) AS event",
        )
        .groupBy("id")
        .agg(
            F.expr("max(ts) AS last_ts"),
            F.expr(
                "max(IF(balance IS NULL, NULL, struct(ts, 0 - balance AS debt))) AS funds"
            ),
            F.expr("max(IF(event > 0, struct(ts, event), NULL)) AS card"),
        )
        .selectExpr(
            "id",
            "last_ts",
            "CAST(0 - funds.debt AS DECIMAL(18, 2)) AS balance",
            f"try_element_at(array({sql_literals(CARD_EVENTS.values())}), card.event) AS last_card_event",
            "card.ts AS card_event_ts",
        )
    )


def stream_card_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each cardholder's latest balance and card event. The streaming state is one small row per cardholder."""
    job_dir = f"{resolve_work_dir(spark, work_dir)}/streams/card_state"
    state_table = VersionedTable(spark, f"{job_dir}/state", _STATE_SCHEMA)

    def process_batch(updates_df: DataFrame, tag: str) -> None:
        # Checkpointing evaluates the batch exactly once, which Spark needs to commit the state store even on a replay.
        state_table.upsert(checkpoint(updates_df), ["id"], tag)

    for_each_batch(
        latest_card_state(stream_input(spark, data_dir, "card_ledger")),
        process_batch,
        job_dir,
        interval,
    )
    return state_table.read(["id"])
