"""Helpers for starting streaming queries and awaiting their termination.

By default, a query processes all available input and stops, checkpointing its progress under ``job_dir``. With an
``interval`` such as '1 minute', it instead runs on a processing-time trigger until it is stopped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    job_dir: str,
    interval: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and a tag that stays the same if the batch is replayed."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: process_batch(df, f"batch {batch_id}")
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream_df.sparkSession):
        query = triggered_writer.option(
            "checkpointLocation", f"{job_dir}/progress"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB instead of on-heap state for queries started in this context, unless a provider is already set."""
    if spark.conf.get(_STATE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER_KEY)
