"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.session import checkpoint_to_parquet

MAX_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def to_utf8_bytes(text: str | Column) -> Column:
    """Cast text to binary, treating null as empty. Unlike strings, bytes reach Python even if not valid UTF-8."""
    return F.coalesce(text, F.lit("")).cast("binary")


def split_words(text: str | Column) -> Column:
    """Split text on ASCII whitespace. Null text produces an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


def null_safe_id(id_col: str) -> Column:
    """Cast an id to long and replace null with ``MAX_ID``, so it is safe in joins and comparisons."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(MAX_ID))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. The JVM and Python each hold several copies of a batch."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def pack_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` alongside it, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_cols.items()]
    )


def unpack_columns(packed_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Undo :func:`pack_columns`. Each of ``result_cols`` replaces the input column of the same name or is appended."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): column.alias(name) for name, column in result_cols.items()
    }
    return packed_df.select(*columns.values())


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and clean up its shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return checkpoint_to_parquet(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_col: str | Column,
    agg_func: Callable[[Column], Column],
    **values: Column
) -> DataFrame:
    """Add to each row the sum, minimum or maximum of ``values`` over all rows with the same non-null ``key``.

    A plain window would send an entire group to one task. To avoid skew, each group is salted by ``salt_col`` into
    as many buckets as there are shuffle partitions, and only the partial aggregates are combined.
    """
    n_buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("_lane", F.pmod(F.hash(salt_col), F.lit(n_buckets)))
    partial_df = salted_df.groupBy(key, "_lane").agg(
        *[agg_func(value).alias(name) for name, value in values.items()]
    )
    totals_df = partial_df.withColumns(
        {name: agg_func(F.col(name)).over(Window.partitionBy(key)) for name in values}
    )
    # Force a sort-merge join: Spark uses pre-explode size estimates and would broadcast either side via the driver.
    return salted_df.join(totals_df.hint("merge"), [key, "_lane"]).drop("_lane")
