"""Helpers for Spark session setup, checkpointing and concurrent job submission."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every Column takes longer than query planning itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def get_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended config. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("tierforge").config(
        map=DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap generated methods at a size the JVM will JIT-compile, unless the session already sets a limit.

    Whole-stage codegen over about 90 columns exceeds HotSpot's 8000-byte limit, so the generated code would be
    interpreted for every row.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, "8000")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which is the same for every call and session.

    Only a session without separate executors may leave it unset, and then works in its warehouse folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_shared"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> str:
    """Return ``work_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return work_dir or f"{get_checkpoint_dir(spark)}/tierforge/runs/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory for temporary data private to this application."""
    return f"{get_checkpoint_dir(spark)}/tierforge/scratch/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that reads of a wide DataFrame benefit from column pruning."""
    scratch_dir = new_scratch_dir(df.sparkSession)
    df.write.parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Map ``func``, which submits Spark jobs, over ``items`` on up to ``max_workers`` threads, preserving order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run a few independent steps concurrently, so that short stages of one use the cores another leaves idle."""
    return parallel_map(spark, lambda step: step(), steps, len(steps))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, which can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [[] for _ in struct.names]
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=struct.names), struct
    )
