"""Hadoop FileSystem helpers that work on any storage Spark is configured to access."""

from collections.abc import Sequence

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it is missing. Names must not contain commas."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Format the paths as "{first,second}" in the JVM, so that a listing of any size is fetched in one Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    parent = fs.makeQualified(hadoop_path).toString()
    return [
        path.rpartition("/")[2]
        for path in listing.replace(parent, "").split(",")
        if path
    ]


def create_empty_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]
