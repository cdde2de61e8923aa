import os
import shutil
from pathlib import Path

import pytest

from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import add_input_file
from tierforge.session import get_session
from tierforge.sources import files


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    return get_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_campus(spark, data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest dataset with a second file of edge-case rows in every table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in EDGE_CASE_ROWS.items():
        (data_dir / f"{table}.parquet").mkdir()
        shutil.copyfile(
            data_root / "sf0.001" / f"{table}.parquet",
            data_dir / f"{table}.parquet" / "part-0.parquet",
        )
        add_input_file(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def campus(data_root) -> str:
    """Return the path to a dataset with enough labelled students to train a model."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def campus_work(tmp_path_factory) -> str:
    """Return a working directory shared by all jobs on ``campus``, so its features are built only once."""
    return str(tmp_path_factory.mktemp("campus_work"))


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small inputs stay partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes the next matching write fail before it is published.

    A write matches if its marker file path contains all the given substrings.
    """
    original_create = files.create_empty_file

    def inject_failure(*path_parts: str) -> None:
        def create_or_fail(spark, path):
            if all(part in path for part in path_parts):
                monkeypatch.setattr(files, "create_empty_file", original_create)
                raise InterruptedError("stopped for the test")
            original_create(spark, path)

        monkeypatch.setattr(files, "create_empty_file", create_or_fail)

    return inject_failure


@pytest.fixture
def calls_of(monkeypatch):
    """Return a function that spies on a function or method, recording each call's positional arguments in a list."""

    def spy(target: object, name: str) -> list[tuple]:
        calls, original = [], getattr(target, name)

        def wrapper(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy
