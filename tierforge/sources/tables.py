"""Versioned Parquet tables with atomic writes.

Each write goes to a new ``version=<n>`` directory and is committed by creating an empty marker file. Readers
therefore never see a partial write, and a failed job leaves the previous contents readable. Each write has a tag,
such as a delivery date or a batch ID, which lets a restarted job skip writes that are already committed.
This module never deletes data; :meth:`VersionedTable.unused_folders` lists what a retention job can remove.
"""

import hashlib
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierforge.operators.lookup import BROADCAST_ROWS
from tierforge.sources import files

_WHOLE, _PART = "whole", "part"
# Number of same-generation deltas that are compacted into one delta of the next generation.
_ADDITIONS_PER_REWRITE = 6


def compute_version_tag(*dependencies: object) -> str:
    """Hash a result's dependencies into a short tag that changes when any of them does."""
    return hashlib.sha256(repr(dependencies).encode()).hexdigest()[:16]


class _Version(NamedTuple):
    """Metadata for one table version.

    ``kind`` is ``whole`` for a full snapshot, ``part`` for a delta or, for a compaction, the number of most recent
    live versions that it replaces.
    """

    number: int
    kind: str
    tag: str
    generation: int = 0


def _newest(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the row from the latest version for each key. A window partition has at most one row per version."""
    with_max_version_df = changes_df.selectExpr(
        "*", f"max(version) OVER (PARTITION BY {', '.join(key)}) AS _newest"
    )
    return with_max_version_df.filter("version = _newest").drop("_newest")


class VersionedTable:
    """A versioned table at ``path``. Partitioned tables need a ``schema``, since an empty version has no files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema) if schema else None
        self._partition_by = list(partition_by)

    def tags(self) -> list[str]:
        """Return the tags of all committed writes, oldest first."""
        return [
            version.tag for version in self._versions() if not version.kind.isdigit()
        ]

    def read(self, key: Sequence[str] = ()) -> DataFrame:
        """Read the current contents. For an upserted table, pass ``key`` to get the latest row for each key."""
        live_versions = self._live_versions()
        if not live_versions and self._schema is None:
            raise FileNotFoundError(f"No finished table at {self.path}")
        if not key or len(live_versions) < 2:
            return self._load(live_versions).drop("version")
        changes_df = self._load(live_versions[1:])
        # Broadcast the changed keys when there are few, to avoid sorting the large base version.
        base_df = self._load(live_versions[:1])
        changed_keys_df = changes_df.select(*key)
        changed_keys_df = changed_keys_df.hint(
            "broadcast" if changed_keys_df.count() <= BROADCAST_ROWS else "merge"
        )
        unchanged_df = base_df.join(changed_keys_df, list(key), "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(_newest(changes_df, key)).drop("version")

    def read_tagged(self, *tags: str) -> DataFrame:
        """Read the latest version written under each of ``tags``."""
        latest_by_tag = {
            version.tag: version for version in self._versions() if version.tag in tags
        }
        return self._load(list(latest_by_tag.values())).drop("version")

    def read_since(self, tag: str) -> DataFrame:
        """Read the live rows from the write with ``tag`` onward, plus any earlier rows compacted with it."""
        start_number = next(
            version.number for version in self._versions() if version.tag == tag
        )
        return self._load(
            [
                version
                for version in self._live_versions()
                if version.number >= start_number
            ]
        ).drop("version")

    def origin(self) -> str | None:
        """Return the tag of the current base version, or None if nothing has been committed."""
        return next((version.tag for version in self._live_versions()), None)

    def replace(
        self,
        rows: DataFrame,
        tag: str = "",
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite the table and return the stored rows. If ``validate`` raises, the write is not committed."""
        return self._write(rows, _WHOLE, tag, validate)

    def ensure(
        self,
        tag: str,
        build: Callable[[], DataFrame],
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Return the current contents if the latest write has ``tag``, otherwise overwrite them with ``build()``."""
        return (
            self.read()
            if self.tags()[-1:] == [tag]
            else self.replace(build(), tag, validate)
        )

    def append(self, rows: DataFrame, tag: str) -> DataFrame:
        """Append ``rows`` unless ``tag`` is already committed. In both cases, return the rows stored under ``tag``."""
        return (
            self.read_tagged(tag)
            if tag in self.tags()
            else self._write(rows, _PART, tag)
        )

    def upsert(self, rows: DataFrame, key: Sequence[str], tag: str) -> None:
        """Upsert ``rows`` by ``key`` unless ``tag`` is already committed. Key columns must be non-null."""
        if tag not in self.tags():
            self.compact(lambda changes_df: _newest(changes_df, key))
            self._write(rows, _PART, tag)

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact same-generation deltas, so that the number of live versions grows logarithmically with the loads.

        The base version, usually by far the largest, is never rewritten. ``transform`` can deduplicate, aggregate or
        sort the rows being compacted.
        """
        while True:
            deltas = self._live_versions()[1:][-_ADDITIONS_PER_REWRITE:]
            if (
                len(deltas) < _ADDITIONS_PER_REWRITE
                or deltas[0].generation > deltas[-1].generation
            ):
                return
            self._write(
                transform(self._load(deltas)).drop("version"), str(len(deltas)), ""
            )

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted version directories, which can be deleted once no job is using the table."""
        live_dirs = {f"version={version.number}" for version in self._live_versions()}
        names = files.list_dir_names(self.spark, self.path)
        return sorted(
            f"{self.path}/{name}"
            for name in names
            if name.startswith("version=") and name not in live_dirs
        )

    def _versions(self) -> list[_Version]:
        markers = (
            name.split("-", 2)
            for name in files.list_dir_names(self.spark, f"{self.path}/_finished")
        )
        return sorted(
            _Version(int(number), kind, unquote(tag)) for number, kind, tag in markers
        )

    def _live_versions(self) -> list[_Version]:
        live_versions = []
        for version in self._versions():
            if version.kind.isdigit():
                live_versions[-int(version.kind) :] = [
                    version._replace(generation=live_versions[-1].generation + 1)
                ]
            else:
                live_versions = (
                    [*live_versions, version] if version.kind == _PART else [version]
                )
        return live_versions

    def _load(self, versions: Sequence[_Version]) -> DataFrame:
        reader = self.spark.read
        if self._schema is not None:
            reader = reader.schema(
                StructType(list(self._schema)).add("version", "long")
            )
        if versions:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/version={version.number}" for version in versions]
        )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        tag: str,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        # Timestamp-based version numbers keep a retry from reusing the directory left by a failed attempt.
        number = max(
            [
                time.time_ns() // 1000,
                *[version.number + 1 for version in self._versions()],
            ]
        )
        rows.write.parquet(
            f"{self.path}/version={number}", partitionBy=self._partition_by or None
        )
        self._schema = rows.schema
        written_df = self._load([_Version(number, kind, tag)]).drop("version")
        if validate:
            validate(written_df)
        files.create_empty_file(
            self.spark, f"{self.path}/_finished/{number}-{kind}-{quote(tag, safe='')}"
        )
        return written_df
