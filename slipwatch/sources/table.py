"""Parquet tables with atomic commits.

Plain ``append`` and ``overwrite`` writes leave a partial table behind when a job is interrupted.
Instead, each change is written to a new folder and committed by publishing a small manifest that
lists the files in the new table version. Existing files are never modified or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from slipwatch.sources.files import Folder
from slipwatch.sources.layouts import TableSpec
from slipwatch.sources.literals import create_local_df
from slipwatch.sources.pruning import build_range_filter


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version: its schema, data folders or files, and committed load IDs."""

    version: int = 0
    columns: str | None = None
    parts: Sequence[str] = field(default_factory=list)
    loads: Sequence[str] = field(default_factory=list)


class StoredTable:
    """A versioned Parquet table with a fixed schema, supporting one writer at a time.

    A write may pass the IDs of the ``loads`` it completes. These are committed with the rows, so
    a restarted job can check ``has_load`` to stay idempotent. For IDs that differ only after a
    ``#``, such as a stream's micro-batches, only the latest is retained.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._manifests = Folder(spark, f"{path}/manifests")
        self._known = _Manifest()

    def version(self) -> int:
        return self._current().version

    def exists(self) -> bool:
        """Return whether the table exists. It may be empty if its first load was interrupted."""
        return self.version() > 0

    def has_any_load(self) -> bool:
        return bool(self._current().loads)

    def has_load(self, load_id: str) -> bool:
        return load_id in self._current().loads

    def read(self) -> DataFrame:
        """Read a snapshot of the current version, which is empty if the table does not exist."""
        return self._scan(self._current().parts)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read a superset of the stored rows whose ``skip_by`` value appears in ``rows``."""
        return self.read().filter(self._near(rows))

    def rewritten_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of ``version`` and of the current version, excluding shared parts."""
        old_parts = set(self._manifest(version).parts)
        new_parts = set(self._current().parts)
        return self._scan(sorted(old_parts - new_parts)), self._scan(
            sorted(new_parts - old_parts)
        )

    def record(self, load_id: str) -> None:
        """Mark a load as complete once all of its rows are stored."""
        if not self.has_load(load_id):
            self._commit(self._known, self._known.parts, [load_id])

    def create_if_absent(self) -> None:
        if not self.exists():
            self._commit(_Manifest(), [])

    def append(self, rows: DataFrame, loads: Iterable[str] = ()) -> DataFrame:
        """Append ``rows`` and return them as read back from storage."""
        base, part = self._current(), self._write(rows)
        self._commit(base, [*base.parts, part], loads)
        return self._scan([part])

    def replace(
        self, rows: DataFrame, loads: Iterable[str] = (), distinct: bool = False
    ) -> None:
        """Overwrite the table's rows and load IDs, deduplicating ``rows`` if ``distinct``."""
        self._commit(_Manifest(self.version()), [self._write(rows, distinct)], loads)

    def replace_where(
        self, condition: Column, rows: DataFrame, loads: Iterable[str] = ()
    ) -> None:
        """Delete the stored rows for which ``condition`` is true, and insert ``rows``."""
        self._rewrite(
            rows,
            going=lambda df: df.filter(condition),
            staying=lambda df: df.filter(~condition.eqNullSafe(True)),
            loads=loads,
        )

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, loads: Iterable[str] = ()
    ) -> None:
        """Delete the stored rows that match a row in ``keys``, and insert ``rows``."""
        range_filter = self._near(keys)
        self._rewrite(
            rows,
            going=lambda df: df.filter(range_filter).join(
                keys, keys.columns, "left_semi"
            ),
            staying=lambda df: df.join(keys, keys.columns, "left_anti"),
            loads=loads,
        )

    def compact(self) -> None:
        """Compact the small files left by frequent appends, such as streaming writes."""
        self.replace(self.read(), self._current().loads)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted loads, for the site's retention policy."""
        referenced_folders = {part.split("/")[0] for part in self._current().parts}
        all_folders = Folder(self.spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}"
            for name in all_folders
            if name not in referenced_folders
        ]

    def _near(self, rows: DataFrame) -> Column:
        """Build a ``skip_by`` range filter that enables Parquet data skipping for a small batch."""
        column = self.layout.skip_by
        if column not in rows.columns or not self._current().parts:
            return lit(True)
        return build_range_filter(rows, column)

    def _rewrite(
        self,
        rows: DataFrame,
        going: Callable[[DataFrame], DataFrame],
        staying: Callable[[DataFrame], DataFrame],
        loads: Iterable[str] = (),
    ) -> None:
        """Apply a copy-on-write update, rewriting only the files that contain rows to delete.

        ``going`` selects the rows to delete, and ``staying`` selects the rows to retain.
        """
        base = self._current()
        parts = base.parts
        rows = rows.select(*self.layout.names)
        if parts:
            relative_path = substring_index("_metadata.file_path", "/", -2)
            affected_files_df = (
                going(self._scan(parts).withColumn("_file", relative_path))
                .select("_file")
                .distinct()
            )
            if affected_files := {row[0] for row in affected_files_df.collect()}:
                rows = rows.unionByName(staying(self._scan(sorted(affected_files))))
                affected_folders = {
                    file.split("/")[0] for file in affected_files
                }.intersection(parts)
                files = {
                    file
                    for folder in affected_folders
                    for file in self._files_in(folder)
                }
                parts = sorted(files.union(parts) - affected_folders - affected_files)
        self._commit(base, [*parts, self._write(rows)], loads)

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return create_local_df(self.spark, self.layout.ddl)
        paths = [f"{self.path}/data/{part}" for part in parts]
        return self.spark.read.schema(self.layout.ddl).parquet(*paths)

    def _write(self, rows: DataFrame, distinct: bool = False) -> str:
        rows = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type, *_ in self.layout.fields
            )
        )
        # Deduplicating between the repartition and the sort avoids an extra shuffle.
        cluster_cols = self.layout.cluster_by
        rows = rows.repartitionByRange(*cluster_cols) if cluster_cols else rows
        rows = rows.distinct() if distinct else rows
        rows = rows.sortWithinPartitions(*cluster_cols) if cluster_cols else rows
        part = uuid4().hex
        rows.write.parquet(f"{self.path}/data/{part}")
        return part

    def _files_in(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/data/{folder}").names()
        return [f"{folder}/{name}" for name in names]

    def _current(self) -> _Manifest:
        """Find the latest manifest by exponential search, since streams create many versions."""
        latest_version, step = self._known.version, 1
        while step:
            found = self._manifests.holds(f"{latest_version + step:010}.json")
            latest_version, step = (
                (latest_version + step, 2 * step)
                if found
                else (latest_version, step // 2)
            )
        if latest_version > self._known.version:
            self._known = self._manifest(latest_version)
        return self._known

    def _manifest(self, version: int) -> _Manifest:
        if not version:
            return _Manifest()
        return _Manifest(**json.loads(self._manifests.read_text(f"{version:010}.json")))

    def _commit(
        self, base: _Manifest, parts: Sequence[str], loads: Iterable[str] = ()
    ) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer already committed it."""
        if base.columns not in (None, self.layout.ddl):
            raise ValueError(f"the table {self.path} has other columns: {base.columns}")
        latest_loads = {
            load_id.partition("#")[0]: load_id for load_id in [*base.loads, *loads]
        }
        manifest = _Manifest(
            base.version + 1, self.layout.ddl, parts, list(latest_loads.values())
        )
        self._manifests.publish_text(
            f"{manifest.version:010}.json", json.dumps(asdict(manifest))
        )
        self._known = manifest
