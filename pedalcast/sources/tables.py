"""Versioned tables with atomic commits.

Overwriting a directory in place loses the existing data if the write fails. Instead, each write goes to a new directory
and is committed by adding a small version file that lists the table's data directories. Readers use the latest version,
so they never see a partial write. A table supports one writer at a time, and no files are ever deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from pedalcast.operators.columns import no_rows
from pedalcast.sources.folders import Folder
from pedalcast.sources.formats import PARQUET, FileFormat

PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "whole"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's schema does not match the target table's schema."""


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, the path of each partition (`parts`) and the commit metadata (`notes`)."""

    number: int = 0
    schema: StructType | None = None
    parts: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def followed_by(
        self, schema: StructType, partition_paths: dict[str, str]
    ) -> Version:
        """Return the next version, carrying over the commit metadata."""
        return Version(self.number + 1, schema, partition_paths, self.notes)


@dataclass(frozen=True)
class Table:
    """A versioned table on any file system that Spark supports.

    Writes must have exactly the columns and types of the declared `schema`, in any order. If none is declared, the
    first committed schema is enforced. Changing the schema requires a full overwrite with a new declared schema.
    """

    spark: SparkSession
    location: str
    file_format: FileFormat = PARQUET
    schema: StructType | None = None

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been committed."""
        versions_dir = self._folder("versions")
        # Version numbers are contiguous, so an exponential search stays fast even after thousands of streaming commits.
        upper_bound = 1
        while versions_dir.has(_version_file_name(upper_bound)):
            upper_bound *= 2
        latest = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda n: not versions_dir.has(_version_file_name(n)),
        )
        if not latest:
            return Version()
        manifest = json.loads(versions_dir.read_text(_version_file_name(latest)))
        return Version(
            latest,
            StructType.fromJson(manifest["schema"]),
            manifest["parts"],
            manifest["notes"],
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def note(self, key: str) -> Any:
        """Return the latest metadata value for `key`, or None. Metadata is committed atomically with the data."""
        return self.version().notes.get(key)

    def read(
        self,
        partitions: Collection[str] | None = None,
        or_empty: StructType | None = None,
    ) -> DataFrame:
        """Read the current version, optionally limited to the given partitions.

        If the table does not exist, return an empty DataFrame with the `or_empty` schema, or raise if none is given.
        """
        version = self.version()
        if version.number:
            return self._rows(version, partitions)
        if or_empty is None:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        return no_rows(self.spark, or_empty)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Atomically overwrite the whole table."""
        self.draft(rows).publish(**notes)

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Stage an overwrite of the whole table."""
        base = self.version()
        rows = self._fitted(rows, self.schema or base.schema)
        return StagedWrite(
            self, base.followed_by(rows.schema, {_DEFAULT_PARTITION: self._write(rows)})
        )

    def draft_part(self, name: str, rows: DataFrame) -> StagedWrite:
        """Stage an append as a named partition. Any partition with that name is replaced, so retries are idempotent."""
        base = self.version()
        rows = self._fitted(rows, self.schema, base.schema)
        return StagedWrite(
            self, base.followed_by(rows.schema, {**base.parts, name: self._write(rows)})
        )

    def draft_parts(
        self, partitions: Collection[str], rows: DataFrame, part: Column | None = None
    ) -> StagedWrite:
        """Stage an overwrite of `partitions`, partitioning rows by the `part` expression. Other partitions are kept.

        Without `part`, `rows` must include `PARTITION_COLUMN`. Rows already sorted by it are not sorted again.
        """
        base = self.version()
        schema = self._fitted(
            rows.drop(PARTITION_COLUMN) if part is None else rows,
            self.schema,
            base.schema,
        ).schema
        partitioned_df = (
            rows if part is None else rows.withColumn(PARTITION_COLUMN, part)
        )
        path = self._write(
            partitioned_df.select(
                *(f"`{name}`" for name in schema.names), PARTITION_COLUMN
            ),
            PARTITION_COLUMN,
        )
        prefix = f"{PARTITION_COLUMN}="
        partition_dirs = [
            name for name in self._folder(path).names() if name.startswith(prefix)
        ]
        written_paths = {
            name.removeprefix(prefix): f"{path}/{name}" for name in partition_dirs
        }
        retained_paths = {
            name: folder
            for name, folder in base.parts.items()
            if name not in partitions
        }
        if conflicts := sorted(retained_paths.keys() & written_paths.keys()):
            raise ValueError(
                f"rows belong to parts that are not being replaced: {conflicts}"
            )
        return StagedWrite(
            self, base.followed_by(schema, retained_paths | written_paths)
        )

    def companion(self, name: str) -> Table:
        """Return an auxiliary Parquet table stored under this one, such as a load report or streaming state."""
        return Table(self.spark, f"{self.location}/companions/{name}")

    def _fitted(self, rows: DataFrame, *schemas: StructType | None) -> DataFrame:
        actual = {f"{name} {dtype}" for name, dtype in rows.dtypes}
        for schema in filter(None, schemas):
            expected = {
                f"{column.name} {column.dataType.simpleString()}" for column in schema
            }
            if actual != expected:
                raise SchemaMismatchError(
                    f"{self.location} needs {sorted(expected - actual)}, not {sorted(actual - expected)}"
                )
            if rows.columns != schema.names:
                rows = rows.select(*(f"`{name}`" for name in schema.names))
        return rows

    def _folder(self, path: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{path}")

    def _write(self, rows: DataFrame, *partition_columns: str) -> str:
        path = f"data/{uuid.uuid4().hex}"
        self._save(rows, path, partition_columns)
        return path

    def _save(
        self, rows: DataFrame, path: str, partition_columns: Sequence[str]
    ) -> None:
        self.file_format.writer(rows).partitionBy(list(partition_columns)).save(
            f"{self.location}/{path}"
        )

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return self.file_format.read(
            self.spark, [f"{self.location}/{path}" for path in paths], schema
        )

    def _rows(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        paths = [
            path
            for name, path in version.parts.items()
            if partitions is None or name in partitions
        ]
        return (
            self._load(paths, version.schema)
            if paths
            else no_rows(self.spark, version.schema)
        )

    def _publish(self, version: Version, notes: dict[str, Any]) -> None:
        manifest = {
            "schema": version.schema.jsonValue(),
            "parts": version.parts,
            "notes": version.notes | notes,
        }
        self._folder("versions").create_text(
            _version_file_name(version.number), json.dumps(manifest)
        )


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not visible to readers until it is committed."""

    table: Table
    version: Version

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table as it would be after the commit, optionally limited to the given partitions."""
        return self.table._rows(self.version, partitions)

    def publish(self, **notes: Any) -> None:
        """Commit this write as the current version. Fails if another writer has committed since staging began."""
        self.table._publish(self.version, notes)


def _version_file_name(version_number: int) -> str:
    return f"{version_number:012d}.json"
