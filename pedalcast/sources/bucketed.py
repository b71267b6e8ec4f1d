"""Bucketed tables that Spark can join on their bucket key without a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pedalcast.sources.tables import Table


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Table):
    """A Parquet table in which every part is bucketed by `key` into the same `n_buckets` buckets.

    Spark keeps bucketing metadata only in its catalog, so each read and write temporarily registers the files as an
    external table. Dropping that table does not delete the files.
    """

    key: str
    n_buckets: int

    def _save(self, df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
        writer = df.repartition(self.n_buckets, self.key).write.bucketBy(
            self.n_buckets, self.key
        )
        location = self._folder(path).qualified()
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                partitionBy=list(partition_columns),
                path=location,
            )

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        location_glob = f"{self._folder('').qualified()}/{{{','.join(paths)}}}".replace(
            "'", r"\'"
        )
        storage_clause = (
            f"USING parquet CLUSTERED BY (`{self.key}`) INTO {self.n_buckets} BUCKETS"
        )
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {storage_clause} LOCATION '{location_glob}'"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        table_name = f"pedalcast_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
