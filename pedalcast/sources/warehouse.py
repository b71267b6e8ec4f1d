"""Named tables organized into layers under one root directory. A new session needs only the root path to find them."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession

from pedalcast import schemas
from pedalcast.sources.folders import Folder
from pedalcast.sources.tables import Table

Layer = Literal["raw_data", "analytics", "snapshots"]


@dataclass(frozen=True)
class Warehouse:
    """A warehouse with three layers: `raw_data` (cleaned feeds), `analytics` (derived tables), `snapshots` (history)."""

    spark: SparkSession
    root: str

    def table(self, layer: Layer, name: str) -> Table:
        """Return the named table, which may not exist yet. Standard tables are declared in `schemas.WAREHOUSE_SCHEMAS`."""
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            schema=schemas.WAREHOUSE_SCHEMAS[layer].get(name),
        )

    def store(self, layer: Layer, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and register the new version as a temp view."""
        staged = self.table(layer, name).draft(df)
        staged.publish()
        return register_temp_view(staged.read(), view_name(layer, name))

    def offer_tables(self) -> list[tuple[Layer, str]]:
        """Register the current version of every existing table as a temp view and return the (layer, name) pairs."""
        table_ids = [
            (layer, name)
            for layer in get_args(Layer)
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
            if self.table(layer, name).exists()
        ]
        for table_id in table_ids:
            register_temp_view(self.table(*table_id).read(), view_name(*table_id))
        return table_ids


def view_name(layer: Layer, name: str) -> str:
    """Return the quoted SQL view name for a warehouse table."""
    return f"`{layer}_{name}`"


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a temp view and return it. The view is not materialized: queries inline its plan."""
    df.createOrReplaceTempView(name)
    return df
