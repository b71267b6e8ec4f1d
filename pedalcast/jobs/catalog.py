"""Data dictionary for the published tables in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, element_at, lit

from pedalcast import schemas
from pedalcast.operators.columns import no_rows, union_by_name
from pedalcast.operators.history import AUDIT_COLUMNS
from pedalcast.operators.quality import not_null_report
from pedalcast.sources.warehouse import Layer, Warehouse, view_name


def create_catalog_session(spark: SparkSession) -> SparkSession:
    """Create a session for `describe_tables` with aggregate pushdown, so simple counts come from Parquet footers."""
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    # Aggregate pushdown requires the DataSource V2 Parquet reader.
    v1_sources = session.conf.get("spark.sql.sources.useV1SourceList").split(",")
    session.conf.set(
        "spark.sql.sources.useV1SourceList",
        ",".join(name for name in v1_sources if name != "parquet"),
    )
    return session


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per published table and column, with its type and null count. SCD audit columns are excluded."""
    spark = warehouse.spark
    descriptions = [
        _describe_table(spark.table(view_name(*table_id)), *table_id)
        for table_id in warehouse.offer_tables()
    ]
    return union_by_name(no_rows(spark, schemas.CATALOG), *descriptions)


def _describe_table(df: DataFrame, layer: Layer, table_name: str) -> DataFrame:
    column_names, data_types = zip(*df.drop(*AUDIT_COLUMNS).dtypes, strict=True)
    position = array_position(lit(list(column_names)), col("column_name")).cast("int")
    return not_null_report(df, column_names).select(
        lit(layer).alias("layer"),
        lit(table_name).alias("table_name"),
        "column_name",
        position.alias("column_position"),
        element_at(lit(list(data_types)), position).alias("data_type"),
        "n_rows",
        col("failures").alias("n_nulls"),
    )
