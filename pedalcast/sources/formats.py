"""File formats for landing and exporting data, with options for lossless round trips."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options. Reads always use an explicit schema, never schema inference."""

    source: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, paths: str | list[str], schema: StructType
    ) -> DataFrame:
        """Read files or folders into a DataFrame."""
        return (
            spark.read.format(self.source)
            .options(**self.read_options)
            .schema(schema)
            .load(paths)
        )

    def stream(
        self, spark: SparkSession, folder: str, schema: StructType, **options: str
    ) -> DataFrame:
        """Return a streaming DataFrame that reads files as they arrive in a folder."""
        return (
            spark.readStream.format(self.source)
            .options(**self.read_options, **options)
            .schema(schema)
            .load(folder)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a DataFrameWriter configured for this format, ready for `save`."""
        return df.write.format(self.source).options(**self.write_options)


# UTF-8 with a header row and quotes escaped by doubling. Spark's defaults would trim spaces and use backslash escapes.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Values may contain line breaks, so files are not splittable. Capping the records per file keeps read tasks small.
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": "true", "mode": "FAILFAST"}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": "1000000",
}

PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat(
    "json", {"mode": "FAILFAST"}, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
)
WHOLE_TEXTS = FileFormat("text", {"wholetext": "true", "recursiveFileLookup": "true"})
ZIP_FILES = FileFormat("binaryFile", {"pathGlobFilter": "*.zip"})

# Fail the read if the header does not match the schema, so columns cannot be silently swapped.
CSV = FileFormat(
    "csv", {**_CSV_READ_OPTIONS, "enforceSchema": "false"}, _CSV_WRITE_OPTIONS
)

# For bulk loads: columns are mapped by position and each file's header is skipped.
GZIP_CSV = FileFormat(
    "csv", _CSV_READ_OPTIONS, {**_CSV_WRITE_OPTIONS, "compression": "gzip"}
)
