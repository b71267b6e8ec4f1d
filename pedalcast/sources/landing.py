"""Landing directories where downloaders and pollers write raw files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pedalcast.sources.formats import FileFormat


@dataclass(frozen=True)
class Landing:
    """A directory of raw files that supports batch and streaming reads.

    Files must be written atomically and never modified. `files_per_batch` limits the number of files per micro-batch.
    """

    spark: SparkSession
    folder: str
    file_format: FileFormat
    files_per_batch: int | None = None

    def read(self, schema: StructType) -> DataFrame:
        """Read all files currently in the landing zone."""
        return self.file_format.read(self.spark, self.folder, schema)

    def stream(self, schema: StructType) -> DataFrame:
        """Stream existing and newly arriving files, oldest first."""
        options = (
            {"maxFilesPerTrigger": str(self.files_per_batch)}
            if self.files_per_batch
            else {}
        )
        return self.file_format.stream(self.spark, self.folder, schema, **options)

    def land(self, df: DataFrame) -> None:
        """Append a DataFrame to the landing zone as new files."""
        self.file_format.writer(df).mode("append").save(self.folder)
