"""SparkSession setup for the entry points. The library works with any session that has a shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

from pedalcast.workspace import (
    FALLBACK_CHECKPOINT_DIR_KEY,
    get_configured_checkpoint_dir,
)

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Archives, documents and arrays take far longer to decode than to read, so even a small split justifies a task.
    "spark.sql.files.openCostInBytes": "512k",
    # Capturing the Python call site of every expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Runs and micro-batches repeat the same plans, which overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With artifact isolation, each streaming query gets its own class loader and recompiles the generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("pedalcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return ensure_shared_folder(
        (builder.master(master) if master else builder).getOrCreate()
    )


def ensure_shared_folder(spark: SparkSession) -> SparkSession:
    """Set a temporary checkpoint directory in local mode if none is configured. Clusters must configure their own."""
    if not get_configured_checkpoint_dir(spark) and re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        spark.conf.set(
            FALLBACK_CHECKPOINT_DIR_KEY, tempfile.mkdtemp(prefix="pedalcast-")
        )
    return spark
