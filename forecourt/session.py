"""CLI SparkSession setup and code distribution to executors. The library accepts any session."""

import io
import threading
from collections.abc import Mapping
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from forecourt.sources.storage import scratch_folder

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARCHIVE_NAME = "forecourt-library.zip"
_SHIP_LIBRARY_LOCK = threading.Lock()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured with `SETTINGS`, with `overrides` taking precedence.

    Master, memory, shuffle partitions and `spark.checkpoint.dir` are left to the cluster config.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | dict(overrides or {}))
        .getOrCreate()
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so executors can import it without installing it."""
    with _SHIP_LIBRARY_LOCK:
        if any(path.endswith(_ARCHIVE_NAME) for path in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        folder = scratch_folder(spark, "library")
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.qualified()}/{_ARCHIVE_NAME}")
