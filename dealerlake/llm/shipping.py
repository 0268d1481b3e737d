"""Makes this package importable in the executors' Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]
_sent: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to every executor, once for each application; Spark also serves it to executors that join later."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
        context.addPyFile(archive)
        _sent.add(context.applicationId)
