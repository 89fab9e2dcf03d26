"""Prepare a session for tasks in Python: this library's code on the executors, and small batches."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark import SparkFiles
from pyspark.sql import SparkSession

import rowkeeper

ARCHIVE = "rowkeeper-code.zip"
#: Texts go to Python in batches of about so many bytes, so that a task's memory doesn't grow with their length.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 2 << 20


def ship_library(spark: SparkSession) -> SparkSession:
    """Add the package to the session's Python files, once; functions in tasks import it from there."""
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    if os.path.exists(os.path.join(SparkFiles.getRootDirectory(), ARCHIVE)):
        return spark
    root = os.path.dirname(os.path.abspath(rowkeeper.__file__))
    path = os.path.join(tempfile.mkdtemp(prefix="rowkeeper-"), ARCHIVE)
    with zipfile.ZipFile(path, "w") as archive:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(path)
    return spark
