"""Make this library importable in Spark's Python workers.

Task functions here keep tables between tasks (word ids, powers, models), which
needs modules that stay loaded, so the package travels as an archive instead of
being pickled with each function.
"""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship(spark: SparkSession) -> None:
    """Send the package to all workers, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        root, name = os.path.split(package)
        context.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), name), "zip", root, name))
        _shipped.add(context.applicationId)
