"""Making the package importable on executors.

Jobs that run Python on executors (the HTML UDF, the density sums, the
classifier epochs) pickle functions of this package by reference, so executors
must be able to import it.  ``ship_package`` zips the installed package once
per application and hands it to ``SparkContext.addPyFile``, which distributes
it to every executor, the same as ``--py-files`` at submit time.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tomescope-pkg-"), "tomescope.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.join("tomescope", os.path.relpath(path, package_dir)))
    sc.addPyFile(archive)
    _shipped.add(sc.applicationId)
