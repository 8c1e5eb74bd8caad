"""Making the package importable by the Python workers of a session.

Jobs that run Python on executors (the pandas UDF that cuts prompt templates
and the model-call tasks) call :func:`ship_package` first. It zips this
package once per driver process and adds it with ``addPyFile``, so the
executors of a session the caller created can import it even when it is not
installed on the cluster.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: dict[int, str] = {}
_archive: str | None = None


def _package_archive() -> str:
    global _archive
    if _archive is None:
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        base = os.path.dirname(pkg_dir)
        fd, path = tempfile.mkstemp(prefix="trialscope-", suffix=".zip")
        os.close(fd)
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, base))
        _archive = path
    return _archive


def ship_package(spark: SparkSession) -> None:
    """Adds this package to the session's Python path on executors (once per session)."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _shipped:
        return
    sc.addPyFile(_package_archive())
    _shipped[key] = _archive
