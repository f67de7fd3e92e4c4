"""Distribute this package to the Python workers of a cluster where it is not installed."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ordermill.sources import files
from ordermill.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent

_contexts_with_package = weakref.WeakSet()
_ship_lock = threading.Lock()


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already deployed as an archive."""
    with _ship_lock:
        if spark.sparkContext not in _contexts_with_package and _PACKAGE_DIR.is_dir():
            path = f"{create_scratch_folder(spark, scoped=False)}/{_PACKAGE_DIR.name}-modules.zip"
            files.write_bytes(spark, path, _zip_modules())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
            _contexts_with_package.add(spark.sparkContext)
