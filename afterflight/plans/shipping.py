"""Distribute this package to the Python workers of a session that was started without it."""

from __future__ import annotations

import gc
import uuid
import weakref
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors, once per application. Called by every step that runs Python in tasks.

    The archive is added to the files that Spark serves to every new executor for the lifetime of the application.
    A package imported from an archive was submitted with ``--py-files`` and is already distributed.
    """
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    path = Path(
        SparkFiles.getRootDirectory(), f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    )
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(path.as_uri())
    _shipped_contexts.add(spark.sparkContext)


@cache
def freeze_imports() -> None:
    """Exclude existing objects, such as imported modules, from garbage collection, once per process.

    A worker runs the garbage collector after every task, and scanning its modules can take longer than a short task.
    """
    gc.freeze()
