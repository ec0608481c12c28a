"""SparkSession setup for the CLI and the tests."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Micro-batches, cross-validation folds and repeated queries reuse far more codegen entries than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
# TCP sockets add about 40 ms to every Python task, which dominates a training pass over a small table. On a cluster
# this setting is left to the administrator, because Unix domain sockets need a short temp path on every node.
_LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    app_name: str = "afterflight",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get a session; the cluster, its size and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    local_settings = _LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
