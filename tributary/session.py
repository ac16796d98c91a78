"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library assumes: UTC session time, adaptive
# execution (coalescing small shuffles, splitting skewed join partitions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "tributary", **conf: str) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none (a local run or a test), a fresh folder is
    created and registered as the checkpoint directory, so that every later
    caller in the same session shares it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="tributary-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path, for stores opened directly by Python
    or an embedded database; other paths are returned unchanged."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def ship_package(spark: SparkSession, by_value: bool = True) -> None:
    """Make this package importable in Python workers once per context.

    Jobs whose tasks run library code in Python call this. A source checkout
    is zipped and handed to the executors with ``addPyFile``; an installed
    package needs nothing. Some Python workers (the planner of a Python data
    source, for one) do not see added files, so classes and functions are
    also pickled by value unless the caller knows that its tasks run in
    ordinary workers and passes ``by_value=False``.
    """
    if by_value:
        import tributary
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(tributary)
    sc = spark.sparkContext
    if getattr(sc, "_tributary_shipped", False):
        return
    site = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if "site-packages" not in site:
        # Read by the driver only: executors fetch the archive from it.
        build = os.path.realpath(tempfile.mkdtemp(prefix="tributary-pyfiles-"))
        sc.addPyFile(shutil.make_archive(os.path.join(build, "tributary"), "zip", root_dir=site, base_dir="tributary"))
    sc._tributary_shipped = True
