"""Session set-up: ship the package to the executors and register the data source."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_ready: set[str] = set()


def _zip_package(folder: str) -> str:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    pkg = os.path.join(root, "loadonce")
    path = os.path.join(folder, "loadonce.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    return path


def ensure_ready(spark: SparkSession) -> None:
    """Make ``loadonce`` importable on the executors and register its data source, once per application."""
    from loadonce.sources.datasource import LoadOnceDataSource

    app = spark.sparkContext.applicationId
    # Sessions of one application (a streaming query's own session, for one)
    # share shipped files but each keeps its own data source registry.
    session = f"{app}/{spark._jsparkSession.hashCode()}"
    with _lock:
        if session in _ready:
            return
        if app not in _ready:
            folder = tempfile.mkdtemp(prefix="loadonce-pkg-")
            spark.sparkContext.addPyFile(_zip_package(folder))
            _ready.add(app)
        spark.dataSource.register(LoadOnceDataSource)
        _ready.add(session)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and every executor share, as a URI for Spark's readers and writers.

    It is the context's checkpoint folder, which ``spark.checkpoint.dir`` names. Only a session whose executors
    run on this machine gets a local folder when none is set; elsewhere each executor would write to its own disk.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not re.fullmatch(r"local(\[.*\])?", context.master):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            base = tempfile.mkdtemp(prefix="loadonce-checkpoints-")
        context.setCheckpointDir(base)
    return context.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession) -> str:
    """A fresh local path for SQLite files under the shared folder, which has to be mounted on every machine."""
    base = shared_folder(spark)
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    if "://" in base or not base.startswith("/"):
        raise ValueError(f"SQLite files need a mounted folder; spark.checkpoint.dir is {base}")
    path = os.path.join(base, "loadonce-" + uuid.uuid4().hex)
    os.makedirs(path)
    return path
