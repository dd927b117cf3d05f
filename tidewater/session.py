"""Session helpers: shared work folders and shipping the package to executors."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()
_MADE: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship tidewater's Python code to the executors once per SparkContext.

    Functions that run inside tasks (Avro codec, CSV splitter) import the
    package there, so it is zipped and added with ``addPyFile``; clusters
    that install the package on every node need nothing else.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    import tidewater

    pkg_dir = os.path.dirname(os.path.abspath(tidewater.__file__))
    bundle = os.path.join(tempfile.mkdtemp(prefix="tidewater-py-"), "tidewater.zip")
    with zipfile.ZipFile(bundle, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(bundle)
    _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without
    one gets a fresh scratch folder; on a cluster, where executors could not
    see that folder, it is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    at, fs = hadoop_path(spark, folder)
    _MADE.add(fs.makeQualified(at).toString())
    return folder


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, whichever store it is in."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def discard(spark: SparkSession, paths: Iterable[str]) -> bool:
    """Delete files or folders within a :func:`work_dir` of this process; any others stay and give False."""
    new, conf = spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
    fs, own = None, True
    for path in paths:
        at = new(path)
        fs = fs or at.getFileSystem(conf)
        full = fs.makeQualified(at).toString()
        if any(full == folder or full.startswith(f"{folder}/") for folder in _MADE):
            fs.delete(at, True)
        else:
            own = False
    return own
