"""Session helpers: the shared work folder and shipping the package to Python workers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In local mode, when it
    is unset, a fresh folder is made under the system temp folder and registered, so that
    tests and single-machine runs work without configuration.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="filinglake-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/filinglake/{name}/{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make ``filinglake`` importable on Python workers, whatever folder Spark started from.

    The package is zipped in memory once per application, written to a new folder under the
    shared checkpoint folder and added with ``addPyFile``; Spark copies it to every executor.
    """
    import io
    import zipfile

    import filinglake
    from filinglake.sources.objects import open_store

    pkg_dir = os.path.dirname(os.path.abspath(filinglake.__file__))
    key = f"{spark.sparkContext.applicationId}:{pkg_dir}"
    if key in _SHIPPED:
        return
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{work_dir(spark, 'pyfiles')}/filinglake.zip"
    fs, path = open_store(target)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path, compression=None) as out:
        out.write(buf.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
