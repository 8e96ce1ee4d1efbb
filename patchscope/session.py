"""Session settings and the shared working folder.

Jobs that write tables, models or streaming checkpoints put them under one
shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir`` (it must be visible to every executor). Only when
Spark runs in local mode and no folder is configured does
:func:`work_root` create a fresh one on the local disk, since there the
local disk is the whole cluster.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the jobs rely on. Duplicate keys inside a patch-list
#: entry resolve to the last value, as Python's dict literal does.
SESSION_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.session.timeZone": "UTC",
}

_LOCAL_ROOTS: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "jobs keep their outputs and checkpoints there"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_ROOTS:
        root = tempfile.mkdtemp(prefix="patchscope-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
        _LOCAL_ROOTS[app] = root
    return _LOCAL_ROOTS[app]


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one run: ``<work_root>/<parts...>/<unique id>``."""
    return "/".join([work_root(spark), *parts, uuid.uuid4().hex])


def output_dir(spark: SparkSession, name: str, tables: str | None = None) -> str:
    """The stable output folder of job ``name`` for the table folder ``tables``.

    Each run replaces its previous output; outputs of different table
    folders never share a folder.
    """
    base = f"{work_root(spark)}/outputs/{name}"
    if tables is None:
        return base
    tag = hashlib.md5(tables.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{base}/{tag}"
