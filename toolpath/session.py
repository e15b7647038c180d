"""Shared storage locations for jobs that write tables.

Jobs that store tables or cut lineage write under the shared folder named by the
session's ``spark.checkpoint.dir`` (on a cluster, a distributed file system path).
A store root can also be given explicitly with ``spark.toolpath.store``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder; a local temporary one only for a local master."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    d = tempfile.mkdtemp(prefix="toolpath-")
    sc.setCheckpointDir(d)
    return d


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stored tables.

    ``spark.toolpath.store`` names a persistent store; otherwise each run gets its
    own folder under the shared folder.
    """
    base = spark.conf.get("spark.toolpath.store", None)
    if base:
        return f"{base.rstrip('/')}/{name}"
    return f"{shared_folder(spark)}/toolpath/{name}-{uuid.uuid4().hex[:12]}"
