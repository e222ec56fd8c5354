"""Where jobs keep the tables and checkpoints they write.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh scratch folder, so
tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, without a trailing slash.

    On a cluster the setting must exist: a machine-local folder would not be
    visible to the executors. A local-mode session without it gets a new
    temporary folder, which is then also set as the checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="blotter-")
        spark.sparkContext.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_folder(spark)}/blotter/{name}/{uuid.uuid4().hex}"


def table_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder of a job's output table for one source: the same on every run.

    Batch jobs overwrite it, so a rerun replaces the table instead of adding
    a second copy.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_folder(spark)}/blotter/{name}/{digest}"
