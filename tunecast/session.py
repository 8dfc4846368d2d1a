"""Session helpers: where jobs write their tables, checkpoints and models.

Every written artefact goes under the shared folder named by the session's
``spark.checkpoint.dir`` so that all executors (and a restarted job) see it.
Only a local-mode session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local-mode session without one gets a fresh temporary folder, which is also
    registered as its checkpoint folder. A cluster session without one is an
    error, because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="tunecast-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tunecast/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared root if needed."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/tunecast/rdd-checkpoints")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what stands directly in a folder; none if the folder does not exist."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
