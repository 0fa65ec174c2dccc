"""Where jobs keep checkpoints, sink folders and written tables.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used; a job never
falls back to a machine-local folder there. Only a local-mode session without that
setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Root folder for checkpoints and job outputs, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; streaming jobs and table writes need a "
                "shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="airtally-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the work root unless a checkpoint
    folder is already configured."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def _status(spark: SparkSession, path: str):
    """File system and path object of ``path``, whichever store it names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), at


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in any store that Spark reads."""
    store, at = _status(spark, path)
    return store.exists(at) and store.getFileStatus(at).isFile()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a table was written to ``folder`` to its end."""
    store, at = _status(spark, f"{folder}/_SUCCESS")
    return store.exists(at)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create ``path`` unless it exists, so that a stream can read it before the first write."""
    store, at = _status(spark, path)
    store.mkdirs(at)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
