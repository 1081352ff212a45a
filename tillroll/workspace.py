"""Where jobs put the files they write when the caller names no folder.

On a cluster every executor must see the same folder, so the default comes
from the session: ``spark.checkpoint.dir`` when the cluster names one,
otherwise the SQL warehouse folder. A checkpoint folder is set on the session
only when none is set yet.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for job outputs (checkpoint dir, else warehouse)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure DataFrame.checkpoint() has a folder; keep the cluster's if it has one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and continue from the stored copy.

    Used where several branches of a plan read the same intermediate table:
    without it each branch would rescan and reshuffle the lines (filters
    pushed into each branch keep Spark from reusing the exchange). A reliable
    checkpoint survives lost executors, unlike a cache.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found).isFile()


def source_mark(spark: SparkSession, path: str) -> str:
    """A short hash of what stands under ``path`` (names, times, sizes in all folders): it changes when the data does."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    status = fs.getFileStatus(found)
    listed = [status] if status.isFile() else list(fs.listStatus(found))
    marks = sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in listed)
    whole = fs.getContentSummary(found)
    marks.append(f"{whole.getLength()} {whole.getFileCount()}")
    return hashlib.sha256("\n".join(marks).encode()).hexdigest()[:12]


def output_dir(spark: SparkSession, job: str, base: str | None = None, resume: str | None = None) -> str:
    """A folder for one job's outputs: ``base`` if given, else one under the shared root.

    With ``resume``, a text that names what the job works on, every call gets the same folder, so that a job
    started again finds its progress. Without it the folder is new.
    """
    if base:
        return base.rstrip("/")
    mark = hashlib.sha256(resume.encode()).hexdigest()[:12] if resume else uuid.uuid4().hex[:12]
    return f"{shared_root(spark)}/tillroll/{job}-{mark}"


def new_version(folder: str) -> str:
    """A new folder under ``folder`` for one complete state of its tables; later ones sort behind earlier ones."""
    return f"{folder}/{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def latest_version(spark: SparkSession, folder: str, last_written: str = "") -> str | None:
    """The newest state under ``folder`` that was written to the end, that is, up to its table ``last_written``."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(folder)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((s.getPath().getName() for s in fs.listStatus(found)), reverse=True) if fs.exists(found) else []
    done = lambda name: fs.exists(jvm.org.apache.hadoop.fs.Path("/".join(p for p in (folder, name, last_written, "_SUCCESS") if p)))
    return next((f"{folder}/{name}" for name in names if done(name)), None)
