"""Session helpers: local sessions for tests and tools, shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", partitions: int = 8, app: str = "fundspark") -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("FUNDSPARK_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where lineage is cut and where
    streaming progress lives).  Only a local session without the setting
    gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundspark-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fundspark-{name}-{uuid.uuid4().hex}"


# Intermediate tables written by ``materialize``, in order: those of the current job, or else of the process.
_STORED: ContextVar[list[str]] = ContextVar("stored_tables", default=[])


@contextmanager
def job_tables(spark: SparkSession) -> Iterator[None]:
    """Give the job in a ``with`` block its own stored tables, and remove only these when it ends.

    Jobs that share an application can then finish in any order.
    """
    token = _STORED.set([])
    try:
        yield
    finally:
        release_stored_tables(spark)
        _STORED.reset(token)


def materialize(df: DataFrame, name: str = "table", partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    Used where several later passes read the same small result, and to cut
    long lineage.  One computation (an RDD checkpoint of an uncached plan
    computes it twice), columnar storage, and it survives executor loss,
    unlike a local checkpoint or a cache.  The folder is recorded so that
    :func:`release_stored_tables` can remove it once results are written.
    Passes over single values of the ``partition_by`` columns read only their
    part (a table without rows can't be partitioned).
    """
    path = work_path(df.sparkSession, f"stored-{name}")
    _STORED.get().append(path)
    df.write.mode("overwrite").parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.parquet(path)


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """In a ``with`` block, Spark removes the shuffle files of each query when it ends, not when the driver next collects garbage.

    For queries that run once, such as the write in :func:`materialize`.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def _delete(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.delete(hpath, True))


def release_stored_tables(spark: SparkSession) -> list[str]:
    """Delete the intermediate tables this process stored with :func:`materialize`.

    Call it after the results that read them have been written: a DataFrame
    returned by a job may still read these folders until then.  Only folders
    created by ``materialize`` in this job (or process) are touched (saved models and
    streaming outputs are results and stay).  Returns the removed paths.
    """
    removed = []
    stored = _STORED.get()
    while stored:
        path = stored.pop()
        if _delete(spark, path):
            removed.append(path)
    return removed


@contextmanager
def stored_for_block(df: DataFrame, name: str = "table") -> Iterator[DataFrame]:
    """Like :func:`materialize`, for the duration of a ``with`` block only.

    For steps that run again and again in one application (every streaming
    micro-batch): the folder is removed when the block ends, so a long-running
    job does not pile up copies under the checkpoint folder.
    """
    spark = df.sparkSession
    path = work_path(spark, f"stored-{name}")
    df.write.mode("overwrite").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        _delete(spark, path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fundspark`` importable by Python workers (once per application).

    Jobs that run Python on executors (batch generation, the sequence model)
    call this.  When the package is installed on the cluster it is a no-op in
    effect; otherwise the package is zipped and added with ``addPyFile``
    (through the shared checkpoint folder on a cluster).
    """
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import fundspark

    pkg_dir = os.path.dirname(os.path.abspath(fundspark.__file__))
    staging = tempfile.mkdtemp(prefix="fundspark-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "fundspark"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="fundspark")
    if not sc.master.startswith("local"):
        target = f"{checkpoint_root(spark).rstrip('/')}/fundspark-{uuid.uuid4().hex}.zip"
        jvm = sc._jvm
        dst = jvm.org.apache.hadoop.fs.Path(target)
        dst.getFileSystem(sc._jsc.hadoopConfiguration()).copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), dst)
        archive = target
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
