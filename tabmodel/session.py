"""Session helpers: the shared work folder, lineage cuts and output locations."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master or ""
    return master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and written tables live there, so every executor can reach
    them and they survive the loss of any executor.  Only a local session
    with no folder configured gets a fresh private one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="run-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for the written table ``name``.

    ``spark.tabmodel.outputDir`` chooses the root; otherwise tables go under
    the shared work folder.
    """
    root = spark.conf.get("spark.tabmodel.outputDir", None)
    if not root:
        root = os.path.join(work_dir(spark), "tables")
    return os.path.join(root, name)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one run's files."""
    return os.path.join(work_dir(spark), "scratch", f"{name}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where a later step must see exactly the same rows as an earlier one
    (a frozen range partitioning, a reused modelling table), so recomputation
    after a lost executor cannot change them.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path for Python file IO; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path on it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and times of the files at ``paths``: changes whenever a table is written anew."""
    found = []
    for path in paths:
        fs, p = file_system(spark, path)
        if fs.exists(p):
            found += [f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in fs.listStatus(p)]
    return ",".join(sorted(found))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back.

    An overwrite replaces a previous table as a whole, so a rerun after a
    stop leaves one complete table.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


# Independent model fits run as concurrent Spark jobs; this bounds how many.
MAX_CONCURRENT_JOBS = 6


def run_concurrently(tasks, max_workers: int = MAX_CONCURRENT_JOBS) -> list:
    """Run independent callables (each submitting its own Spark jobs) in a bounded pool.

    Results come back in task order; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


_shipped: set[str] = set()
_shipping = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``tabmodel`` importable by every executor's Python workers.

    Operators that run Python on executors (Arrow-batched NumPy kernels)
    call this first.  The package is zipped once per application on the
    Spark driver and distributed with ``addPyFile``.
    """
    import zipfile

    import tabmodel

    sc = spark.sparkContext
    # Concurrent fits wait here until the package is there for all of them.
    with _shipping:
        if sc.applicationId in _shipped:
            return
        package = os.path.dirname(os.path.abspath(tabmodel.__file__))
        root = os.path.dirname(package)
        archive = os.path.join(tempfile.mkdtemp(prefix="tabmodel-code-"), "tabmodel.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
            for dirpath, _, files in os.walk(package):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(dirpath, name)
                        z.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)
