"""Spark session settings and the shared work folder.

Jobs that persist state (landed sources, snapshot versions, stream
checkpoints) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster;
only a local-mode session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings that the jobs are planned around: adaptive execution (partition
# coalescing, runtime broadcast of small join sides, skew-join splitting),
# UTC session time, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "loanshelf", extra: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    sc = _context(spark)
    if sc is not None:
        sc.setLogLevel("ERROR")
    return spark


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When it is unset, a local-mode session
    gets a fresh temporary folder (for tests and single-machine use); any
    other master must name shared storage, so the call fails.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
    root = tempfile.mkdtemp(prefix="loanshelf-")
    spark.conf.set("spark.checkpoint.dir", root)
    if sc is not None:
        sc.setCheckpointDir(root)
    return root


def default_parallelism(spark: SparkSession) -> int:
    sc = _context(spark)
    if sc is not None:
        return sc.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name below the checkpoint root that no earlier run used."""
    return f"{checkpoint_root(spark)}/loanshelf/{purpose}-{uuid.uuid4().hex[:12]}"



def is_missing_path(error: Exception) -> bool:
    """Whether a read failed because there is nothing at its path."""
    return isinstance(error, AnalysisException) and error.getCondition() == "PATH_NOT_FOUND"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created with :func:`new_work_dir` and no longer reads."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


def run_concurrently(actions: Iterable[Callable[[], object]], max_parallel: int = 8) -> list:
    """Run independent Spark actions (writes, counts) as concurrent jobs; results in order.

    Jobs submitted from several driver threads share the cluster, so small
    jobs finish while a large one runs. The first failure is raised after
    all jobs have ended.
    """
    actions = list(actions)
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]


def written(df, purpose: str):
    """Write a table once below the shared checkpoint folder and return a read of it, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df, column: str, purpose: str) -> Iterator:
    """A table written once, in buckets of `column`, so that grouping by it moves no rows. It is removed at the end."""
    spark = df.sparkSession
    path, name = new_work_dir(spark, purpose), f"{purpose.replace('-', '_')}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        df.write.option("compression", "zstd").option("path", path).bucketBy(buckets, column).saveAsTable(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_work_dir(spark, path)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query inside as soon as it ends, for chains of written tables that are read once."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
