"""Session settings the jobs rely on, and the shared folder for lineage cuts and job state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE coalesces small shuffles and splits skewed join
# partitions at run time; the session time zone only affects display, as day boundaries are
# computed in UTC by the jobs themselves.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages and keep their state there, never in a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and continue from it.

    Later plans start from the checkpoint files, so iterative jobs keep short plans and a lost
    executor costs a re-read, not a recomputation. The checkpoint keeps the data's partitioning,
    so joins on the same key do not shuffle it again. ``df`` is persisted while checkpointing,
    which would otherwise compute its plan twice (once to count, once to write).
    """
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def min_input_tasks(spark: SparkSession) -> int | None:
    """The setting ``spark.homeledger.minInputTasks``; None if it is unset."""
    value = spark.conf.get("spark.homeledger.minInputTasks", None)
    return int(value) if value else None


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless an earlier run finished doing so; return what is there.

    The rows are written beside ``path`` under a hidden name, then renamed in one step. So a
    repeated write after a failure neither adds to a finished one nor reads a half-finished one.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        parent, _, name = path.rstrip("/").rpartition("/")
        hidden = f"{parent}/_writing-{name.replace('=', '-')}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(hidden)
        jvm = spark.sparkContext._jvm
        source, target = jvm.org.apache.hadoop.fs.Path(hidden), jvm.org.apache.hadoop.fs.Path(path)
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.rename(source, target) and not path_exists(spark, path):
            raise OSError(f"could not move {hidden} to {path}")
    return spark.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create the folder ``path`` unless it exists; a stream can then start before its input does."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def ship_python_code() -> None:
    """Send this package's Python code to the workers with each task that runs it.

    The Arrow passes call functions of this package on executors. Pickling the package by value
    means workers need not have it installed, on a cluster as in local mode.
    """
    from pyspark import cloudpickle

    import homeledger

    cloudpickle.register_pickle_by_value(homeledger)
