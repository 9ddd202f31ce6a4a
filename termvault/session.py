"""Session helpers: shared scratch folders, bounded broadcasts and joins by shuffle."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count of a small table broadcast to every task: per-sheet layout rows are about
# a kilobyte, so this bounds a broadcast to tens of megabytes.
BROADCAST_MAX_ROWS = 50_000


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a local session with
    none configured gets a fresh temporary folder; a cluster without one is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="termvault-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/termvault/{name}-{uuid.uuid4().hex}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The caller should pass a small, already materialized table (one row per sheet or per
    partition). Larger tables are joined by shuffle, where adaptive execution still splits
    skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def by_shuffle(df: DataFrame) -> DataFrame:
    """Mark ``df``, which grows with the input, to be joined by shuffle only.

    Spark judges a table's size by its compressed files, so it may broadcast one that takes many
    times as much memory, and the driver builds every broadcast.
    """
    return df.hint("merge")


def _hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as the session's Hadoop configuration resolves it."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _hadoop_path(spark, path)
    return fs.exists(found)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below a path, sorted; none if it doesn't exist."""
    found, fs = _hadoop_path(spark, path)
    if not fs.exists(found):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(found) if s.isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run."""
    found, fs = _hadoop_path(spark, path)
    fs.delete(found, True)


class Scratch:
    """Parquet tables written below the shared checkpoint folder for one job.

    ``table(df)`` computes ``df`` once, writes it, and returns a DataFrame reading it back: the
    lineage is cut, so the result stays fixed even after its inputs are overwritten, and it
    survives the loss of executors. ``close()`` removes the folder this object made.
    """

    def __init__(self, spark: SparkSession, name: str = "scratch"):
        self.spark = spark
        self.root = scratch_folder(spark, name)
        self._count = 0

    def table(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.root}/t{self._count}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        delete_folder(self.spark, self.root)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc) -> None:
        self.close()


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` once to the shared checkpoint folder and reading it back.

    Needed before overwriting a dataset the plan still reads, and to reuse a result across
    several actions without recomputing it from changed inputs. The table stays for the life
    of the returned DataFrame; use ``Scratch`` to remove such tables when a job ends.
    """
    return Scratch(df.sparkSession, "materialized").table(df)
