"""Where jobs keep their outputs, snapshots and stream checkpoints.

Everything lives under the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), which on a
cluster names a shared file system every executor can reach. Each job run takes
a fresh folder, so no run ever overwrites or deletes another run's files.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "linecraft"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    Uses ``SparkContext.getCheckpointDir()`` or ``spark.checkpoint.dir``. Only a
    session running in local mode, where every task shares one machine, gets
    a fresh scratch folder when neither is set; on a cluster a missing
    setting is an error, because a machine-local folder would not be seen by
    the executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linecraft-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder on shared storage."
        )
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Folder under the checkpoint directory that holds all job outputs."""
    return f"{checkpoint_root(spark)}/{PACKAGE_FOLDER}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: ``<work root>/<job>/<time>-<random>``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it is absent)."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def move_visible(spark: SparkSession, source: str, target: str) -> None:
    """Move every file and folder directly inside ``source`` to the folder ``target``, hidden ones excepted."""
    fs, folder = _fs_path(spark, source)
    _, to = _fs_path(spark, target)
    fs.mkdirs(to)
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")) and not fs.rename(status.getPath(), to.suffix(f"/{name}")):
            raise RuntimeError(f"could not move {name} from {source} to {target}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet at a new path and return a DataFrame reading it.

    Cuts the lineage so that later writes and the caller's own actions read the
    stored rows instead of recomputing the whole plan.
    """
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file (fails if it exists); for layout facts, not data."""
    fs, hadoop_path = _fs_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file written by ``write_marker``, or None when absent."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``: how finely stored layouts are cut by default."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
