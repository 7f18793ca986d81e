"""Session settings the operators rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: The setting for how much goes to Python at once, and its value where the session has none.
BATCH_SETTING, BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and limit the batches that go to Python.

    Event times, hour buckets and calendar parts are all defined in UTC; the
    session zone decides how zoneless ISO text is read and how ``hour`` and
    ``date_trunc`` split time.

    Spark holds a batch several times outside its heap, and so does Python.  By
    default one may have 64 MB, which whole texts reach; a session's own limit stays.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder already set on
    the context).  Only a local-mode session without one gets a fresh
    temporary folder; a cluster session must name a shared folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="eventlens-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder, if it isn't there, in whatever file system ``path`` names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder.

    One file-status lookup through Hadoop's file system; without access to it,
    the files a batch read would list are compared with the path instead.
    """
    try:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(p) and fs.getFileStatus(p).isFile())
    except Exception:
        files = spark.read.parquet(path).inputFiles()
        name = path.rstrip("/").rsplit("/", 1)[-1]
        return len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    For an intermediate that several branches of a plan reuse: it is computed
    once, its lineage is cut, and losing an executor afterwards does not
    recompute it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
