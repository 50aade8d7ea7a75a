"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def create_session(app_name: str = "purchaselens", master: str | None = None,
                   shuffle_partitions: int | None = None) -> SparkSession:
    """Build a session with the settings the jobs assume.

    Times are read and reported as UTC wall-clock times, AQE re-plans joins
    and splits skewed partitions at run time, and the web UI stays off.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; jobs write their outputs, streaming
    checkpoints and lineage cuts below it. Only a local session without the
    setting gets a fresh temporary folder of its own.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="purchaselens-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/rdd")
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs below the shared folder."""
    return "/".join([shared_dir(spark), "purchaselens", *parts])


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run has used, named so that later runs sort after earlier ones.

    Outputs are published by writing a new run folder rather than replacing
    an old one in place: readers take the newest complete run (see
    :func:`latest_run_dir`), so a stopped run never leaves a half-written
    output behind, and nothing an earlier run wrote is deleted.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time() % 1:.6f}"[1:]
    return job_dir(spark, *parts, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def latest_run_dir(spark: SparkSession, *parts: str) -> str | None:
    """The newest run folder of a job whose write completed (it holds ``_SUCCESS``)."""
    root = job_dir(spark, *parts)
    for name in reversed(list_dirs(spark, root)):
        if name.startswith("run-") and exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def read_published(spark: SparkSession, *parts: str):
    """What a job published last: the output of its newest complete run."""
    path = latest_run_dir(spark, *parts)
    if path is None:
        raise FileNotFoundError(f"no complete run of {'/'.join(parts)} below {job_dir(spark)}")
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for paths handed to Python file functions."""
    return path[len("file:"):] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a folder, empty if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file (a progress marker) through Hadoop's file system.

    The file is written under a temporary name and renamed into place, so a
    reader never sees half of it. An existing file is never replaced.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + uuid.uuid4().hex[:8])
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, hpath):
        raise RuntimeError(f"could not publish {path}: it exists already")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file written by :func:`write_text`, or None if absent."""
    if not exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def materialize(df):
    """Compute a DataFrame once into the shared checkpoint folder and cut its lineage.

    Used before a frame feeds many passes (model fits, metrics), so the
    upstream joins run once and a lost executor recomputes from the written
    copy rather than from the raw extracts.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def compact(df, rows_per_partition: int = 500_000):
    """Merge the partitions of a materialized DataFrame down to what its rows need.

    A small result of a wide shuffle would otherwise feed each later step as
    hundreds of nearly empty tasks, each writing a block for every other.
    """
    return df.coalesce(max(1, -(-df.count() // rows_per_partition)))
