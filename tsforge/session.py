"""Session construction and shared storage locations.

Jobs that write intermediate tables (training tables, model tables, streaming
checkpoints) place them under the folder the cluster names in
``spark.checkpoint.dir``, which must be a shared file system on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tsforge",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder under the system
    temporary directory is taken and registered; a cluster must configure it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="tsforge-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def data_files(spark: SparkSession, pattern: str) -> set[tuple[str, int, int]]:
    """Name, size and time of every data file in the files and folders that match ``pattern``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    waiting, found = list(fs.globStatus(target) or []), set()
    while waiting:
        status = waiting.pop()
        if status.isDirectory():
            waiting.extend(fs.listStatus(status.getPath()))
        elif not status.getPath().getName().startswith(("_", ".")):
            found.add((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return found


def source_tag(path: str) -> str:
    """A short stable tag of an input location, to keep outputs of different inputs apart."""
    import hashlib
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (and its parent folders)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def ensure_importable(spark: SparkSession) -> None:
    """Make the ``tsforge`` package importable in Python workers.

    Grouped-map and Arrow functions are shipped by reference to their module,
    so workers must import this package. When the package is not installed on
    the cluster, a zip of it is added to the context once per session.
    """
    import tsforge

    sc = spark.sparkContext
    conf_key = "spark.tsforge.shipped"
    if sc.getConf().get(conf_key, None) == "1" or getattr(sc, "_tsforge_shipped", False):
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(tsforge.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tsforge-pkg-"), "tsforge.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    sc._tsforge_shipped = True


def materialize(df):
    """Compute ``df`` once into reliable checkpoint storage and cut its lineage.

    Used for small derived tables (hourly series, scaled positions) that several
    branches of a job read: without it every branch would recompute them from
    the raw feed, shuffling the feed again each time.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df):
    """Compute ``df`` once into a Parquet table in the shared folder and read it
    back, which, unlike :func:`materialize`, tells Spark its size."""
    path = f"{checkpoint_root(df.sparkSession)}/tsforge/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
