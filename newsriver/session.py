"""Session settings and shared work folders.

Jobs render and parse every time in UTC, so :func:`use_utc` pins the session
time zone before a plan is built.  Streaming checkpoints, saved models and
intermediate tables live under the folder named by ``spark.checkpoint.dir``;
on a cluster that setting must point at shared storage, and jobs refuse to
start without it.  Only with a local master (a laptop or a test) do we pick a
local folder and record it in the session.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def build_session(master: str | None = "local[*]", app_name: str = "newsriver",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, no UI).

    The shuffle partition count is set only when given, or to 8 for a local
    master; on a cluster it stays as configured there (AQE coalesces small
    partitions at run time).
    """
    if shuffle_partitions is None and master and master.startswith("local"):
        shuffle_partitions = 8
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config(REPEATED_KEYS, "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Render and parse times in UTC for plans built after this call, and accept JSON objects that repeat a key."""
    if spark.conf.get(REPEATED_KEYS, None) != "true":
        spark.conf.set(REPEATED_KEYS, "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def require_local_master(master: str) -> None:
    """Raise unless ``master`` runs every task on this machine's own disk."""
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share (master is {master})")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``.  With a local master that has none, a
    private folder is made once and recorded, so later calls agree; on a
    cluster a folder of the driver's machine would lose what executors write,
    so a missing setting is an error there.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = os.path.dirname(root.rstrip("/"))
        else:
            require_local_master(spark.sparkContext.master)
            root = tempfile.mkdtemp(prefix="newsriver-")
            spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
        try:
            spark.conf.set(CHECKPOINT_KEY, root)
        except Exception:
            pass
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root.rstrip("/"), "rdd"))
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A path under the checkpoint root; ``fresh`` adds a unique run folder."""
    pieces = [checkpoint_root(spark), "newsriver", *parts]
    if fresh:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``newsriver`` importable in Python workers (once per application).

    Operators that run Python inside tasks call this.  The package is zipped
    into a temporary folder of the driver, and Spark's own file server sends it
    to the executors, so no shared or mounted folder is needed.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="newsriver-py-")), "newsriver.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package):
            for name in files:
                if not name.endswith(".pyc"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
