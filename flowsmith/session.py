"""Session settings and shared storage locations.

Jobs that cut lineage (dense numbering, iterative cut search) or write
intermediate tables put them under the cluster's shared checkpoint folder,
read from the session.  Only when that setting is missing (a laptop, a unit
test) do we pick a private folder of our own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Session settings flowsmith relies on: UTC for every time conversion,
#: adaptive execution for runtime re-planning and skew handling, and removal of
#: checkpoints that no table refers to any more.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "flowsmith",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings flowsmith expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting a private one only if unset.

    A private folder serves only when driver and executors are one process; on a
    cluster ``spark.checkpoint.dir`` must name a folder that all of them share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="flowsmith-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate tables or outputs.

    It lives under ``flowsmith.output.dir`` when the session names one, else
    under the shared checkpoint folder, so every executor can reach it.
    """
    base = spark.conf.get("flowsmith.output.dir", None) or ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "flowsmith", purpose, uuid.uuid4().hex)


_steps: ContextVar[str | None] = ContextVar("flowsmith_steps", default=None)


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once: a checkpoint, or within :func:`passing_steps` a compressed table."""
    folder = _steps.get()
    if folder is None:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    path = os.path.join(folder, uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession):
    """Remove what :func:`kept` stores in a block at its end; results must be computed within it."""
    folder = scratch_dir(spark, "steps")
    token = _steps.set(folder)
    try:
        yield
    finally:
        _steps.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


_SHIPPED_KEY = "flowsmith.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make ``flowsmith`` importable by Python workers (once per application).

    Operators that run pandas functions on executors call this; it zips the
    installed package and adds it with ``addPyFile``, the programmatic form of
    ``--py-files``.  When the package is already on the executors' path (an
    installed wheel) this is harmless.
    """
    import zipfile

    sc = spark.sparkContext
    if spark.conf.get(_SHIPPED_KEY, "") == "yes":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="flowsmith-pkg-"), "flowsmith.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    spark.conf.set(_SHIPPED_KEY, "yes")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore them."""
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield spark
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
