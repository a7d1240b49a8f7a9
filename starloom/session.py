"""Session settings and output locations.

Jobs that write tables put them under a *warehouse root*.  The root comes from
the session: ``starloom.warehouse.dir`` when set, else a ``starloom`` folder
inside ``spark.checkpoint.dir`` (the shared folder a cluster names for
checkpoints).  Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "starloom.warehouse.dir"
LAYOUT_VERSION = 3          # of the tables and progress that resumable jobs store

# Settings a production session should carry for these jobs: adaptive execution
# re-plans joins from runtime sizes and splits skewed partitions; dynamic
# partition overwrite lets month-partitioned snapshots replace one month only;
# RocksDB keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "starloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a shared folder "
            "before running jobs that write tables")
    return posixpath.join(shared, "starloom")


def job_dir(spark: SparkSession, job: str) -> str:
    """Folder of one job's tables; rerunning the job replaces them."""
    return posixpath.join(warehouse_root(spark), job)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's intermediate tables (never reused)."""
    return posixpath.join(warehouse_root(spark), "_scratch",
                          f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the shared checkpoint folder for ``checkpoint()``."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared = checkpoint_dir(spark)
        if not shared:
            raise RuntimeError("spark.checkpoint.dir is not set")
        sc.setCheckpointDir(shared)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a result is both checked and written, so that the check and the
    write see the same rows and the plan is not evaluated twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def source_job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of a resumable job over one input folder.

    Incremental and streaming jobs keep progress next to their output; keying
    the folder by the input keeps runs over different inputs apart, while a rerun
    over the same input resumes where it stopped.  LAYOUT_VERSION starts a new
    folder when the stored format changes.
    """
    digest = hashlib.sha1(f"{source}|{LAYOUT_VERSION}".encode("utf-8")).hexdigest()[:10]
    return posixpath.join(warehouse_root(spark), f"{job}-{digest}")
