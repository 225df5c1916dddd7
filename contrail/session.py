"""Spark session settings and the shared work folder.

Jobs that write tables, stream checkpoints or cut lineage put their files under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must
point at shared storage; only a local-mode session without it gets a fresh
local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every contrail job relies on. AQE re-plans joins and shuffles from
# measured sizes: a join side planned as a sort-merge join is turned into a
# broadcast only after its shuffle stage proves it small, and skewed shuffle
# partitions are split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "contrail", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with contrail's settings.

    Without ``shuffle_partitions`` a local session gets 8; a cluster keeps its own setting.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions is None and master.startswith("local") and not master.startswith("local-cluster"):
        shuffle_partitions = 8
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local-mode session without the
    setting gets a fresh temporary folder, which is then recorded in the
    session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="contrail-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder, unique to this call, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
