"""Session settings and the shared work folder used for checkpoints, models and stored tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library expects on a cluster: adaptive execution (runtime
# partition coalescing and skew-join splitting), scan and shuffle partitions of a size an
# executor core handles in memory, a size-checked automatic broadcast and UTC sessions.
# On a large cluster also raise spark.sql.shuffle.partitions (the initial count that
# adaptive execution coalesces) to a few times the number of executor cores.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "marketlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session. Only a local session without it gets a private
    folder (one per application, as in tests); a cluster session without it is an error,
    because a machine-local folder is not reachable from other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
        if root is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
            root = tempfile.mkdtemp(prefix="marketlens-")
            _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "marketlens", *parts)


def stored_result_path(spark: SparkSession, name: str) -> str:
    """A new location for a stored result of ``name``. Earlier results stay readable where they are."""
    return work_path(spark, "tables", f"{name}-{uuid.uuid4().hex[:16]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder: what reads it several times starts from the files, and a lost
    executor does not send it back to the raw tables."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()



def cached(df: DataFrame) -> DataFrame:
    """Keep ``df`` in memory, in partitions that adaptive execution has merged by size.

    ``persist`` alone keeps one for each shuffle partition, so that every later shuffle writes a file for each pair of them."""
    conf, merge = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(merge)
    conf.set(merge, "true")
    try:
        return df.persist()
    finally:
        conf.set(merge, before)
