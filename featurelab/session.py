"""Session helpers: shared scratch folders and a session builder for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a local-mode
    session without one gets a fresh temporary folder; a cluster session must name a shared one.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a remote (Connect) session: only the session setting is visible
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        return base.rstrip("/")
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            base = None
    if not base:
        base = sc.getCheckpointDir()
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if sc.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="featurelab-")
        sc.setCheckpointDir(base)
        return base
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    checkpoint_base(spark)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer partitions than cores.

    A large table already arrives in many file splits and is returned unchanged; a small table
    stored as one row group would otherwise run all CPU-heavy work (tokenising, parsing) in
    one task.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # a remote (Connect) session exposes neither; leave the layout alone
        return df
    if current < target:
        return df.repartition(target)
    return df


def local_session(app: str = "featurelab", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library assumes: UTC, AQE, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
