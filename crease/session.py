"""Session helpers: recommended settings and the shared output locations."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the analyses are tuned for.  Adaptive execution re-plans joins at
# run time (broadcasting a side only when its measured size is under the
# threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let a join on (match_id, innings_no, over_id, ball_id) reuse a layout
    # hash-partitioned by match_id alone (see operators.cleaning.by_match).
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # A union that reports its children's hash partitioning can fail at run
    # time ("Can't zip RDDs with unequal numbers of partitions") once adaptive
    # execution coalesces the children differently, e.g. when a merged
    # delivery table is merged again within one plan.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.crease.outputDir"


def build_session(master: str | None = None, app_name: str = "crease",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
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


def new_run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.crease.outputDir`` wins when set; otherwise the session's
    warehouse folder is used, which a cluster points at shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/crease"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; intermediate tables live under it.

    A cluster must set it to storage that every executor reaches.  Only a
    session whose executors all run on this machine (a ``local`` master) gets
    a folder of its own when the setting is missing.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="crease-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    return configured.rstrip("/")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder in the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, never a recomputation.
    Every call writes a folder of its own, so retries and parallel jobs never
    meet, and old folders are left to the storage's retention policy.
    """
    path = f"{checkpoint_root(spark)}/{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
