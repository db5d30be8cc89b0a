"""Session settings for running the clinic jobs.

Applications normally receive a session from their launcher; this helper is for
local runs and tests. The settings that matter at scale are adaptive query
execution (skew-join splitting, partition coalescing, runtime broadcast
decisions from measured sizes) and the RocksDB state store for streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str = "local[8]",
    app_name: str = "clinicore",
    shuffle_partitions: int = 8,
    extra: dict | None = None,
    driver_memory: str = "8g",
) -> SparkSession:
    """A session with the scale settings above; the web UI stays off.

    In local mode the driver holds every executor thread, so its memory is the
    memory of the whole run.
    """
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in {**SCALE_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store tables, stream checkpoints or cut lineage write below it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")
