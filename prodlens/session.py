"""Session construction for scripts and tests.

Library functions never build a session; they receive one.  This helper gives
scripts a session with the settings the library is tuned for: adaptive query
execution (runtime join selection, partition coalescing, skew-join splitting),
UTC wall-clock time, and no web UI.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "prodlens",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, path: str | None = None) -> str:
    """Return the session's checkpoint folder, setting one only when none is set.

    An explicit ``path`` wins; otherwise ``spark.checkpoint.dir`` is used as it is.  Only a
    local session without either gets a temporary folder: on a cluster that would be one
    machine's disk, so there the folder must be named.
    """
    context = spark.sparkContext
    if path is None and context.getCheckpointDir():
        return context.getCheckpointDir()
    folder = path or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        folder = tempfile.mkdtemp(prefix="prodlens-ckpt-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, n_rows: int) -> list[int]:
    """The number to give ``repartition`` so that no task gets many more than ``ROWS_PER_TASK`` rows.

    Empty where the session's own number is enough, which Spark may then lower at run time.
    """
    needed = -(-n_rows // ROWS_PER_TASK)
    return [needed] if needed > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
