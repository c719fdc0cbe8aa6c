"""Session helpers: building a session and locating shared storage.

The library never invents a machine-local folder for data that must outlive a
task.  Checkpoints go to ``spark.checkpoint.dir`` as the cluster configures it,
and report tables are named tables in the cluster's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

REPORT_DATABASE_CONF = "feedlens.report.database"
STREAM_PATH_CONF = "feedlens.stream.path"
STREAM_RUN_CONF = "feedlens.stream.run"


def build_session(master: str | None = None, app_name: str = "feedlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to the library's jobs.

    Adaptive execution stays on: it coalesces the small shuffles of report
    tables, splits skewed join partitions (the support account that receives
    a large share of all messages) and turns small joins into broadcasts at
    run time, based on measured sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    ``SparkContext.setCheckpointDir`` creates a per-application subfolder;
    this returns the configured root so that streaming checkpoints and
    report state survive the application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    return root.rstrip("/")


def ensure_checkpointing(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, pointing it at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))


def report_database(spark: SparkSession) -> str:
    """The database of the report tables, named by ``feedlens.report.database`` and created if missing.

    A new database lies where the catalog places it, in the cluster's warehouse.
    """
    database = spark.conf.get(REPORT_DATABASE_CONF, "feedlens_report")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return database


def stream_root(spark: SparkSession) -> str:
    """Where streaming sinks and their checkpoints live unless a caller names a place."""
    path = spark.conf.get(STREAM_PATH_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/feedlens_streams"


def fresh_run_folder(root: str, name: str) -> str:
    """A new, unique folder under ``root`` for one run of a job."""
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back with its true size.

    ``DataFrame.checkpoint`` keeps the size that Spark had estimated.  Where a
    round joins the last round's result twice, that estimate is squared every
    time, until the number alone fills the driver's memory.
    """
    folder = fresh_run_folder(checkpoint_dir(df.sparkSession), "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
