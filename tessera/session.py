"""Session construction and shared-folder handling."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "tessera", cores: int | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE on).

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on ``spark.checkpoint.dir`` naming a shared folder.
    """
    cores = cores or int(os.environ.get("TESSERA_CPUS", "8"))
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TESSERA_DRIVER_MEMORY", "16g"))
        .config("spark.sql.files.maxPartitionBytes", str(32 * 1024 * 1024))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Outside local mode the setting must exist: a machine-local folder would be
    invisible to other executors.  In local mode (tests, single-node runs) a
    fresh temporary folder is created and registered when it is unset.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    root = spark.conf.get("tessera.output.dir", None) or f"{shared_dir(spark)}/tessera-runs"
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str) -> str:
    """The folder in which a resumable ``job`` keeps its table and progress.

    With the setting ``tessera.run.id``, every run under that id gets the same folder and so
    continues where the last one stopped; without it, each run starts afresh.
    """
    run = spark.conf.get("tessera.run.id", None)
    fresh = run_dir(spark, job)
    return f"{fresh.rsplit('/', 1)[0]}/run-{run}" if run else fresh


def materialize(df: DataFrame, name: str = "intermediate") -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored copy.

    Used where a costly intermediate (normalized text, shingle sets) feeds several
    branches of a plan: it is computed once instead of once per branch, and a lost
    executor recomputes from the stored copy rather than from the raw input.  The
    optimizer knows the copy's true size, so that only a small one is broadcast; it
    would take an array column for one element per row and a checkpoint of long
    arrays for small.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
