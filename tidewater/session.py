"""Session helpers: a tuned local session for tests and benchmarks, and the shared work folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every session of this library benefits from: adaptive execution (runtime
# coalescing and skew-join splitting), UTC for any timestamp with a zone, and Arrow for
# the few places that move data to pandas.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: str | int = "*", shuffle_partitions: int = 8, app_name: str = "tidewater",
                  checkpoint_dir: str | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a local session configured like a small cluster.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir`` when given; a cluster names its own.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", os.environ.get("TIDEWATER_DRIVER_MEMORY", "8g")))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, stream checkpoints and exports.

    It is ``spark.checkpoint.dir`` when the cluster names one. Where that is unset (a bare
    local session), a folder inside the session's warehouse is used and also made the
    checkpoint folder, so ``DataFrame.checkpoint`` works; the choice is remembered in the
    session so every job of the session uses the same folder.
    """
    for key in ("spark.tidewater.work.dir", "spark.checkpoint.dir"):
        path = spark.conf.get(key, None)
        if path:
            return path.rstrip("/")
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_tidewater_work"
        spark.sparkContext.setCheckpointDir(f"{path}/checkpoints")
    spark.conf.set("spark.tidewater.work.dir", path.rstrip("/"))
    return path.rstrip("/")


def job_dir(spark: SparkSession, name: str, source: str) -> str:
    """Folder of one job's outputs for one input folder, under :func:`work_dir`.

    Keyed by a digest of the input path, so the same job over two inputs never replaces the
    files behind a DataFrame returned earlier, and a rerun over the same input resumes or
    replaces its own outputs.
    """
    # Only a local path depends on the working directory; one like s3://bucket/tables is whole.
    source = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/{name}-{digest}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
