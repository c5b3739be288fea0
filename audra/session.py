"""Session helpers: where jobs may write, and a local session for tests and tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that keep the plans shuffle-light and skew-tolerant on large clusters:
# AQE re-plans joins and coalesces partitions at run time, and splits skewed
# sort-merge join partitions (a single beneficiary may hold a large share of the
# payments).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist tables (history, published gold, logs, quarantines) write
    below it, so that every executor sees the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan, so
    it is computed once instead of once per branch, and a lost executor does
    not recompute the whole lineage.  A columnar write computes the plan once
    (a reliable RDD checkpoint would compute it twice and serialise rows).
    Raises RuntimeError where the session names no shared folder.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "intermediate")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below :func:`storage_root` for one run of ``name``."""
    return f"{storage_root(spark)}/audra/{name}/{uuid.uuid4().hex}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster one, for tests and tools."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("audra")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark
