"""Reading input tables and managing the shared work folder.

Iterative jobs (k-means rounds) and streaming jobs need durable storage that
every executor can reach.  They use the folder the cluster names in
``spark.checkpoint.dir``; on a cluster nothing falls back to a machine-local
folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

PURCHASE_LINES = "purchase_lines"
LANDING_FILES = "landing_files"
LOOKUP_REQUESTS = "lookup_requests"
PRODUCT_PRICES = "product_prices"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured for this session, if any.

    Only a single-machine (``local``) session without a configured folder
    gets a fresh folder of its own, since there every task sees the same disk.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketlens-checkpoints-"))
        return sc.getCheckpointDir()
    return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    found = checkpoint_dir(spark)
    if not found:
        raise RuntimeError(
            "This job needs a shared folder for checkpoints and state: set "
            "spark.checkpoint.dir (or SparkContext.setCheckpointDir) first."
        )
    return found


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/basketlens-{purpose}-{uuid.uuid4().hex[:12]}"


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` named earlier in the same run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a frame
    that reads it back, so later rounds do not recompute or re-plan it.

    Falls back to a memory-and-disk persist when no checkpoint folder is
    configured; a lost executor then recomputes from lineage instead.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    return cached


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as a compressed table and read it back.

    Takes far less disk than ``cut_lineage`` and tells Spark the size of the result,
    but keeps neither the partitions nor the order of the rows.
    """
    path = new_work_dir(df.sparkSession, "table")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
