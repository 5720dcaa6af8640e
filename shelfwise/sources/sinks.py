"""Sinks: plain table writes, a shared work folder, and versioned publication.

Parquet has no multi-table transaction, so a set of tables is published as an
immutable *version* folder plus a row in a commit log written last. Readers
resolve the newest committed version, so a failed or half-finished write is
never visible and the previous version stays readable.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_LOG = "_commits"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, which is
    then registered as its checkpoint folder; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        # DataFrame.checkpoint() writes under the context's folder; use the same one.
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/shelfwise/{job}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def table_write(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Append to or replace a table at ``path``."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def new_version() -> str:
    """A version id that sorts after every earlier one from the same clock."""
    return f"v{time.time_ns():020d}"


def publish_version(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` visible by appending it to the root's commit log."""
    row = spark.createDataFrame([(version,)], "version string")
    row.coalesce(1).write.mode("append").json(f"{root}/{COMMIT_LOG}")


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version under ``root``, or None before the first."""
    try:
        log = spark.read.schema("version string").json(f"{root}/{COMMIT_LOG}")
        return log.agg(F.max("version")).first()[0]
    except Exception as err:  # no commit log yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def read_version(spark: SparkSession, root: str, table: str, version: str | None = None) -> DataFrame:
    """Read one table of a committed version (the newest by default)."""
    chosen = version or latest_version(spark, root)
    if chosen is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/{chosen}/{table}")
