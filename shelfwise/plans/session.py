"""Session settings for running the jobs on a large cluster.

The jobs never change settings themselves; the command-line runner applies
these where the session leaves them unset, and a team's own submit scripts can
pass them instead. The figures aim at ~256 MB per task at any data size.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS: dict[str, str] = {
    # Let AQE pick join strategies and partition counts from measured sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Start shuffles wide (AQE merges small partitions afterwards), so a 100 TB
    # shuffle still lands near the advisory size per task.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "40000",
    "spark.sql.shuffle.partitions": "4000",
    # Split skewed sort-merge-join partitions (a hot store or product).
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Scan splits of about the advisory size.
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_cluster_settings(spark: SparkSession) -> None:
    """Set each of ``CLUSTER_SETTINGS`` that the session was not given explicitly."""
    given = dict(spark.sparkContext.getConf().getAll())
    for key, value in CLUSTER_SETTINGS.items():
        if key not in given:
            spark.conf.set(key, value)
