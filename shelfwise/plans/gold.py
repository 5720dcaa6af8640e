"""The gold refresh: rebuild all eight warehouse tables as one all-or-nothing version.

The refresh loads silver, builds every dimension and fact from it, writes them
into a new version folder, stores the validation checks with them, and only
then appends the version to the commit log. Readers resolve the newest
committed version, so after any failure they still see the previous complete
one, and the exception reports the failure to the caller.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.quality import gold_validation_suite
from shelfwise.operators.warehouse import PublishedWarehouse, Warehouse
from shelfwise.plans.silver import PARALLEL_WRITES, SilverTables, write_silver
from shelfwise.sources.sinks import new_version, publish_version, run_dir, table_write

VALIDATION = "_validation"

# Facts are sorted by date key within each file, so date filters skip row groups.
SORT_KEYS = {"fct_sales": "date_key", "fct_purchasing": "date_key", "fct_inventory": "date_key"}


def refresh_gold(spark: SparkSession, silver_location: str, root: str) -> str:
    """Build and publish a new gold version from silver tables; return the version folder."""
    silver = SilverTables(spark, silver_location)
    gold = Warehouse(silver)
    version = new_version()
    folder = f"{root}/{version}"

    def write(name: str) -> None:
        df = gold.table(name)
        if name in SORT_KEYS:
            df = df.sortWithinPartitions(SORT_KEYS[name])
        table_write(df, f"{folder}/{name}")

    with ThreadPoolExecutor(PARALLEL_WRITES) as pool:
        for done in [pool.submit(write, name) for name in Warehouse.TABLES]:
            done.result()
    published = PublishedWarehouse(spark, folder)
    table_write(gold_validation_suite(silver, published), f"{folder}/{VALIDATION}")
    publish_version(spark, root, version)
    return folder


def gold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written per gold table of a version."""
    published = PublishedWarehouse(spark, folder)
    frames = [
        published.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in Warehouse.TABLES
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def gold_refresh(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Load silver from the raw tables at ``location``, publish gold under ``root``, report counts."""
    work = root or run_dir(spark, "gold")
    silver_location = write_silver(spark, location, f"{work}/silver")
    folder = refresh_gold(spark, silver_location, f"{work}/gold")
    return gold_counts(spark, folder)
