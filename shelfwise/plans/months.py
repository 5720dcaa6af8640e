"""The sales fact published by month, so that new arrivals rewrite only the months they change.

A version is a list of month folders. A refresh builds the facts of the months that
arrivals can touch, writes those that really differ into a new folder, and publishes
the new list in one step; all other months keep the data they had. Until then, and
after any failure, readers see the previous list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.warehouse import fct_sales
from shelfwise.sources.raw import RetailTables
from shelfwise.sources.schemas import RAW_TABLES
from shelfwise.sources.sinks import COMMIT_LOG, new_version, shared_dir, table_write

MONTHS = "version string, months map<string,struct<folder:string,rows:bigint,returned:bigint,digest:string>>"
REPORT = "month string, rows_before bigint, rows_after bigint, returned_before bigint, returned_after bigint, rewritten boolean"


def _month(day: str) -> Column:
    return F.date_format(day, "yyyy-MM")


def _fact_month() -> Column:
    digits = F.col("date_key").cast("string")
    return F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2))


def arrived_months(silver: RetailTables, orders: DataFrame, returns: DataFrame) -> list[str]:
    """Months whose facts new orders or returns can change: a return counts in its order's month."""
    lines = silver.sales_order_line.join(returns.select("sales_order_line_id").distinct(), "sales_order_line_id", "left_semi").select("sales_order_id")
    late = silver.sales_order.join(lines.distinct(), "sales_order_id", "left_semi")
    found = orders.select("order_date").unionByName(late.select("order_date")).select(_month("order_date")).distinct()
    return [row[0] for row in found.collect() if row[0]]  # no more than the calendar has


class MonthlySales:
    """The sales fact under ``root``, one folder per month."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def published(self) -> dict[str, Row]:
        """The newest version: month to its folder and figures; empty before the first."""
        try:
            log = self.spark.read.schema(MONTHS).json(f"{self.root}/{COMMIT_LOG}")
        except Exception as err:  # nothing published yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return {}
            raise
        return log.agg(F.max_by("months", "version")).first()[0]

    def read(self) -> DataFrame:
        """The facts of the newest version."""
        months = self.published()
        if not months:
            raise FileNotFoundError(f"no published sales under {self.root}")
        return self.spark.read.parquet(*[f"{self.root}/{row.folder}" for row in months.values()])

    def refresh(self, silver: RetailTables, months: list[str] | None = None) -> DataFrame:
        """Publish the facts of ``silver``, looking only at ``months`` if they are given.

        Returns one row per month with facts: its number of facts and of returned units
        before and after, and whether it was rewritten. Months are compared by the
        count, the returned units and two sums over hashes of all columns.
        """
        before = self.published()
        orders = silver.raw("sales_order")
        if months is not None:
            orders = orders.filter(_month("order_date").isin(months))
        chosen = RetailTables.from_frames(self.spark, {t: silver.raw(t) for t in RAW_TABLES} | {"sales_order": orders})
        facts = fct_sales(chosen)
        version = new_version()
        if before:
            # The facts are compared first and then written, so they are kept instead of being joined twice.
            shared_dir(self.spark)
            facts = facts.checkpoint()
        else:  # every month is new: they are written at once, and their figures come from the files
            self._write(facts, version)
            facts = self.spark.read.schema(facts.schema).parquet(f"{self.root}/{version}").select(facts.columns)
        content = F.xxhash64(*facts.columns)
        figures = facts.groupBy(_fact_month().alias("month")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("return_quantity").alias("returned"),
            F.concat_ws(" ", F.sum(content.cast("decimal(38,0)")), F.bit_xor(F.xxhash64(content))).alias("digest")).collect()  # one row per month

        found = {row.month: (f"{version}/month={row.month}", row.rows, row.returned, row.digest) for row in figures}
        changed = [month for month, row in found.items() if month not in before or tuple(before[month])[1:] != row[1:]]
        after = {month: tuple(row) for month, row in before.items() if months is not None and month not in months}
        after |= {month: row if month in changed else tuple(before[month]) for month, row in found.items()}
        if before and changed:
            self._write(facts.filter(_fact_month().isin(changed)), version)
        if after != {month: tuple(row) for month, row in before.items()}:
            self.spark.createDataFrame([(version, after)], MONTHS).coalesce(1).write.mode("append").json(f"{self.root}/{COMMIT_LOG}")
        none = (None, 0, 0, None)
        rows = [(f"{m}-01", tuple(before.get(m, none))[1], row[1], tuple(before.get(m, none))[2], row[2], m in changed) for m, row in sorted(after.items())]
        return self.spark.createDataFrame(rows, REPORT).withColumn("month", F.to_date("month"))

    def _write(self, facts: DataFrame, version: str) -> None:
        """Store facts in one folder per month, each in a few files."""
        dealt = facts.repartition(_fact_month(), F.pmod(F.xxhash64("sales_line_key"), F.lit(16)))
        table_write(dealt.withColumn("month", _fact_month()).sortWithinPartitions("month", "date_key"), f"{self.root}/{version}", partition_by=["month"])
