"""Expected demand, from past sales only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.measures import ts
from shelfwise.operators.finance import completed_lines
from shelfwise.sources.raw import RetailTables

YEARS_LEARNED = 2


def _months_before(month: dt.date, months: int) -> dt.date:
    year, index = divmod(month.year * 12 + month.month - 1 - months, 12)
    return dt.date(year, index + 1, 1)


def demand_forecast(silver: RetailTables, month: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    """Per store and category sold before ``month`` (its first day): units expected in it,
    units sold in it and units sold a year earlier.

    Expected units are the group's mean per month over the last two years, times how far
    the same calendar month stood above or below the mean month in all stores together.
    One group's own season would rest on two months of few sales; the chain's is steady.
    Months before the chain's first sale do not count, and a calendar month not yet seen,
    or one without sales, is taken as a mean one. Groups that sold nothing for two years,
    or less than was taken back, expect 0.

    Later orders are counted in ``actual_units`` only, so they never change a forecast.
    """
    at = lambda months: ts(dt.datetime.combine(_months_before(month, months), dt.time()))
    when = F.col("order_date")
    within = lambda months: (when >= at(months)) & (when < at(months - 1))
    learned = (when >= at(12 * YEARS_LEARNED)) & (when < at(0))
    season = within(12)
    for year in range(2, YEARS_LEARNED + 1):
        season = season | within(12 * year)
    units = lambda condition: F.sum(F.when(condition, F.col("quantity")).otherwise(0))

    # Lines are added up per product before they meet its category.
    sold = completed_lines(silver).filter(when < at(-1)).groupBy("store_id", "product_id").agg(
        units(learned).alias("learned"), units(season).alias("season"),
        units(within(0)).alias("actual"), units(within(12)).alias("last_year"),
        F.min(when).alias("first_sale"), F.min(F.when(learned, when)).alias("first_learned"))
    groups = sold.join(silver.product.select("product_id", "category_name"), "product_id").groupBy(
        "store_id", "category_name").agg(
        *[F.sum(name).cast("bigint").alias(name) for name in ("learned", "season", "actual", "last_year")],
        F.min("first_sale").alias("first_sale"), F.min("first_learned").alias("first_learned"))

    start = F.min("first_learned")
    months = F.lit(month.year * 12 + month.month) - F.year(start) * 12 - F.month(start)
    seasons = F.floor(months / 12)
    usual = F.sum("learned") / months
    chain = groups.agg(F.struct(
        months.alias("months"),
        F.when((seasons > 0) & (F.sum("season") > 0) & (usual > 0), F.sum("season") / seasons / usual)
        .otherwise(1.0).alias("season")).alias("chain")).scalar()
    expected = F.col("learned") / chain["months"] * chain["season"]
    return groups.filter(F.col("first_sale") < at(0)).select(
        "store_id", "category_name",
        F.greatest(F.coalesce(expected, F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
        F.col("actual").alias("actual_units"),
        F.col("last_year").alias("last_year_units"),
    )
