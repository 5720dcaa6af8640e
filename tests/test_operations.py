import glob

from pyspark.sql import functions as F

from shelfwise.plans import jobs
from shelfwise.sources.raw import RetailTables


def _latest_run(spark, job):
    root = spark.conf.get("spark.checkpoint.dir").replace("file:", "")
    return sorted(glob.glob(f"{root}/shelfwise/{job}/*"))[-1]


def test_replenishment_appends_one_order_per_store_with_new_ids(spark, small_dir):
    lines = jobs.replenishment_orders(spark, small_dir)
    run = _latest_run(spark, "replenishment_orders")
    headers = spark.read.parquet(f"{run}/purchase_order")
    written = spark.read.parquet(f"{run}/purchase_order_line")
    silver = RetailTables(spark, small_dir)
    top_po = silver.purchase_order.agg(F.max("purchase_order_id")).first()[0]
    top_line = silver.purchase_order_line.agg(F.max("po_line_id")).first()[0]
    stores = lines.select("store_id").distinct().count()
    assert headers.count() == stores
    assert sorted(r.purchase_order_id for r in headers.collect()) == list(range(top_po + 1, top_po + 1 + stores))
    assert sorted(r.po_line_id for r in written.collect()) == list(range(top_line + 1, top_line + 1 + lines.count()))
    joined = written.join(headers.select("purchase_order_id", F.col("store_id").alias("h_store")), "purchase_order_id")
    assert joined.filter(F.col("store_id") != F.col("h_store")).count() == 0
    assert joined.count() == written.count()


def test_sales_postings_get_ids_after_the_ledger(spark, small_dir):
    moves = jobs.post_sales_to_ledger(spark, small_dir)
    run = _latest_run(spark, "post_sales_to_ledger")
    ledger = spark.read.parquet(f"{run}/inventory_transaction")
    top = RetailTables(spark, small_dir).raw("inventory_transaction").agg(F.max("transaction_id")).first()[0]
    ids = ledger.agg(F.min("transaction_id"), F.max("transaction_id"), F.count_distinct("transaction_id")).first()
    assert ids[0] > top and ids[2] == moves.count()
    lines = RetailTables(spark, small_dir).sales_order_line.join(
        RetailTables(spark, small_dir).sales_order.select("sales_order_id"), "sales_order_id"
    )
    assert moves.agg(F.sum("quantity_change")).first()[0] == -lines.agg(F.sum("quantity")).first()[0]
    assert moves.filter(F.col("transaction_type") != "Sale").count() == 0
