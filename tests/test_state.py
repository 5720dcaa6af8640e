"""Versioned publication, the gold refresh and the streaming ledger jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import operations
from shelfwise.operators.warehouse import Warehouse
from shelfwise.plans import jobs
from shelfwise.sources.raw import RetailTables
from shelfwise.streaming.ledger import StockTable, alert_table, ledger_stream, low_stock_list


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gold_counts_match_silver_built_facts(spark, small_dir):
    report = {r.table_name: r.row_count for r in jobs.gold_refresh(spark, small_dir).collect()}
    assert report["dim_date"] == 2192
    assert set(report) == set(Warehouse.TABLES)
    assert report["fct_sales"] <= jobs.fct_sales(spark, small_dir).count()


def _split_ledger(spark, location, folder, parts):
    ledger = spark.read.parquet(f"{location}/inventory_transaction.parquet").withColumn(
        "_part", (F.col("transaction_id") % parts).cast("int")
    )
    # Replay a slice of earlier rows in the last file, as a feed that re-sends data would.
    replays = ledger.filter(F.col("_part") == 0).limit(50).withColumn("_part", F.lit(parts - 1))
    for p in range(parts):
        part = ledger.unionByName(replays).filter(F.col("_part") == p).drop("_part")
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={p:03d}")
    return [f"{folder}/part={p:03d}" for p in range(parts)]


def _stream_into(spark, source, root, table):
    table.follow(ledger_stream(spark, source, max_files_per_trigger=1), f"{root}/checkpoint").awaitTermination()


def test_inventory_stream_restarts_without_double_counting(spark, small_dir, monkeypatch):
    monkeypatch.setattr("shelfwise.streaming.ledger.BUCKET", 200)
    silver = RetailTables(spark, small_dir)
    work = tempfile.mkdtemp(prefix="stream-")
    parts = _split_ledger(spark, small_dir, f"{work}/all", 4)
    landing = f"{work}/landing"
    os.makedirs(landing)
    batch = operations.inventory_merge(silver.inventory_balance, silver.inventory_transaction).select(
        "product_id", "store_id", "quantity_on_hand"
    )
    # First run sees two files, the second run the rest.
    for p in parts[:2]:
        os.symlink(p, f"{landing}/{os.path.basename(p)}")
    _stream_into(spark, f"{landing}/*/*.parquet", work, StockTable(spark, f"{work}/table", silver.inventory_balance))
    for p in parts[2:]:
        os.symlink(p, f"{landing}/{os.path.basename(p)}")
    # The opening snapshot is in the table by now, so a later run does without it.
    _stream_into(spark, f"{landing}/*/*.parquet", work, StockTable(spark, f"{work}/table"))
    streamed = StockTable(spark, f"{work}/table").read()
    assert _rows(streamed.select("product_id", "store_id", "quantity_on_hand")) == _rows(batch)
    untouched = streamed.join(silver.inventory_transaction.select("product_id", "store_id").distinct(),
                              ["product_id", "store_id"], "left_anti")
    snapshot = silver.inventory_balance.select("product_id", "store_id", "last_updated")
    assert _rows(untouched.select("product_id", "store_id", "last_updated")) == _rows(
        snapshot.join(untouched.select("product_id", "store_id"), ["product_id", "store_id"])
    )
    # The whole ledger once more, as a new stream: every movement is known already.
    table = StockTable(spark, f"{work}/table")
    table.apply(spark.read.parquet(*[f"{p}/*.parquet" for p in parts]), 99)
    assert _rows(table.read().select("product_id", "store_id", "quantity_on_hand")) == _rows(batch)


def _movements(spark, *rows):
    return spark.createDataFrame(list(rows), "transaction_id bigint, product_id bigint, store_id bigint, quantity_change int")


def test_replayed_batches_and_movements_are_not_counted_twice(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.streaming.ledger.BLOCK", 2)  # few ids per block, so that batches touch different ones
    opening = spark.createDataFrame([(1, 1, 10, None), (5, 5, 3, None)], "product_id bigint, store_id bigint, quantity_on_hand int, last_updated timestamp_ntz")
    table = StockTable(spark, tempfile.mkdtemp(prefix="replay-"), opening)
    assert table.read().count() == 0
    first = _movements(spark, (1, 1, 1, 5), (32768, 1, 2, -3), (32769, 1, 2, -1), (1, 1, 1, 5))
    table.apply(first, 0)
    table.apply(first, 0)  # the same batch again, as after a crash before the stream's own commit
    table.apply(_movements(spark, (10**12, 1, 1, 4), (1, 1, 1, 5), (2, 1, 1, 0)), 1)
    table.apply(_movements(spark, (10**12, 1, 1, 4), (32769, 1, 2, -1), (32770, 7, 7, 1)), 2)
    table.apply(_movements(spark), 3)
    got = {(r.product_id, r.store_id): r.quantity_on_hand for r in table.read().collect()}
    assert got == {(1, 1): 19, (1, 2): -4, (5, 5): 3, (7, 7): 1}


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, monkeypatch):
    monkeypatch.setattr("shelfwise.streaming.ledger.BUCKET", 10)
    root = tempfile.mkdtemp(prefix="buckets-")
    table = StockTable(spark, root)
    table.apply(_movements(spark, *[(i, i, 1, 1) for i in range(1, 200)]), 0)
    table.apply(_movements(spark, (500, 7, 1, 1)), 1)
    parts = [len([f for f in os.listdir(f"{root}/balances/{batch}") if f.startswith("part_number")]) for batch in sorted(os.listdir(f"{root}/balances"))]
    assert parts[0] > 10 and parts[1] == 1
    got = {r.product_id: r.quantity_on_hand for r in table.read().collect()}
    assert got == {i: 1 + (i == 7) for i in range(1, 200)}


def test_low_stock_alert_stream_matches_batch(spark, small_dir):
    silver = RetailTables(spark, small_dir)
    streamed = jobs.low_stock_alert_stream(spark, small_dir)
    sums = silver.inventory_transaction.groupBy("store_id", "product_id").agg(
        F.sum("quantity_change").alias("s")
    ).join(silver.product.select("product_id"), "product_id", "left_semi").join(
        silver.retail_store.select("store_id"), "store_id", "left_semi"
    ).filter(F.col("s") < 2000)
    assert streamed.count() == sums.count()
    joined = streamed.join(sums, ["store_id", "product_id"])
    assert joined.filter(F.col("s") != F.col("current_stock")).count() == 0
    bands = {r.stock_status for r in streamed.select("stock_status").distinct().collect()}
    assert bands <= {"Critical", "Urgent", "Restock Needed"}


def test_alert_list_drops_pairs_that_recover(spark):
    products = spark.createDataFrame([(1,), (2,)], "product_id bigint")
    stores = spark.createDataFrame([(1,), (2,)], "store_id bigint")
    table = alert_table(spark, tempfile.mkdtemp(prefix="alerts-"), products, stores, threshold=2000)
    table.apply(_movements(spark, (1, 1, 1, 50), (2, 1, 2, 3000), (3, 9, 1, 5)), 0)
    assert {(r.store_id, r.product_id, r.stock_status) for r in low_stock_list(table).collect()} == {(1, 1, "Critical")}
    table.apply(_movements(spark, (4, 1, 1, 2450), (5, 2, 1, 400)), 1)
    table.apply(_movements(spark, (6, 1, 2, -1001)), 2)
    got = {tuple(r) for r in low_stock_list(table).collect()}
    assert got == {(1, 2, 400, "Urgent"), (2, 1, 1999, "Restock Needed")}


def test_batches_appended_to_one_table_have_unique_ids(spark, small_dir):
    target = tempfile.mkdtemp(prefix="append-")
    batches = [jobs.post_sales_to_ledger(spark, small_dir, target).count(),
               jobs.post_receipts_to_ledger(spark, small_dir, target).count(),
               jobs.post_sales_to_ledger(spark, small_dir, target).count()]
    assert batches[0] == batches[2] > 0 and batches[1] > 0
    ids = spark.read.parquet(f"{target}/inventory_transaction").select("transaction_id")
    assert ids.count() == ids.distinct().count() == sum(batches)
    old = spark.read.parquet(f"{small_dir}/inventory_transaction.parquet").select("transaction_id")
    assert ids.join(old, "transaction_id").count() == 0
    first = jobs.replenishment_orders(spark, small_dir, target).count()
    assert jobs.replenishment_orders(spark, small_dir, target).count() == first
    lines = spark.read.parquet(f"{target}/purchase_order_line")
    assert lines.select("po_line_id").distinct().count() == 2 * first
