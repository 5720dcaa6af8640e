"""Stock balances and low-stock alerts kept current from the stock ledger as a stream.

``StockTable`` holds the absolute balance of every product and store, spread over
buckets. Each micro-batch adds its movements to the balances and writes anew only
the buckets that they touch, then records in a commit log which folder holds each
bucket. The table is complete in itself: readers need neither the ledger nor the
opening snapshot, and a batch that failed before its commit is never read.

Movements may be delivered again at any time, and late ones must count, so the table
remembers every movement id: exact bitmaps of 32,768 ids each, about one bit an id, in
blocks that are written anew only when a batch brings ids of theirs. The stream itself
keeps no state.

Superseded folders are not read again. They can be expired by age; nothing here
deletes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.inventory import ALL_STORE_BANDS, _band
from shelfwise.sources.schemas import RAW_SCHEMAS
from shelfwise.sources.sinks import COMMIT_LOG, table_write

LEDGER = "inventory_transaction"
PAIR = ["product_id", "store_id"]
BALANCES = "product_id bigint, store_id bigint, quantity_on_hand bigint, last_updated timestamp_ntz"
ALERTS = BALANCES + ", stock_status string"
SEEN = "part bigint, ids binary"
COMMITS = "batch bigint, buckets int, balances map<string,string>, seen map<string,string>"
#: Pairs per bucket aimed at when a table is begun, and bitmaps per block of ids.
BUCKET, BLOCK = 500_000, 1024


def ledger_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger at ``path`` (a folder of files, or a glob) as a stream under its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[LEDGER])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _has(ids: Column, position: Column) -> Column:
    """Whether a bitmap of ids has the bit at ``position``; a missing bitmap has none."""
    byte = F.conv(F.hex(F.substring(ids, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.call_function("shiftright", byte, (position % 8).cast("int")) % 2 == 1, F.lit(False))


class StockTable:
    """Absolute stock balances under ``root``, kept current by batches of ledger movements.

    ``opening`` gives the balances before the ledger's first movement; it is read once,
    when the table is begun. ``derive`` may add columns to rows that are written;
    ``fields`` is the schema with these.
    """

    def __init__(self, spark: SparkSession, root: str, opening: DataFrame | None = None,
                 derive: Callable[[DataFrame], DataFrame] | None = None, fields: str = BALANCES):
        self.spark, self.root, self.opening = spark, root, opening
        self.derive, self.fields = derive or (lambda rows: rows), fields

    def _commit(self) -> Row | None:
        """The newest commit: where each bucket and each block of ids lies."""
        try:
            log = self.spark.read.schema(COMMITS).json(f"{self.root}/{COMMIT_LOG}")
        except Exception as err:  # nothing committed yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return log.agg(F.max_by(F.struct("*"), "batch").alias("newest")).first().newest

    def _parts(self, places: dict[str, str], schema: str) -> DataFrame:
        paths = [f"{self.root}/{folder}/part_number={part}" for part, folder in places.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _store(self, rows: DataFrame, part: Column, folder: str) -> None:
        table_write(rows.withColumn("part_number", part).repartition("part_number"), f"{self.root}/{folder}", partition_by=["part_number"])

    def read(self) -> DataFrame:
        """The current rows; none before the first batch."""
        commit = self._commit()
        return self._parts(commit.balances if commit else {}, self.fields)

    def apply(self, movements: DataFrame, batch: int) -> None:
        """Add the movements of one batch that no batch has brought yet.

        A batch that is committed already, as after a crash before the stream noted it,
        changes nothing.
        """
        commit = self._commit()
        if commit and commit.batch >= batch:
            return
        name = f"batch={batch:012d}"
        seen, balances = dict(commit.seen) if commit else {}, dict(commit.balances) if commit else {}

        number, position = F.bitmap_bucket_number("transaction_id"), F.bitmap_bit_position("transaction_id").cast("int")
        block = F.floor(F.col("part") / BLOCK).cast("string")
        bits = movements.groupBy(number.alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("transaction_id")).alias("ids"))
        table_write(bits, f"{self.root}/delivered/{name}")
        bits = self.spark.read.schema(SEEN).parquet(f"{self.root}/delivered/{name}")
        blocks = [row[0] for row in bits.select(block).distinct().toLocalIterator()]
        known = self._parts({b: seen[b] for b in blocks if b in seen}, SEEN)

        # Copies of a movement are equal, so any of them counts.
        once = movements.groupBy("transaction_id").agg(*[F.first(c).alias(c) for c in (*PAIR, "quantity_change")])
        fresh = once.withColumn("part", number).join(known, "part", "left").filter(~_has(F.col("ids"), position))
        table_write(fresh.groupBy(*PAIR).agg(F.sum("quantity_change").cast("bigint").alias("change")), f"{self.root}/changes/{name}")
        changes = self.spark.read.schema("product_id bigint, store_id bigint, change bigint").parquet(f"{self.root}/changes/{name}")

        if commit:
            buckets = commit.buckets
        else:
            buckets = 1 + (changes.count() + (self.opening.count() if self.opening is not None else 0)) // BUCKET
        bucket = F.pmod(F.xxhash64(*PAIR), F.lit(buckets)).cast("string")
        if commit or self.opening is None:
            touched = [row[0] for row in changes.select(bucket).distinct().toLocalIterator()]
            before = self._parts({b: balances[b] for b in touched if b in balances}, BALANCES)
        else:
            before = self.opening.select(*PAIR, "quantity_on_hand", "last_updated")
            touched = [row[0] for row in before.select(*PAIR).unionByName(changes.select(*PAIR)).select(bucket).distinct().toLocalIterator()]
        rows = before.join(changes, PAIR, "full").select(
            *PAIR, (F.coalesce(F.col("quantity_on_hand").cast("bigint"), F.lit(0)) + F.coalesce("change", F.lit(0))).alias("quantity_on_hand"),
            F.when(F.col("change").isNotNull(), F.localtimestamp()).otherwise(F.col("last_updated")).alias("last_updated"))
        self._store(self.derive(rows), bucket, f"balances/{name}")
        self._store(known.unionByName(bits).groupBy("part").agg(F.bitmap_or_agg("ids").alias("ids")), block, f"seen/{name}")
        balances |= {b: f"balances/{name}" for b in touched}
        seen |= {b: f"seen/{name}" for b in blocks}
        done = self.spark.createDataFrame([(batch, buckets, balances, seen)], COMMITS)
        done.coalesce(1).write.mode("append").json(f"{self.root}/{COMMIT_LOG}")

    def follow(self, movements: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        """Apply a ledger stream: all that is there now, or for ever every ``processing_time``."""
        stream = movements.writeStream.foreachBatch(self.apply).option("checkpointLocation", checkpoint)
        when = {"processingTime": processing_time} if processing_time else {"availableNow": True}
        return stream.trigger(**when).start()


def alert_table(spark: SparkSession, root: str, products: DataFrame, stores: DataFrame, threshold: int = 2000) -> StockTable:
    """Ledger balances with a ``stock_status`` where they are under ``threshold``.

    Pairs at the threshold or above, or without a product or store row, have none.
    """
    def banded(rows: DataFrame) -> DataFrame:
        known = rows.join(products.select("product_id", F.lit(True).alias("_product")), "product_id", "left").join(
            stores.select("store_id", F.lit(True).alias("_store")), "store_id", "left")
        listed = F.col("_product") & F.col("_store") & (F.col("quantity_on_hand") < threshold)
        return known.withColumn("stock_status", F.when(listed, _band(F.col("quantity_on_hand"), ALL_STORE_BANDS))).drop("_product", "_store")

    return StockTable(spark, root, derive=banded, fields=ALERTS)


def low_stock_list(table: StockTable) -> DataFrame:
    """The pairs that have a status in an alert table."""
    return table.read().filter("stock_status IS NOT NULL").select(
        "store_id", "product_id", F.col("quantity_on_hand").alias("current_stock"), "stock_status")
