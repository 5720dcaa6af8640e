"""Reading the raw retail tables.

``RetailTables`` is the bundle most operators take: one lazily read DataFrame per
raw table, each under its declared schema. Feeds that replay rows
(``REPLAYED_TABLES``) are exposed with the replays collapsed, which is what every
analysis counts; ``raw`` gives the table exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.sources.schemas import RAW_SCHEMAS, REPLAYED_TABLES, key_column


def table_path(location: str, table: str, fmt: str = "parquet") -> str:
    """Path of one table under a location: ``<location>/<table>.<fmt>``."""
    return f"{location.rstrip('/')}/{table}.{fmt}"


def table_scan(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table under its declared schema.

    The schema is given, never inferred, so a column that a file lacks reads as
    NULL and a job's output types never drift. Filters and projections applied
    later are pushed into the scan by Catalyst.
    """
    return spark.read.schema(RAW_SCHEMAS[table]).format(fmt).load(table_path(location, table, fmt))


def collapse_replays(df: DataFrame, table: str) -> DataFrame:
    """Keep one copy of each replayed row.

    Replayed rows are exact copies sharing the table's id, so de-duplicating on
    the id equals de-duplicating whole rows. The aggregate runs map-side first,
    so copies collapse inside each input split before anything is shuffled: even
    if one row were replayed into a third of the table, no task would receive
    more than one copy per split. The shuffle is then on the (unique) id, which
    spreads rows evenly.
    """
    if table not in REPLAYED_TABLES:
        return df
    key = key_column(table)
    # Copies are equal in every column, so text columns can join the keys: the
    # other columns then ride along as fixed-width aggregation buffers, and the
    # de-duplication stays a hash aggregate instead of sorting every partition.
    keys = [key] + [f.name for f in RAW_SCHEMAS[table].fields
                    if isinstance(f.dataType, StringType) and f.name != key]
    # The id is never NULL; saying so keeps every use of this table the same
    # plan (joins would otherwise add the check to some uses only), so Spark can
    # reuse one shuffle for all of them.
    return df.filter(F.col(key).isNotNull()).dropDuplicates(keys)


class RetailTables:
    """The twelve raw retail tables at one location, read lazily."""

    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet"):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self._raw: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "RetailTables":
        """A bundle over DataFrames the caller already has (JDBC, streams, tests)."""
        bundle = cls(spark, location="")
        bundle._raw.update(frames)
        return bundle

    def raw(self, table: str) -> DataFrame:
        """The table as delivered, replays included."""
        if table not in self._raw:
            self._raw[table] = table_scan(self.spark, self.location, table, self.fmt)
        return self._raw[table]

    def table(self, table: str) -> DataFrame:
        """The table with replayed copies counted once."""
        if table not in self._clean:
            self._clean[table] = collapse_replays(self.raw(table), table)
        return self._clean[table]

    def matching(self, table: str, condition: Column) -> DataFrame:
        """The table's rows that meet ``condition``, replayed copies counted once.

        Copies are equal, so the filter runs before they are collapsed: it reaches
        the scan, and only matching rows are shuffled.
        """
        return self._collapse(self.raw(table).filter(condition), table)

    def _collapse(self, df: DataFrame, table: str) -> DataFrame:
        return collapse_replays(df, table)

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
