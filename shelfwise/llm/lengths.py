"""Token counts of a corpus for every context limit, from one length histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tokenizer import token_ids
from shelfwise.sources.sinks import shared_dir

#: Lengths per block when summing from the longest down.
BLOCK = 1024


def token_counts(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column under the tokenizer file; 0 for null."""

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(token_ids(tokenizer, t)) if t else 0 for t in texts], dtype="int64")

    return count(text)


def length_histogram(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Exact histogram (length, documents) of encoded lengths; null texts have length 0."""
    return documents.select(token_counts(F.col("text"), tokenizer).alias("length")).groupBy("length").agg(
        F.count(F.lit(1)).alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, one row per length that occurs, taken as the limit.

    Columns: length; documents of that length; ``documents_at_least`` and
    ``tokens_at_least`` over all documents as long or longer; ``quantile``, the
    share of documents no longer than this; ``tokens_truncated``, the corpus's
    tokens if every document were cut to this length. An empty histogram gives no
    rows. For a limit between two lengths, the next larger row answers:
    ``tokens_truncated - documents_at_least * (length - limit)``.

    Sums run inside blocks of lengths, with the blocks' totals added, so no task
    reads the whole histogram.
    """
    shared_dir(histogram.sparkSession)
    # Read twice below; the checkpoint keeps the texts from being encoded twice.
    rows = histogram.withColumn("block", F.floor(F.col("length") / BLOCK)).withColumn(
        "tokens", F.col("length") * F.col("documents")).checkpoint()
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(Window.partitionBy()).alias("all_docs"), F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    down = Window.partitionBy("block").orderBy(F.desc("length"))
    at_least = F.col("docs_above") + F.sum("documents").over(down)
    tokens_at_least = F.col("tokens_above") + F.sum("tokens").over(down)
    return rows.join(blocks, "block").select(
        "length", "documents", at_least.alias("documents_at_least"), tokens_at_least.alias("tokens_at_least"),
        "all_docs", "all_tokens",
    ).select(
        "length", "documents", "documents_at_least", "tokens_at_least",
        ((F.col("all_docs") - F.col("documents_at_least") + F.col("documents")) / F.col("all_docs")).alias("quantile"),
        (F.col("all_tokens") - F.col("tokens_at_least") + F.col("length") * F.col("documents_at_least")).alias("tokens_truncated"),
    )
