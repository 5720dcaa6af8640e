"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, location) and
returns a DataFrame that is written as Parquet and read again as the next one's
``docs``. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import mixing, packing, quality, repeats, simhash
from shelfwise.llm.tokenizer import default_tokenizer
from shelfwise.sources.raw import table_path
from shelfwise.sources.sinks import run_dir, table_write


def good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without long passages that occur elsewhere too; those left empty go."""
    return repeats.clean_texts(docs)


def mixed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a training sequence."""
    return packing.pack(packing.token_pieces(docs, default_tokenizer(), with_ids=True))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents table; every stage's result is kept in the shared folder."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(location, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        table_write(stage(spark, docs, location), f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
