"""Entry points: each reads its table under a folder and returns the operation's full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import html_text, lengths, mixing, packing, phrases, quality, repeats, search, sentences, simhash, urls, vectors
from shelfwise.llm.tokenizer import default_tokenizer
from shelfwise.sources.raw import table_path

#: Hosts and folders that the page corpus allows or leaves out.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, location, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_length_totals(spark: SparkSession, location: str) -> DataFrame:
    """Documents and tokens that every context limit keeps."""
    return lengths.context_totals(lengths.length_histogram(_table(spark, location, "documents"), default_tokenizer()))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, location, "pages"), rules)


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """The words that the mix takes from every document."""
    mix = mixing.mix_sources(_table(spark, location, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Every document's measurements, failure bits and verdicts."""
    entries = quality.ledger(_table(spark, location, "documents").select("doc_id", "text"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.rejected("base").alias("base_failed"), (~quality.rejected()).alias("kept"), "failed")


def passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """Every document without the sentences of repeated passages."""
    return sentences.remove_repeated_passages(_table(spark, location, "documents"))


def repeated_bytes(spark: SparkSession, location: str) -> DataFrame:
    """What the removal of repeated 200-byte strings takes from every document, with the digest of the rest."""
    left = repeats.remove_repeats(_table(spark, location, "documents").select("doc_id", "text"))
    return left.select("doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Every vector's number of links and group; one vector of each group is kept."""
    groups = vectors.near_duplicates(_table(spark, location, "embeddings"))
    return groups.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    return packing.pack(packing.token_pieces(_table(spark, location, "documents"), default_tokenizer()))


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 phrases of every language whose words belong together most."""
    return phrases.collocations(_table(spark, location, "documents"))


def benchmark_search(spark: SparkSession, location: str) -> DataFrame:
    """The 50 documents that best match every benchmark item, to see what of it the corpus holds."""
    return search.rank_documents(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    found = html_text.extract_text(_table(spark, location, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
