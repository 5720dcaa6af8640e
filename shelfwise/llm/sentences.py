"""Removing passages that repeat across documents, sentence by sentence.

Runs of consecutive sentences are hashed: every three, and the shortest runs with
enough words from and up to every sentence, so that one long sentence is a passage
too. Runs found more than once in the corpus are joined back to the documents, and
each sentence inside a run that is not the run's first occurrence is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.bitmaps import bitmap, held
from shelfwise.sources.sinks import run_dir

#: A sentence ends after closing punctuation that white space follows, after full-width
#: punctuation, which needs none, or at a line's end.
SENTENCE = re.compile(r"[^\s].*?(?:[.!?…؟۔।॥။።។](?=\s)|[。！？｡]+[」』”’）]*|$)", re.MULTILINE)
#: Letters of scripts that put no spaces between words (Thai to Burmese, Khmer, kana, Han).
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
RUN = 3
#: Runs with fewer words are too common to count as a passage.
MIN_WORDS = 12
#: Words that make a passage of any number of sentences, even one.
ENOUGH_WORDS = 25


def sentence_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every sentence; white space between sentences belongs to none."""
    return [m.span() for m in SENTENCE.finditer(text)]


def passage_runs(sizes: list[int], run: int = RUN, min_words: int = MIN_WORDS, enough: int = ENOUGH_WORDS) -> list[tuple[int, int]]:
    """(first sentence, sentences) of the runs to compare, from the words in each sentence.

    These are the runs of ``run`` sentences with ``min_words``, a shorter text as a
    whole, and from and up to every sentence the shortest run with ``enough`` words.
    Together they cover every sentence of any stretch with ``enough`` words. Runs
    whose sentences the first kind covers anyway are left out.
    """
    count = len(sizes)
    whole = {(0, count)} if 0 < count < run and sum(sizes) >= min_words else set()
    upto = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    full = upto[run:] - upto[:-run] >= min_words if count >= run else np.zeros(0, bool)
    missing = np.concatenate([[0], np.cumsum(~full)])
    ends = np.searchsorted(upto, upto[:-1] + enough)
    starts = np.searchsorted(upto, upto[1:] - enough, "right") - 1
    pairs = [(i, end) for i, end in enumerate(ends.tolist()) if end <= count]
    pairs += [(start, i + 1) for i, start in enumerate(starts.tolist()) if start >= 0]
    extra = {(a, b - a) for a, b in pairs if b - a < run or missing[b - run + 1] > missing[a]}
    return sorted(whole | extra | {(i, run) for i in np.flatnonzero(full).tolist()})


def run_hashes(text: str, run: int = RUN, min_words: int = MIN_WORDS,
               enough: int = ENOUGH_WORDS) -> Iterator[tuple[int, int, int, int]]:
    """(first sentence, sentences, two 64-bit hashes) of every run in ``passage_runs``.

    Sentences are compared by their words, so spacing does not matter. Two letters
    of a script without spaces count as a word.
    """
    sentences = [text[a:b].split() for a, b in sentence_spans(text)]
    sizes = list(map(len, sentences))
    joined = list(map(" ".join, sentences))
    if UNSPACED.search(text):
        sizes = [n + len(UNSPACED.findall(words)) // 2 for n, words in zip(sizes, joined)]
    for i, n in passage_runs(sizes, run, min_words, enough):
        digest = xxhash.xxh3_128_digest("\n".join(joined[i : i + n]).encode("utf-8", "surrogatepass"))
        yield i, n, int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def without_sentences(text: str, removed: set[int]) -> str:
    """The text without the given sentences and the white space that follows them."""
    spans = sentence_spans(text)
    ends = [a for a, _ in spans[1:]] + [len(text)]
    kept = [text[: spans[0][0]]] if spans else [text]
    return "".join(kept + [text[a:end] for i, ((a, _), end) in enumerate(zip(spans, ends)) if i not in removed])


def remove_repeated_passages(documents: DataFrame, run: int = RUN, min_words: int = MIN_WORDS,
                             enough: int = ENOUGH_WORDS) -> DataFrame:
    """Drop sentences that a non-first repeated run covers.

    Every repeated stretch of whole sentences with ``enough`` words goes, whatever
    their number, and so do ``run`` sentences, or a whole text of fewer, with
    ``min_words``. Parts of a sentence are not compared.

    Returns one row per input row: doc_id, ``text`` without the sentences,
    ``n_sentences`` and ``n_removed``. The first occurrence is the one with the
    smallest doc_id, then the earliest in the text; of different texts under one id
    only one counts as the first. Null texts stay null with
    counts of 0. Rows
    with a null doc_id are documents of their own that come after all others. Rows that
    repeat a doc_id and text count as one document, so such copies all stay.

    Runs are stored once. Their first hashes alone show which can repeat; only those
    runs are then compared and joined back with their positions. A run that occurs in
    very many documents is reduced to one row before the shuffle, and the join
    back to its occurrences can be split.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "passages")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, digest, text in zip(batch["key"], batch["digest"], batch["text"]):
                seen = set()
                for at, size, high, low in run_hashes(text or "", run, min_words, enough):
                    rows.append((key, digest, at, size, high, low, (high, low) in seen))
                    seen.add((high, low))
            yield pd.DataFrame(rows, columns=["key", "digest", "at", "size", "high", "low", "again"])

    # The digest tells rows with one id but different texts apart. A null id sorts after all
    # others; such rows get a number as digest, stored so that it stays the same.
    named = documents.filter("doc_id IS NOT NULL").select("doc_id", "text", F.col("doc_id").alias("key"), F.xxhash64("text").alias("digest"))
    nameless = documents.filter("doc_id IS NULL").select(
        "doc_id", "text", F.lit((1 << 63) - 1).alias("key"), F.monotonically_increasing_id().alias("digest")).checkpoint()
    keyed = named.unionByName(nameless)
    fields = "key bigint, digest bigint, at int, size int, high bigint, low bigint, again boolean"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(fields).parquet(f"{folder}/{name}")

    every = stored(keyed.select("key", "digest", "text").mapInPandas(hashed, fields), "runs")
    twice = bitmap(every.groupBy("high").count().filter("count > 1"), F.col("high"))

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[held(twice, batch["high"].to_numpy())]

    runs = stored(every.mapInPandas(likely, fields), "likely")
    repeated = (
        runs.groupBy("high", "low").agg(F.min(F.struct("key", "digest")).alias("first"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").select("high", "low", "first"))
    removed = (
        runs.join(repeated, ["high", "low"]).filter(F.col("again") | (F.struct("key", "digest") > F.col("first")))
        .groupBy("key", "digest").agg(F.collect_list("at").alias("starts"), F.collect_list("size").alias("sizes")))

    @F.pandas_udf("text string, n_sentences int, n_removed int")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, size in zip(texts, starts, sizes):
            gone = {i + k for i, n in zip(first, size) for k in range(n)} if first is not None else set()
            count = len(sentence_spans(text)) if text else 0
            rows.append((without_sentences(text, gone) if gone else text, count, len(gone)))
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])

    return (
        keyed.join(removed, ["key", "digest"], "left")
        .select("doc_id", cut("text", "starts", "sizes").alias("c")).select("doc_id", "c.*")
    )
