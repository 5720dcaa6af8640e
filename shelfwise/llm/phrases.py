"""Phrases whose words stand together far more often than their parts suggest.

Words become 64-bit ids, and a phrase the row of its words' ids. An invertible
permutation spreads these rows evenly: the upper bits of the result are the
quotient, which says where in a counting filter the phrase belongs, and the rest is
kept in full as the remainder, so counts are exact and the words can be recovered.
Tasks build one sorted filter per shard of text, cut at common quotients, and equal
ranges are merged across shards.

Lengths are counted one after the other. A phrase can only be frequent if the two
phrases one word shorter inside it are, so a fixed-size bitmap of frequent quotients
keeps most longer phrases from being counted at all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.bitmaps import bitmap, held
from shelfwise.sources.sinks import run_dir

#: Bytes at which pieces end; no phrase runs across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z and turns every break into a byte that UTF-8 never holds.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + BREAKS, bytes(range(97, 123)) + b"\xff" * len(BREAKS))
#: Words per shard, and words that share one range of quotients when shards are merged.
SHARD, RANGE = 1 << 21, 1 << 20
#: Parts of a language whose phrases are ranked apart first.
PARTS = 256
#: Bytes of a text that are split into words at a time.
BLOCK = 1 << 20
FACTORS = [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9]


def tokens(data: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text in blocks, with ``b"\\xff"`` between its pieces."""
    data, at = data.translate(PLAIN), 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        yield data[at:end].replace(b"\xff", b" \xff ").split()
        at = end


class WordIds(dict):
    """Ids of one language's words: ``xxhash64(salt, lang, word)`` as Spark computes it; a break has id 0."""

    def __init__(self, lang: str, salt: str):
        super().__init__({b"\xff": 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), xxhash.xxh64_intdigest(salt.encode(), 42))

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
            self[b"\xff"] = 0
        found = self[word] = xxhash.xxh64_intdigest(word, self.seed)
        return found


def permute(grams: np.ndarray) -> np.ndarray:
    """Rows of word ids with the first column replaced by a mix of all; see ``restore``."""
    mixed = grams[:, 0].copy()
    for column in range(1, grams.shape[1]):
        mixed += _mix(grams[:, column] + np.uint64(column))
    return np.column_stack([_mix(mixed), grams[:, 1:]])


def restore(rows: np.ndarray) -> np.ndarray:
    """The word ids that ``permute`` made the rows from."""
    first = rows[:, 0]
    for factor in reversed(FACTORS):
        first = first ^ (first >> np.uint64(32))
        first = first * np.uint64(pow(factor, -1, 1 << 64))
    for column in range(1, rows.shape[1]):
        first = first - _mix(rows[:, column] + np.uint64(column))
    return np.column_stack([first, rows[:, 1:]])


def _mix(values: np.ndarray) -> np.ndarray:
    for factor in FACTORS:
        values = values * np.uint64(factor)
        values = values ^ (values >> np.uint64(32))
    return values


def merged(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in the order of their quotients, with the sums of their counts."""
    if not len(rows):
        return rows, counts
    order = np.argsort(rows[:, 0])
    new = (np.diff(rows[order], axis=0) != 0).any(axis=1)
    if (new & (np.diff(rows[order, 0]) == 0)).any():  # equal first columns only: sort by all
        order = np.lexsort(rows.T[::-1])
        new = (np.diff(rows[order], axis=0) != 0).any(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], new]))
    return rows[order[starts]], np.add.reduceat(counts[order], starts)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = {}

    def flush() -> pd.DataFrame:
        rows = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word != b"\xff"]
        counts.clear()
        return pd.DataFrame(rows, columns=["lang", "word", "n"])

    for batch in batches:
        for lang, data in zip(batch["lang"], batch["data"]):
            words = counts.setdefault(lang, Counter())
            for block in tokens(data):
                words.update(block)
                if len(words) > 500_000:
                    yield flush()
                    words = counts.setdefault(lang, Counter())
        if sum(map(len, counts.values())) > 500_000:
            yield flush()
    yield flush()


def _count_grams(length: int, ranges: int, salt: str, frequent: np.ndarray | None):
    """Filters of the phrases of ``length`` words in shards of text, one row per range of quotients."""
    def flush(ids: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        words = np.concatenate(ids)
        grams = np.lib.stride_tricks.sliding_window_view(words, length) if len(words) >= length else np.zeros((0, length), np.uint64)
        good = (grams != 0).all(axis=1)
        if frequent is not None and len(grams):
            known = held(frequent, permute(np.lib.stride_tricks.sliding_window_view(words, length - 1))[:, 0])
            good &= known[:-1] & known[1:]
        rows, counts = merged(permute(grams[good]), np.ones(good.sum(), np.int64))
        place = (rows[:, 0] >> np.uint64(32)).astype(np.int64) * ranges >> 32
        edges = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
        for start, end in zip(edges[:-1], edges[1:]):
            yield pd.DataFrame({"range": place[start], "rows": [rows[start:end].T.tobytes()], "counts": [counts[start:end].tobytes()]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, WordIds] = {}
        ids, size = [], 0
        for batch in batches:
            for lang, data in zip(batch["lang"], batch["data"]):
                if lang not in known:
                    if len(known) > 100:
                        known.clear()
                    known[lang] = WordIds(lang, salt)
                for block in tokens(data):
                    ids.append(np.fromiter(map(known[lang].__getitem__, block), np.uint64, len(block)))
                    size += len(block)
                ids.append(np.zeros(1, np.uint64))
                size += 1
                if size >= SHARD:
                    yield from flush(ids)
                    ids, size = [], 0
        if ids:
            yield from flush(ids)

    return count


def _merge_filters(length: int, least: int):
    """Phrases with ``least`` occurrences or more, from the filters of one range of quotients."""
    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        rows = np.concatenate([np.frombuffer(r, np.uint64).reshape(length, -1) for r in filters["rows"]], axis=1).T
        rows, counts = merged(rows, np.frombuffer(b"".join(filters["counts"]), np.int64))
        often = counts >= least
        return pd.DataFrame({"quotient": rows[often, 0].view(np.int64),
                             "ids": pd.Series(list(restore(rows[often]).view(np.int64)), dtype=object), "a": counts[often]})

    return merge


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int | None = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words that belong together most, per language.

    Returns lang, rank (from 1), phrase (its words joined by spaces), ``a`` (its
    occurrences), ``l`` and ``r`` (those of its two parts), ``n`` (all words of the
    language) and score = floor(1000000 * a * a / (l * r)), for the cut into two parts
    with the lowest score (the earliest of equals). Phrases need ``least``
    occurrences. One that lies inside a longer such phrase with at least ``covered``
    percent as many goes. ``top`` limits the rows per language; None returns all.

    Texts are lower-cased (A-Z only) and cut at punctuation marks and line ends;
    words are what spaces and tabs part. A null language counts as ``und``. Null and
    empty texts hold no words, repeated rows count each time, and an empty table
    gives no rows. Only the columns text and lang are read.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "phrases")
    texts = documents.filter("text IS NOT NULL").select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("data"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    words = stored(texts.mapInPandas(_count_words, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    size = totals.agg(F.sum("n")).first()[0] or 0
    ranges = -(-size // RANGE) or 1
    salt, word_id = "", lambda salt: F.xxhash64(F.lit(salt), "lang", "word")
    # Ids must tell all words apart; another salt gives other ids.
    while not words.groupBy(word_id(salt).alias("id")).count().filter("count > 1 OR id = 0").isEmpty():
        salt += "+"

    named = words.filter(F.col("n") >= least).select(word_id(salt).alias("id"), "lang", F.col("word").cast("string").alias("word"), "n")
    levels, frequent = [named.select(F.array("id").alias("ids"), F.col("n").alias("a"))], None
    for length in range(2, longest + 1):
        filters = texts.mapInPandas(_count_grams(length, ranges, salt, frequent), "range int, rows binary, counts binary")
        phrases = stored(filters.groupBy("range").applyInPandas(_merge_filters(length, least), "quotient bigint, ids array<bigint>, a bigint"), f"length{length}")
        levels.append(phrases.select("ids", "a"))
        if length < longest:
            frequent = bitmap(phrases, F.col("quotient"))

    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    candidates = counts.filter(F.size("ids") > 1)
    # Every phrase inside a longer one, with the occurrences of the most frequent of these.
    inner = candidates.filter(F.size("ids") > 2).select("a", "ids", F.explode(F.sequence(F.lit(2), F.size("ids") - 1)).alias("size")).select(
        "a", "ids", "size", F.explode(F.sequence(F.lit(1), F.size("ids") - F.col("size") + 1)).alias("at"))
    longer = inner.groupBy(F.expr("slice(ids, at, size)").alias("ids")).agg(F.max("a").alias("longer"))
    kept = candidates.join(longer, "ids", "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")).select(
        "ids", "a", "k", F.expr("slice(ids, 1, k)").alias("left"), F.expr("slice(ids, k + 1, size(ids))").alias("right"))
    part = lambda side, name: counts.select(F.col("ids").alias(side), F.col("a").alias(name))
    exact = "CAST(1000000 AS DECIMAL(38,0)) * CAST(a AS DECIMAL(16,0)) * CAST(a AS DECIMAL(16,0)) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))"
    scored = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right").groupBy("ids").agg(
        F.min(F.struct(F.expr(exact).alias("score"), "k", "a", "l", "r")).alias("cut"))

    spelled = scored.select("ids", "cut", F.posexplode("ids").alias("at", "id")).join(named.drop("n"), "id").groupBy("ids").agg(
        F.first("cut").alias("cut"), F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    found = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), "cut.*")
    rank = lambda *groups: F.row_number().over(Window.partitionBy("lang", *groups).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    if top is not None:
        # The best of every part of a language come first, so that no task ranks all its phrases.
        found = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
        found = found.withColumn("rank", rank("part")).filter(F.col("rank") <= top)
    ranked = found.withColumn("rank", rank())
    if top is not None:
        ranked = ranked.filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
