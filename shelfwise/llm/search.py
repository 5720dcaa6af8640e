"""Ranked word search of many queries over a whole corpus.

Every document is read once for the queries' words, which gives a small table of
postings and the corpus statistics. Tasks then search shards of documents: a
shard's postings lie in one list per word, highest impact first, and are read from
the top. What has been read bounds each document's score from below, and the impact
at which each list stands bounds it from above. Reading goes on until no other
document can enter the best ones or tie with them and their scores are complete; the
best of all shards are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.sinks import run_dir

#: Keeps digits, lower-cased letters and all bytes of characters beyond ASCII; everything else parts words.
LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of a text that are split into words at a time, and bytes of queries searched together.
BLOCK, QUERIES = 1 << 20, 8 << 20
#: Postings per shard.
SHARD = 1 << 21
#: Postings read from each list at first; every further round doubles them.
DEPTH = 256
NO_ID = (1 << 63) - 1


def terms(data: bytes) -> Iterator[list[bytes]]:
    """A text's words in order, in blocks."""
    data, at = data.translate(LETTERS), 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def _read_postings(numbers: dict[bytes, int]):
    """Each document's length and the wanted words in it, as numbers and frequencies."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, data in zip(batch["key"], batch["data"]):
                counts = Counter()
                for block in terms(data):
                    counts.update(block)
                found = [(numbers[word], n) for word, n in counts.items() if word in numbers]
                pairs = np.array(found, np.int32).reshape(-1, 2)
                if counts:
                    rows.append((key, counts.total(), pairs[:, 0].tobytes(), pairs[:, 1].tobytes()))
            yield pd.DataFrame(rows, columns=["key", "size", "terms", "times"])

    return read


def _count_documents(count: int):
    """How many documents hold each word."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(count, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=count)
        found = np.flatnonzero(held)
        yield pd.DataFrame({"term": found.astype(np.int32), "documents": held[found]})

    return read


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all stretches that begin at ``starts``, joined."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def best_documents(starts: np.ndarray, sizes: np.ndarray, weights: np.ndarray, document: np.ndarray, impact: np.ndarray,
                   count: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """(documents, scores) that include the ``best`` highest sums of weighted impacts and all ties with the last.

    ``document`` and ``impact`` are postings; the list of each word is the stretch of
    ``sizes`` postings from ``starts`` on, in descending order of impact.
    """
    low, read, depth = np.zeros(count, np.int64), np.zeros_like(sizes), DEPTH
    contends = np.ones(count, bool)
    while count > 4 * best:
        upto = np.minimum(sizes, depth)
        at = _places(starts + read, upto - read)
        np.add.at(low, document[at], impact[at] * np.repeat(weights, upto - read))
        read, depth = upto, depth * 2
        more = read < sizes
        if not more.any():
            break
        # A word not yet met in a document adds no more than what its list gives next.
        bound = weights[more] * impact[(starts + read)[more]]
        met = np.zeros(count, np.int64)
        np.add.at(met, document[_places(starts[more], read[more])], np.repeat(bound, read[more]))
        least = np.partition(low, count - best)[count - best]
        contends = low + bound.sum() - met >= max(least, 1)
        if contends.sum() <= 4 * best:
            break
    # What is left of the lists completes the scores of the documents still in question.
    at = _places(starts + read, sizes - read)
    left = contends[document[at]]
    np.add.at(low, document[at[left]], (impact[at] * np.repeat(weights, sizes - read))[left])
    found = np.flatnonzero(contends & (low > 0))
    if len(found) > best:
        found = found[low[found] >= np.partition(low[found], len(found) - best)[len(found) - best]]
    return found, low[found]


def _search(queries: list[np.ndarray], weights: np.ndarray, documents: int, occurrences: int, best: int):
    """The best documents of every query in each shard."""
    def flush(rows: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = pd.concat(rows)
        term = np.frombuffer(b"".join(shard["terms"]), np.int32)
        times = np.frombuffer(b"".join(shard["times"]), np.int32).astype(np.int64)
        document = np.repeat(np.arange(len(shard)), shard["terms"].str.len() // 4)
        length = np.array([50 + 50 * n * documents // occurrences for n in shard["size"].tolist()], np.int64)
        impact = 1_000_000_000 * times // (1000 * times + 20 * length[document])
        order = np.lexsort((-impact, term))
        edges = np.searchsorted(term[order], np.arange(len(weights) + 1))
        document, impact, ids = document[order], impact[order], shard["key"].to_numpy()
        for number, wanted in enumerate(queries):
            found, score = best_documents(edges[wanted], edges[wanted + 1] - edges[wanted], weights[wanted], document, impact, len(shard), best)
            first = np.lexsort((ids[found], -score))[:best]
            yield pd.DataFrame({"query": np.int32(number), "key": ids[found[first]], "score": score[first]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, held = [], 0
        for batch in batches if queries else ():
            for at in range(0, len(batch), 1000):
                rows.append(batch.iloc[at : at + 1000])
                held += rows[-1]["terms"].str.len().sum() // 4
                if held >= SHARD:
                    yield pd.concat(flush(rows))
                    rows, held = [], 0
        if sum(map(len, rows)):
            yield pd.concat(flush(rows))

    return search


def rank_documents(documents: DataFrame, queries: DataFrame, best: int = 50, key: str = "doc_id", query: str = "item_id") -> DataFrame:
    """The ``best`` documents for every query: (query, rank, key, score), scores above 0 only.

    Words are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are
    lower-cased. A word weighs floor(1000 * ln((2N + 2) / (2d + 1))), with N the
    documents that hold any word and d those that hold this one. Each of a query's
    different words adds weight * (10^9 * f div (1000 * f + 20 * m)), where f is its
    frequency in the document and m = 50 + 50 * n * N div L sets the document's length n
    against all lengths L. Equal scores rank by key.

    Null and empty texts hold no words. Rows of ``queries`` with one id are one query
    with the words of all; a query without words found anywhere has no rows. Repeated
    rows of ``documents`` are documents of their own, and a null key ranks after others.
    Empty tables give no rows. Only the id columns and ``text`` are read.

    Queries are searched together up to ``QUERIES`` bytes of text; more of them go in
    several passes over the documents.
    """
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUERIES) or 1
    part = F.pmod(F.xxhash64(query), F.lit(passes))
    found = [_rank(documents, queries.filter(part == i), best, key, query) for i in range(passes)]
    every = found[0]
    for one in found[1:]:
        every = every.unionByName(one)
    return every


def _rank(documents: DataFrame, queries: DataFrame, best: int, key: str, query: str) -> DataFrame:
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "search")
    wanted: dict[object, set[bytes]] = {}
    for row in queries.filter("text IS NOT NULL").select(query, F.col("text").cast("binary").alias("data")).toLocalIterator():
        wanted.setdefault(row[0], set()).update(*terms(bytes(row[1])))
    words = sorted(set().union(*wanted.values()))
    numbers = {word: i for i, word in enumerate(words)}
    texts = documents.filter("text IS NOT NULL").select(F.coalesce(key, F.lit(NO_ID)).cast("bigint").alias("key"), F.col("text").cast("binary").alias("data"))
    postings = texts.mapInPandas(_read_postings(numbers), "key bigint, size bigint, terms binary, times binary")
    postings.write.option("compression", "zstd").parquet(f"{folder}/postings")
    postings = spark.read.schema(postings.schema).parquet(f"{folder}/postings")
    count, occurrences = postings.agg(F.count(F.lit(1)), F.sum("size")).first()
    weights = np.zeros(len(words), np.int64)
    held = postings.select("terms").mapInPandas(_count_documents(len(words)), "term int, documents bigint")
    for term, having in held.groupBy("term").agg(F.sum("documents")).toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * having + 1)))
    lists = [np.array(sorted(numbers[word] for word in found), np.int64) for found in wanted.values()]
    lists = [found[weights[found] > 0] for found in lists]
    hits = postings.mapInPandas(_search(lists, weights, count, occurrences, best), "query int, key bigint, score bigint")
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))).filter(F.col("rank") <= best)
    names = spark.createDataFrame(list(enumerate(wanted)), f"query int, name {queries.schema[query].dataType.simpleString()}")
    return ranked.join(names, "query").select(
        F.col("name").alias(query), "rank", F.when(F.col("key") != NO_ID, F.col("key")).alias(key), "score")
