"""Removing long byte strings that occur more than once in a corpus.

Suffix arrays find repeats in one string; a corpus needs many, built apart. Texts
are therefore cut so that equal strings always meet in the same array. Each
``width``-byte window has an *anchor*, the smallest hash among its short
substrings. Equal windows have equal anchors, and neighbouring windows mostly
share one, so a text falls into pieces of windows with one anchor. Pieces whose
anchor occurs nowhere else hold no repeat and go no further. The others are dealt
out by anchor; each task joins pieces to texts of bounded size, sorts their
suffixes by induced sorting and reads the repeats off the common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.suffix_array import permuted_common_prefixes, suffix_array
from shelfwise.sources.sinks import run_dir

WIDTH = 200
#: Longest piece in windows; longer stretches with one anchor are cut.
LONGEST = 2048
#: Bytes of pieces that one suffix array takes; anchors with more are resolved by window hashes.
ARRAY_BYTES = 1 << 20
#: Bytes at which pieces of several anchors share an array, and windows of a text that are cut into pieces at a time.
SHARD_BYTES, BLOCK = 1 << 18, 1 << 20
#: Texts whose pieces a task holds at a time.
TEXTS_AT_ONCE = 500
#: Parts pieces in an array; occurs nowhere in UTF-8.
SEPARATOR = b"\xff"
NO_ID = (1 << 63) - 1


def _sliding(values: np.ndarray, span: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``span`` consecutive values."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        values = pick(values[:-step], values[step:])
        covered += step
    return values


def anchors(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every ``width``-byte window, and the anchors that a stretch of windows holds more than once.

    The anchor is the smallest hash of the window's substrings a quarter as long.
    """
    size = max(8, width // 32 * 8)
    n = len(data) - size + 1
    octets = np.frombuffer(data, np.uint8)
    words = np.lib.stride_tricks.as_strided(octets, (len(data) - 7, 8), (1, 1)).copy().view(np.uint64)[:, 0]
    hashes = np.zeros(n, np.uint64)
    for at in range(0, size, 8):
        hashes = (hashes ^ words[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    span = width - size + 1
    own = _sliding(hashes, span, np.minimum)
    # A substring is some window's anchor if its hash equals the largest anchor of the windows around it.
    around = np.concatenate([np.zeros(span - 1, np.uint64), own, np.zeros(span - 1, np.uint64)])
    at = np.flatnonzero(_sliding(around, span, np.maximum) == hashes)
    near = (hashes[at[1:]] == hashes[at[:-1]]) & (np.diff(at) <= span)
    return own.view(np.int64), hashes[at[1:][near]].view(np.int64)


def pieces(data: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first window, windows, anchor, whether the anchor occurs again inside) of each piece of a text.

    A text shorter than a window has none.
    """
    if len(data) < width:
        none = np.zeros(0, np.int64)
        return none, none, none, none > 0
    count, found, twice = len(data) - width + 1, [], []
    for first in range(0, count, BLOCK):
        # Neighbouring blocks overlap, so that anchors which recur near a border are seen together.
        own, again = anchors(data[first : first + BLOCK + 5 * width], width)
        found.append(_stretches(own[:BLOCK], first))
        twice.append(again)
    edges, own = (np.concatenate(parts) for parts in zip(*found))
    return edges, np.diff(np.append(edges, count)), own, np.isin(own, np.concatenate(twice))


def _stretches(own: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """(first window, anchor) of each stretch of windows with one anchor."""
    edges = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    if len(own) > LONGEST:
        since = np.arange(len(own)) - np.repeat(edges, np.diff(np.append(edges, len(own))))
        edges = np.flatnonzero(since % LONGEST == 0)
    return edges + start, own[edges]


def _cut_pieces(width: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A batch holds thousands of texts, and the tables of their pieces take more memory than the texts.
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                rows, parts = batch.iloc[first : first + TEXTS_AT_ONCE], []
                for key, digest, data, copies in zip(rows["key"], rows["digest"], rows["data"], rows["copies"]):
                    start, windows, anchor, again = pieces(data or b"", width)
                    if len(start):
                        content = [xxhash.xxh3_64_intdigest(data[a : a + n + width - 1]) for a, n in zip(start.tolist(), windows.tolist())]
                        parts.append(pd.DataFrame({"key": key, "digest": digest, "start": start, "windows": windows,
                                                   "anchor": anchor, "again": again, "copies": copies, "content": np.array(content, np.uint64).view(np.int64)}))
                if parts:
                    yield pd.concat(parts)

    return cut


def _read_pieces(width: int):
    """Rows with the bytes of each wanted piece of a text."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[first : first + TEXTS_AT_ONCE]
                yield pd.DataFrame({
                    "anchor": np.concatenate(rows["anchors"].to_list()), "content": np.concatenate(rows["contents"].to_list()),
                    "twice": np.concatenate(rows["twice"].to_list()),
                    "piece": [data[a : a + n + width - 1] for data, start, windows in zip(rows["data"], rows["starts"], rows["windows"])
                              for a, n in zip(start.tolist(), windows.tolist())]})

    return read


def _hash_windows(width: int):
    """Rows with the hash of every window of the wanted pieces of a text."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for start, windows, anchor, content, twice in zip(row.starts, row.windows, row.anchors, row.contents, row.twice):
                    digests = b"".join(xxhash.xxh3_128_digest(row.data[i : i + width]) for i in range(start, start + windows))
                    halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
                    yield pd.DataFrame({"anchor": anchor, "content": content, "at": np.arange(windows), "times": 1 + bool(twice),
                                        "high": halves[:, 0], "low": halves[:, 1]})

    return read


def repeated_windows(texts: list[bytes], copies: list[bool], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, first, last) of the runs of windows that occur more than once among the texts.

    A text with ``copies`` set stands for two or more equal ones and enters the array twice.
    """
    all_texts = texts + [t for t, more in zip(texts, copies) if more]
    joined = np.frombuffer(SEPARATOR.join(all_texts) + SEPARATOR, np.uint8)
    sizes = np.fromiter(map(len, all_texts), np.int64, len(all_texts)) + 1
    ends = np.cumsum(sizes) - 1
    left = np.repeat(ends, sizes) - np.arange(len(joined))
    before, common = permuted_common_prefixes(joined, suffix_array(joined, width), left)
    found = np.flatnonzero(common >= width)
    repeated = np.zeros(len(joined) + 1, bool)
    repeated[found] = True
    repeated[before[found]] = True
    first = np.flatnonzero(repeated[:-1] & ~np.concatenate([[False], repeated[:-2]]))
    last = np.flatnonzero(repeated[:-1] & ~repeated[1:])
    number = np.searchsorted(ends, first)
    own = number < len(texts)
    start = (ends - sizes + 1)[number]
    return number[own], (first - start)[own], (last - start)[own]


def _sort_shards(width: int):
    """Suffix arrays over pieces that arrive ordered by anchor; an anchor's pieces share one."""
    def flush(rows: list[tuple]) -> pd.DataFrame:
        anchor, content, twice, piece = zip(*rows)
        number, first, last = repeated_windows(list(piece), list(twice), width)
        return pd.DataFrame({"anchor": np.array(anchor)[number], "content": np.array(content)[number], "first": first, "last": last})

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # ``rows`` are whole anchors, ``latest`` the pieces of the one that is being read.
        rows, held, latest, more = [], 0, [], 0
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                if latest and row[0] != latest[0][0]:
                    if rows and held + more > SHARD_BYTES:
                        yield flush(rows)
                        rows, held = [], 0
                    rows.extend(latest)
                    held, latest, more = held + more, [], 0
                latest.append(row)
                more += len(row[3]) * (1 + row[2])
        if rows and held + more > SHARD_BYTES:
            yield flush(rows)
            rows = []
        if rows or latest:
            yield flush(rows + latest)

    return sort


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _wanted(keyed: DataFrame, contents: DataFrame) -> DataFrame:
    """Each text with the pieces to read from it."""
    lists = contents.groupBy("key", "digest").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"),
        F.collect_list("anchor").alias("anchors"), F.collect_list("content").alias("contents"),
        F.collect_list(F.col("n") > 1).alias("twice"))
    # Reading every column here, as the last join does, lets both joins share one shuffle of the texts.
    others = F.struct(*[c for c in keyed.columns if c not in ("key", "digest", "data")], F.lit(0))
    return keyed.join(lists, ["key", "digest"]).select(
        "data", "starts", "windows", "anchors", "contents", "twice", F.length(others.cast("string")).alias("others"))


def _one_of_each(keyed: DataFrame, folder: str) -> DataFrame | None:
    """One row per (key, digest) with ``copies`` (2 for more), or None if no row repeats another's.

    Only rows that repeat are gathered, each at most once per input split.
    """
    same = ["key", "digest"]
    repeating = _stored(keyed.groupBy(same).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(same), f"{folder}/repeating")
    if repeating.isEmpty():
        return None
    texts = keyed.select(*same, "data")
    merged = texts.join(repeating, same, "left_semi").groupBy(same).agg(F.first("data").alias("data"))
    single = texts.join(repeating, same, "left_anti")
    return _stored(single.withColumn("copies", F.lit(1)).unionByName(merged.withColumn("copies", F.lit(2))), f"{folder}/texts")


def repeated_spans(keyed: DataFrame, width: int = WIDTH) -> DataFrame:
    """Runs of repeated windows per text: (key, digest, firsts, lasts).

    ``keyed`` has the texts as ``data`` under (key, digest), and any other columns
    that the caller needs when it joins the result back to it. Rows that repeat a
    (key, digest) are read once and count as two copies. Equal pieces are
    reduced to one that counts twice before any text moves, so neither large
    groups of copies nor a passage in very many documents gathers in one task.
    What remains under one anchor is sorted in one array if it fits; an anchor
    with more than ``ARRAY_BYTES`` of differing pieces (twice that of pieces that repeat) has its windows hashed and
    counted instead, which spreads them over all tasks.
    """
    folder = run_dir(keyed.sparkSession, "repeats")
    merged = _one_of_each(keyed, folder)
    texts = keyed if merged is None else merged
    copies = F.lit(1).alias("copies") if merged is None else F.col("copies")
    cut = _stored(texts.select("key", "digest", "data", copies).mapInPandas(_cut_pieces(width), "key bigint, digest bigint, start int, windows int, anchor bigint, again boolean, copies int, content bigint"),
                  f"{folder}/pieces")
    again = cut.groupBy("anchor").agg(F.sum("copies").alias("n"), F.max("again").alias("again"))
    again = again.filter("n > 1 OR again").select("anchor")
    shared = _stored(cut.drop("again").join(again, "anchor", "left_semi"), f"{folder}/shared")
    contents = shared.groupBy("anchor", "content").agg(
        F.sum("copies").alias("n"), *[F.first(c).alias(c) for c in ("key", "digest", "start", "windows")])
    contents = _stored(contents, f"{folder}/contents")
    large = contents.groupBy("anchor").agg(F.sum((F.col("windows") + width) * F.least(F.col("n"), F.lit(2))).alias("bytes")).filter(F.col("bytes") > ARRAY_BYTES)
    sorted_ = (
        _wanted(texts, contents.join(large, "anchor", "left_anti"))
        .mapInPandas(_read_pieces(width), "anchor bigint, content bigint, twice boolean, piece binary")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInPandas(_sort_shards(width), "anchor bigint, content bigint, first int, last int"))
    hashed = _wanted(texts, contents.join(large, "anchor", "left_semi")).mapInPandas(
        _hash_windows(width), "anchor bigint, content bigint, at int, times int, high bigint, low bigint")
    counted = hashed.groupBy("high", "low").agg(F.sum("times").alias("times")).filter("times > 1").select("high", "low")
    found = sorted_.unionByName(
        hashed.join(counted, ["high", "low"], "left_semi").select("anchor", "content", F.col("at").alias("first"), F.col("at").alias("last")))
    # One row per piece, so the join back gives one row per place where it stands.
    runs = found.groupBy("anchor", "content").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    moved = F.transform("runs", lambda run: F.struct((F.col("start") + run["first"]).alias("first"), (F.col("start") + run["last"]).alias("last")))
    spans = shared.join(runs, ["anchor", "content"]).groupBy("key", "digest").agg(F.flatten(F.collect_list(moved)).alias("runs"))
    spans = spans.select("key", "digest", F.col("runs.first").alias("firsts"), F.col("runs.last").alias("lasts"))
    # Stored, the spans of a text in very many rows can be joined back in several tasks.
    return spans if merged is None else _stored(spans, f"{folder}/spans")


def covered(firsts: np.ndarray, lasts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal byte ranges that runs of windows cover."""
    order = np.argsort(firsts, kind="stable")
    spans: list[tuple[int, int]] = []
    for a, b in zip(firsts[order].tolist(), (lasts[order] + width).tolist()):
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
        else:
            spans.append((a, b))
    return spans


def whole_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans without the parts of UTF-8 characters at their ends."""
    inside = lambda i: i < len(data) and data[i] & 0xC0 == 0x80
    out = []
    for a, b in spans:
        while inside(a):
            a += 1
        while inside(b):
            b -= 1
        if a < b:
            out.append((a, b))
    return out


def remove_repeats(documents: DataFrame, width: int = WIDTH, characters: bool = False) -> DataFrame:
    """Remove every byte that a ``width``-byte string covers which also starts elsewhere in the corpus.

    Returns the columns of ``documents`` other than text, and a struct ``rest``
    with ``kept`` (the remaining bytes, joined), n_bytes, n_removed and n_spans
    (maximal removed ranges). Strings never cross documents, may overlap, and are
    judged on the input, so all copies of a repeat go, the first included. With
    ``characters``, ranges shrink to whole UTF-8 characters and ``kept`` is valid
    text. Null texts count as empty; texts shorter than ``width`` stay whole; rows
    that repeat an id and text are copies of each other. A column named ``rest``
    is replaced. Intermediate tables go to the shared folder.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    # The digest tells rows with one id but different texts apart.
    others = [c for c in documents.columns if c not in ("text", "rest")]
    keyed = documents.select(
        *[F.col(f"`{c}`").alias(f"column{i}") for i, c in enumerate(others)],
        F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), F.xxhash64(data).alias("digest"), data.alias("data"))
    spans = repeated_spans(keyed, width)

    @F.pandas_udf("kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(texts, firsts, lasts):
            ranges = covered(first, last, width) if first is not None else []
            if characters:
                ranges = whole_characters(text, ranges)
            edges = [0, *(x for span in ranges for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((kept, len(text), len(text) - len(kept), len(ranges)))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    # Spark would cut every text again, in further Python processes, for a filter on the result; it never repeats a nondeterministic function.
    once = cut.asNondeterministic()
    return keyed.join(spans, ["key", "digest"], "left").select(
        *[F.col(f"column{i}").alias(c) for i, c in enumerate(others)], once("data", "firsts", "lasts").alias("rest"))


def clean_texts(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``documents`` with repeats removed from their texts, whole characters only.

    ``n_chars``, if there, becomes the new length where something went. Documents of which the removal
    leaves nothing but white space go; texts without repeats stay as they are,
    null and empty ones included.
    """
    left = remove_repeats(documents.withColumn("_null", F.col("text").isNull()), width, characters=True)
    text = F.when(~F.col("_null"), F.decode("rest.kept", "UTF-8"))
    untouched = F.col("rest.n_removed") == 0
    new = {"text": text}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(untouched, F.col("n_chars")).otherwise(F.length(text))
    stays = untouched | (F.trim(F.regexp_replace(text, r"\s+", " ")) != "")
    return left.filter(stays).select(*[
        new[c].cast(documents.schema[c].dataType).alias(c) if c in new else F.col(c) for c in documents.columns])
