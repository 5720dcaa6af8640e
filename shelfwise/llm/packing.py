"""Packing tokenised documents into as few training sequences as possible.

Documents longer than a sequence are cut; everything else is placed whole. The
placing is a grouping genetic algorithm. A solution is a set of bins, and a child
is made by taking well-filled bins of one parent whole, dropping the other
parent's bins that now hold duplicates, and best-fitting the documents this
displaces. The documents are dealt into blocks of bounded size; on every block
several islands evolve apart and hand each other their best solution in between.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tokenizer import token_ids
from shelfwise.sources.sinks import shared_dir

#: Pieces that one island packs; the expected waste is less than one sequence per block.
BLOCK = 20_000
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 2, 2, 12, 4
#: Texts that a task encodes before it hands their pieces on.
TEXTS_AT_ONCE = 500
PIECES = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Encode every document, add ``end_id``, and cut those longer than ``capacity``.

    Returns one row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers) and,
    with ``with_ids``, those bytes as ``ids``. All pieces but the first are full. A
    null or empty text is one piece that holds only the end.
    """
    schema = pa.schema([*PIECES.items(), *[("ids", pa.binary())] * with_ids])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A batch holds thousands of texts; as Python strings and ids, all at once would take several times its memory.
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(at, TEXTS_AT_ONCE), []
                for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids = np.append(token_ids(tokenizer, text or ""), end_id).astype("<u4")
                    first = len(ids) % capacity or capacity
                    edges = [0, *range(min(first, len(ids)), len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        data = ids[a:b].tobytes()
                        rows.append((doc, piece, a, b - a, zlib.crc32(data), *[data] * with_ids))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), schema.types)], schema=schema)

    columns = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return documents.select("doc_id", "text").mapInArrow(cut, columns + ", ids binary" * with_ids)


def best_fit(items: list[int], lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add items to the bins, longest first, each to the fullest bin that has room, else to a new one."""
    at: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by free room
    rooms = 0  # bit r is set while a bin has room r
    for number, content in enumerate(bins):
        room = capacity - sum(lengths[i] for i in content)
        at[room].append(number)
        rooms |= 1 << room
    for item in sorted(items, key=lambda i: (-lengths[i], i)):
        need = lengths[item]
        enough = rooms >> need
        if enough:
            room = need + (enough & -enough).bit_length() - 1
            number = at[room].pop()
            if not at[room]:
                rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        at[room - need].append(number)
        rooms |= 1 << (room - need)
    return bins


def crossed(a: list[list[int]], b: list[list[int]], lengths: list[int], capacity: int, rng: random.Random) -> list[list[int]]:
    """A child of ``a`` with about half of the well-filled bins of ``b``."""
    fullest = sorted(b, key=lambda content: capacity - sum(lengths[i] for i in content))
    injected = [list(content) for content in fullest[: max(1, len(b) * 3 // 4)] if rng.random() < 0.5]
    taken = {i for content in injected for i in content}
    kept, displaced = injected, []
    for content in a:
        if taken.isdisjoint(content):
            kept.append(list(content))
        else:
            displaced += [i for i in content if i not in taken]
    return best_fit(displaced, lengths, kept, capacity)


def merit(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Smaller is better: fewer bins, then fuller ones (room gathered in few bins)."""
    return len(bins), -sum(sum(lengths[i] for i in content) ** 2 for content in bins)


def evolve(lengths: list[int], elites: list[list[list[int]]], capacity: int, seed: int,
           generations: int = GENERATIONS, population: int = POPULATION) -> list[list[int]]:
    """The best packing found from the given solutions and random ones; ends early at the lower bound."""
    rng = random.Random(seed)
    bound = -(-sum(lengths) // capacity)
    pool = elites or [best_fit(list(range(len(lengths))), lengths, [], capacity)]
    best = min(pool, key=lambda bins: merit(bins, lengths))
    if len(best) <= bound:
        return best
    while len(pool) < population:
        order = rng.sample(range(len(lengths)), len(lengths))
        half = best_fit(order[: len(order) // 2], lengths, [], capacity)
        pool.append(best_fit(order[len(order) // 2 :], lengths, half, capacity))
    for _ in range(generations):
        a, b = rng.sample(pool, 2)
        pool.append(crossed(a, b, lengths, capacity, rng))
        pool.sort(key=lambda bins: merit(bins, lengths))
        pool.pop()
        if len(pool[0]) <= bound:
            break
    return pool[0]


def _island(capacity: int, epoch: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        block, island = int(rows["block"].iloc[0]), int(rows["island"].iloc[0])
        own = rows[rows["origin"] == rows["origin"].min()].sort_values("item")
        items = own["item"].to_numpy()
        elites = []
        if epoch:
            for _, one in rows.groupby("origin"):
                number = np.searchsorted(items, one["item"].to_numpy())
                elites.append([part.tolist() for part in
                               np.split(number[np.argsort(one["bin"], kind="stable")], np.cumsum(np.bincount(one["bin"]))[:-1])])
        lengths = own["length"].tolist()
        best = evolve(lengths, elites, capacity, hash((block, island, epoch)))
        where = np.array([(i, number, at) for number, content in enumerate(best)
                          for i, at in zip(content, np.cumsum([0, *(lengths[i] for i in content)]).tolist())], np.int64)
        value = merit(best, lengths)
        return pd.DataFrame({"block": block, "island": island, "item": items[where[:, 0]], "length": own["length"].to_numpy()[where[:, 0]],
                             "bin": where[:, 1], "offset": where[:, 2], "bins": value[0], "spread": value[1]})

    return run


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place every piece: the columns of ``pieces`` and sequence_id, offset.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; other columns pass
    through (any named sequence_id or offset are replaced), and equal rows are placed
    one by one. Full pieces are sequences of
    their own. No piece is split and the pieces of a sequence leave no gap from
    offset 0. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    shared_dir(spark)
    # The checkpoint fixes the numbers, which a second evaluation could deal differently.
    numbered = pieces.select(F.struct("*").alias("row"), "length", F.monotonically_increasing_id().alias("item")).checkpoint()
    open_ = numbered.filter(F.col("length") < capacity).select("item", F.col("length").cast("bigint"))
    blocks = max(1, -(-open_.count() // BLOCK))
    state = open_.select(
        F.pmod(F.xxhash64("item"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        "item", "length", F.lit(0).cast("bigint").alias("bin")).withColumn("origin", F.col("island"))
    for epoch in range(EPOCHS):
        evolved = state.groupBy("block", "island").applyInPandas(
            _island(capacity, epoch),
            "block bigint, island int, item bigint, length bigint, bin bigint, offset bigint, bins bigint, spread bigint").checkpoint()
        kept = evolved.select("block", "island", "item", "length", "bin", F.col("island").alias("origin"))
        # The best solution of each island also starts the next epoch on its neighbour.
        state = kept.unionByName(kept.withColumn("island", ((F.col("island") + 1) % ISLANDS).cast("int")))
    winner = evolved.groupBy("block").agg(F.min(F.struct("bins", "spread", "island")).alias("w")).select("block", F.col("w.island").alias("island"))
    placed = evolved.join(winner, ["block", "island"]).select(
        "item", (F.col("block") * (1 << 24) + F.col("bin")).alias("sequence_id"), "offset")
    return numbered.join(placed, "item", "left").select(
        *[F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")], F.coalesce("sequence_id", -1 - F.col("item")).alias("sequence_id"), F.coalesce("offset", F.lit(0)).cast("bigint").alias("offset"))
