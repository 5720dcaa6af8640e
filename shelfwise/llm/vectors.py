"""Near-duplicate embeddings by product quantisation.

A coarse quantiser files every vector in the inverted list of its nearest centre;
what remains after subtracting the centre is coded per subspace. A vector is
compared with the lists it could have neighbours in: a table of distances from it
to every code word gives its distance to each coded vector by look-ups, the coding
error bounds how far that can be off, and the exact cosine decides on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.graph import connected_components
from shelfwise.sources.sinks import shared_dir

#: Vectors that the quantisers are fitted on, at most. Every vector is indexed.
SAMPLE = 20_000
#: Vectors per inverted list aimed at, and lists at most.
LIST, LISTS = 256, 4096
SUBSPACES, WORDS = 8, 256
#: Standard deviations by which a neighbour at the threshold may lie beyond a list's border.
#: With 2.5, about 99.6% of neighbours just at the threshold are found, and nearly all closer ones; with 4, all.
REACH = 2.5
#: Vectors on either side of one comparison task.
BLOCK = 2048


def _centres(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        near = _nearest(points, centres)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    norms = (centres**2).sum(axis=1)
    return np.concatenate([np.argmin(norms - 2 * points[i : i + 1024] @ centres.T, axis=1) for i in range(0, len(points), 1024)])


@dataclass
class Quantiser:
    """Coarse centres (unit vectors), the code words of the residuals' subspaces and how the vectors spread."""

    centres: np.ndarray
    words: np.ndarray  # subspace, word, dimension
    turned: np.ndarray  # the centres times the vectors' covariance, scaled to trace 1
    even: float  # part of the variance along one direction if all that matter had the same

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, seed: int = 0) -> "Quantiser":
        rng = np.random.default_rng(seed)
        centres = _centres(sample, lists, rng)
        centres = centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        rest = (sample - centres[_nearest(sample, centres)]).reshape(len(sample), SUBSPACES, -1)
        words = np.stack([_centres(rest[:, s], WORDS, rng) for s in range(SUBSPACES)])
        mean = sample.mean(axis=0)
        covariance = sample.T @ sample / len(sample) - np.outer(mean, mean)
        total = np.trace(covariance)
        if total < 1e-9:  # all vectors alike: nothing is known about directions
            return cls(centres, words, np.zeros_like(centres), 1.0)
        covariance /= total
        return cls(centres, words, centres @ covariance, float((covariance**2).sum()))

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list, codes, coding error) of unit vectors."""
        near = _nearest(points, self.centres)
        rest = (points - self.centres[near]).reshape(len(points), SUBSPACES, -1)
        codes = np.stack([_nearest(rest[:, s], self.words[s]) for s in range(SUBSPACES)], axis=1)
        decoded = np.stack([self.words[s][codes[:, s]] for s in range(SUBSPACES)], axis=1)
        return near, codes.astype(np.uint8), np.sqrt(((rest - decoded) ** 2).sum(axis=(1, 2)))

    def probes(self, points: np.ndarray, near: np.ndarray, farthest: float, reach: float) -> list[np.ndarray]:
        """Lists with a higher number that may hold vectors within ``farthest`` of each vector.

        Neighbours are taken to differ as the vectors do at large, so the step
        towards another list has a standard deviation that follows from the variance
        along the line between the two centres. Lists whose border is nearer than
        ``reach`` of these count, and none whose border is beyond ``farthest``.
        """
        out = []
        own_spread = (self.turned * self.centres).sum(axis=1)
        for i in range(0, len(points), 512):
            rows, own = points[i : i + 512], near[i : i + 512]
            score = rows @ self.centres.T
            apart = np.sqrt(np.maximum(2 - 2 * self.centres[own] @ self.centres.T, 1e-12))
            border = (score[np.arange(len(rows)), own][:, None] - score) / apart
            part = (own_spread[own][:, None] + own_spread - 2 * self.turned[own] @ self.centres.T) / apart**2
            limit = farthest * np.minimum(1, reach * np.sqrt(np.maximum(part, self.even)))
            close = (border <= limit + 1e-9) & (np.arange(len(self.centres)) > own[:, None])
            out += [np.flatnonzero(row) for row in close]
        return out

    def distances(self, points: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each vector to each coded vector of a list, from tables of distances to the code words."""
        rest = (points - self.centres[home]).reshape(len(points), SUBSPACES, -1).swapaxes(0, 1)
        # |rest - word|² multiplied out, so that each subspace's table is one matrix product.
        table = (self.words**2).sum(axis=2)[:, None] - 2 * rest @ self.words.swapaxes(1, 2) + (rest**2).sum(axis=2)[:, :, None]
        table = np.maximum(table, 0).astype(np.float32)
        return np.sqrt(sum(table[s][:, codes[:, s]] for s in range(SUBSPACES)))


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _compare(quantiser: Quantiser, least: float):
    """Links between the visitors and the members of one part of a list, each pair once."""
    apart = np.sqrt(2 - 2 * least)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        home = int(rows["list"].iloc[0])
        members, visitors = rows[rows["member"]], rows[~rows["member"]]
        found = []
        if len(members) and len(visitors):
            codes, reach = _matrix(members["codes"], np.uint8), apart + members["error"].to_numpy() + 1e-3  # more than single precision can be off
            ids, vectors = members["id"].to_numpy(), _unit(_matrix(members["vector"], np.float64))
            for i in range(0, len(visitors), 256):
                part = visitors.iloc[i : i + 256]
                points, own = _unit(_matrix(part["vector"], np.float64)), part["id"].to_numpy()
                maybe = quantiser.distances(points, home, codes) <= reach
                # Two members of one list would meet twice.
                maybe &= (part["home"].to_numpy() != home)[:, None] | (own[:, None] < ids)
                a, b = np.nonzero(maybe)
                for j in range(0, len(a), 100_000):
                    x, y = a[j : j + 100_000], b[j : j + 100_000]
                    near = np.einsum("ij,ij->i", points[x], vectors[y]) >= least
                    found.append(np.stack([i + x[near], y[near]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        ids = np.concatenate([visitors["id"], members["id"]])
        copies = np.concatenate([visitors["copies"], members["copies"]])
        b = b + len(visitors)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        # The smallest id that each vector reaches inside this part stands for all its links here.
        least_id = ids.copy()
        while True:
            before = least_id.copy()
            low = np.minimum(least_id[a], least_id[b])
            np.minimum.at(least_id, a, low)
            np.minimum.at(least_id, b, low)
            if (before == least_id).all():
                break
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "to": least_id[linked]})

    return run


def near_duplicates(embeddings: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding",
                    reach: float = REACH) -> DataFrame:
    """Link all vectors with a cosine of ``least`` or more: (key, n_links, component_id), one row per input row.

    ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest key reachable by links, the vector's own
    included. Vectors that are null, zero or hold null or non-finite components
    link with nothing. Shorter vectors count as padded with zeros.

    The quantisers are fitted on at most ``SAMPLE`` distinct vectors; all vectors
    are indexed and searched. Only the choice of lists can miss a link: a vector
    visits every list whose border is nearer than ``reach`` standard deviations of
    what a neighbour at the threshold distance moves in that direction, judged by the
    sample's covariance. Where that is more than the threshold distance itself, as
    with vectors of few effective dimensions, no link is missed. Look-up
    distances are used with their error bound and lose nothing.

    Equal vectors are one entry with a count. Long lists are compared in parts of
    bounded size, and each part reports counts and one link per vector, never all
    pairs.
    """
    spark = embeddings.sparkSession
    shared_dir(spark)
    rows = embeddings.select(F.col(key).alias("_key"), F.when(usable(F.col(vector)), F.transform(vector, lambda x: x.cast("double"))).alias("_vector")).checkpoint()
    classes = rows.filter("_vector IS NOT NULL").groupBy("_vector").agg(
        F.min("_key").alias("first"), F.count(F.lit(1)).alias("copies")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    size, longest = classes.agg(F.count(F.lit(1)), F.max(F.size("_vector"))).first()
    if not size:
        return rows.select(F.col("_key").alias(key), F.lit(0).cast("bigint").alias("n_links"), F.col("_key").alias("component_id"))
    width = -(-longest // SUBSPACES) * SUBSPACES
    chosen = classes.select("_vector") if size <= SAMPLE else classes.orderBy(F.xxhash64("_vector")).limit(SAMPLE).select("_vector")
    sample = np.zeros((min(size, SAMPLE), width))
    for i, row in enumerate(chosen.toLocalIterator()):
        sample[i, : len(row[0])] = row[0]
    quantiser = Quantiser.fit(_unit(sample), max(1, min(LISTS, size // LIST)))
    farthest = np.sqrt(2 - 2 * least)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = np.zeros((len(batch), width))
            for i, values in enumerate(batch["_vector"]):
                points[i, : len(values)] = values
            near, codes, error = quantiser.encode(_unit(points))
            yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "home": near, "codes": [c.tobytes() for c in codes], "error": error,
                                "vector": [p.tobytes() for p in points], "probes": quantiser.probes(_unit(points), near, farthest, reach)})

    filed = classes.select("id", "copies", "_vector").mapInPandas(
        index, "id bigint, copies bigint, home int, codes binary, error double, vector binary, probes array<int>").checkpoint()
    visits = filed.select("id", "copies", "home", "vector", F.explode(F.concat(F.array("home"), "probes")).alias("list"))
    parts = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    grid = filed.groupBy(F.col("home").alias("list")).agg(F.count(F.lit(1)).alias("m")).join(
        visits.groupBy("list").agg(F.count(F.lit(1)).alias("v")), "list").select("list", parts("m").alias("m"), parts("v").alias("v"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    members = filed.withColumn("list", F.col("home")).join(grid, "list").select(
        "list", one("m").alias("i"), every("v").alias("j"), F.lit(True).alias("member"), "id", "copies", "home", "vector", "codes", "error")
    visitors = visits.join(grid, "list").select(
        "list", every("m").alias("i"), one("v").alias("j"), F.lit(False).alias("member"), "id", "copies", "home", "vector",
        F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("double").alias("error"))
    found = members.unionByName(visitors).groupBy("list", "i", "j").applyInPandas(
        _compare(quantiser, least), "id bigint, links bigint, to bigint").checkpoint()
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    labelled = (
        classes.join(counts, "id", "left").join(linked, F.col("id") == F.col("node"), "left")
        .select("_vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("label"))
        .checkpoint())
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    known = labelled.join(smallest, "label").select("_vector", "n_links", "component_id").checkpoint()
    return rows.join(known, "_vector", "left").select(
        F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "_key").alias("component_id"))
