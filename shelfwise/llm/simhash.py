"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per hash bit of the document's word shingles: 1 where
more than half of the shingle hashes have a 1. Similar texts differ in few bits.

To find all fingerprints within ``k`` bits without comparing everything, the 64
bits are cut into ``k // 2 + 1`` segments: if every segment differed in two bits
or more, the total would exceed ``k``, so one segment differs in at most one bit.
Each fingerprint is therefore indexed under every version of every segment that
leaves one bit out, an equality join finds the fingerprints that share a version,
and the full distance decides.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.graph import connected_components

BITS = 64
SEED = 42
#: Shingle hashes whose bits are counted at once, which bounds memory for long texts.
BLOCK = 1 << 16
#: Stands for a null id, after all others.
NO_ID = (1 << 63) - 1


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text as a signed 64-bit number; 0 when it has no words.

    A-Z are lower-cased; shingles are ``shingle`` consecutive words joined by one
    space, repeats counted; a text with fewer words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, BLOCK):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in range(start, min(n, start + BLOCK))]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The ``fingerprint`` of a text column."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def close_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """All pairs (a, b), a < b, of distinct ``fingerprint`` values at most ``max_bits`` apart."""
    segments = max_bits // 2 + 1
    width = -(-BITS // segments)
    masks = [((1 << min(width, BITS - at)) - 1) << at for at in range(0, BITS, width)]
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    mask = F.array(*[F.lit(signed(masks[i // width])).cast("bigint") for i in range(BITS)])
    versions = (
        prints.select("fingerprint").distinct()
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))))
        .withColumn("mask", F.element_at(mask, F.col("bit") + 1))
        .withColumn("wild", F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit")))
        .select("fingerprint", "bit", "mask", "wild",
                F.col("fingerprint").bitwiseAND(F.col("mask")).bitwiseAND(F.bitwise_not("wild")).alias("version"))
    )
    a, b = versions.alias("a"), versions.select("fingerprint", "bit", "version").alias("b")
    differ = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    inside = differ.bitwiseAND(F.col("a.mask"))
    # Equal segments share all their versions; one of them (the lowest bit's) is enough.
    once = (inside == F.col("a.wild")) | ((inside == 0) & (F.col("a.bit") % width == 0))
    # Spark measures the few fingerprints before they become 64 rows each; without the hint
    # it takes the versions for small and broadcasts them all through the driver.
    return (
        a.join(b.hint("merge"), (F.col("a.bit") == F.col("b.bit")) & (F.col("a.version") == F.col("b.version"))
               & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(differ) <= max_bits) & once)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: doc_id, fingerprint (bigint) and component_id,
    the smallest doc_id of its group. Null and empty texts have fingerprint 0 and
    are linked like any other; a null doc_id keeps its row and gets the group's
    smallest known id. Only ``doc_id`` and ``text`` are read.

    Copies share a fingerprint, so links are sought between distinct fingerprints
    only, and large groups of copies cost nothing beyond their fingerprints.
    """
    prints = documents.select("doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    return prints.join(_groups(prints, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint's group: (fingerprint, label, component_id); a label names one group."""
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = connected_components(close_fingerprints(classes, max_bits))
    labelled = (
        classes.join(linked, F.col("fingerprint") == F.col("node"), "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("label")).checkpoint()
    )
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return labelled.join(smallest, "label").select("fingerprint", "label", "component_id").checkpoint()


def keep_one_per_group(documents: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``documents`` from every near-duplicate group, with all its columns.

    The smallest doc_id stays, known ids before null ones. Where rows share that id
    the text's hash decides, and of rows with equal id and text one stays.
    """
    key, digest = F.coalesce("doc_id", F.lit(NO_ID)), F.coalesce(F.xxhash64("text"), F.lit(0))
    prints = documents.select(
        key.alias("key"), digest.alias("digest"), "doc_id", fingerprints(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    first = (
        prints.join(_groups(prints, max_bits), "fingerprint")
        .groupBy("label").agg(F.min(F.struct("key", "digest")).alias("row")).select("row.*").distinct())
    return (
        documents.select(F.struct("*").alias("row"), key.alias("key"), digest.alias("digest"))
        .join(first, ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"]).select("row.*"))
