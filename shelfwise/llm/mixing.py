"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source that should give a part of its words
gives the documents whose hash lies below a threshold, so a larger budget always
takes a superset of a smaller one, reruns agree and nothing is sorted. The
threshold is found from histograms: words are summed per source and hash bucket,
the running sum shows the bucket in which the budget runs out, and only that
bucket is divided further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.text import word_count
from shelfwise.sources.sinks import shared_dir

#: Bits of the hash read per refinement, and refinements: 36 bits in all, enough
#: to part single documents of a source with billions.
DIGIT, LEVELS = 12, 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Words wanted from each source: (source, source_size, target).

    ``sizes`` has one row per source with its ``source_size``. Sources in code
    point order, null last, take the ``weights`` in turn and share the sum of all
    sizes in proportion. No target exceeds ``max_epochs`` times its source's size;
    what that cuts off is shared among the others by weight until none exceeds.

    In closed form: in ascending order of size per weight the capped sources come
    first, and the first one that stays under its cap fixes the words per weight
    for itself and all later ones. The windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    weighed = sizes.select("source", "source_size", weight.alias("weight"))
    cap = F.col("source_size") * max_epochs
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    rest = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    rest_weight = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = weighed.withColumn("share", rest / rest_weight)
    per_weight = F.min(F.when(cap > F.col("share") * F.col("weight"), F.struct(
        (F.col("source_size") / F.col("weight")).alias("order"), F.col("share").alias("share")))).over(everywhere)
    return shared.withColumn("open", per_weight["share"]).select(
        "source", "source_size",
        F.coalesce(F.least(cap.cast("double"), F.col("open") * F.col("weight")), cap.cast("double")).alias("target"),
    )


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3,
                key: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: (key, source, size, source_size, target, copies).

    ``size`` is the document's number of words (0 for null text) and ``target``
    its source's words wanted, see ``source_targets``. A target of 2.3 times the
    source takes every document twice and, by hash, documents with 0.3 of the
    words once more. One row per input row; rows of a source that repeat a key are
    taken alike. A source without words has target 0 and gives nothing.

    The texts are read once; the passes over the histogram use a checkpoint of
    key, source, size and hash.
    """
    shared_dir(documents.sparkSession)
    bits = DIGIT * LEVELS
    docs = documents.select(
        F.col(key).alias("key"), "source", word_count(F.col("text")).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key), 64 - bits).alias("hash"),
    ).checkpoint()
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = (
        targets.withColumn("whole", F.least(whole, F.lit(max_epochs)).cast("int"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("bucket", F.lit(0).cast("bigint")).withColumn("taken", F.lit(0).cast("bigint")).checkpoint()
    )
    for level in range(1, LEVELS + 1):
        sources = _refine(docs, sources, bits - DIGIT * level, last=level == LEVELS).checkpoint()
    picked = docs.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    copies = F.col("whole") + (F.col("hash") < F.col("bucket")).cast("int")
    return picked.select(F.col("key").alias(key), "source", "size", "source_size", "target", copies.alias("copies"))


def _refine(docs: DataFrame, sources: DataFrame, shift: int, last: bool) -> DataFrame:
    """Divide each source's boundary bucket and find the part in which its budget runs out.

    ``bucket`` is the boundary's number at the current resolution and ``taken``
    the words below it. On the last level the part is included when that comes
    nearer to the budget.
    """
    edge = sources.select(F.col("source").alias("_source"), "bucket")
    part = F.shiftright("hash", shift)
    sums = (
        docs.join(edge, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright(part, DIGIT) == F.col("bucket")))
        .groupBy("_source", part.alias("part")).agg(F.sum("size").alias("words"))
    )
    upto = Window.partitionBy("_source").orderBy("part")
    running = sums.join(sources.select(F.col("source").alias("_s"), "budget", "taken"),
                        F.col("_source").eqNullSafe(F.col("_s"))) \
        .withColumn("after", F.col("taken") + F.sum("words").over(upto))
    over = F.col("after") > F.col("budget")
    found = running.groupBy("_source").agg(
        F.min(F.when(over, F.struct("part", (F.col("after") - F.col("words")).alias("below"), "after"))).alias("hit"),
        F.max("after").alias("all"))
    out = sources.join(found, F.col("source").eqNullSafe(F.col("_source")), "left")
    first = F.shiftleft("bucket", DIGIT)
    bucket = F.when(F.col("hit").isNotNull(), F.col("hit.part")).when(
        F.col("all").isNotNull(), F.shiftleft(F.col("bucket") + 1, DIGIT)).otherwise(first)
    if last:
        nearer = F.col("hit.after") - F.col("budget") < F.col("budget") - F.col("hit.below")
        bucket = bucket + F.coalesce(nearer, F.lit(False)).cast("int")
    return out.select("source", "source_size", "target", "whole", "budget", bucket.alias("bucket"),
                      F.coalesce("hit.below", "all", "taken").alias("taken"))


def take_mix(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """The mixed corpus: every row of ``documents`` as many times as the mix takes it."""
    copies = mix_sources(documents, weights, max_epochs).select(
        F.col("doc_id").alias("id"), F.col("source").alias("of"), "copies").filter("copies > 0").distinct()
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & F.col("row.source").eqNullSafe(F.col("of"))
    return rows.join(copies, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
