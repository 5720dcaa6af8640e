"""Conversations from messages that quote each other.

Mail and forum messages repeat what they answer behind ``>`` marks, nested once
per reply. Each quoted passage is normalised and hashed, and the latest earlier
message that wrote it is looked up, if possible one that quotes what the reply quotes
below it. That gives every message its parent, and the parents give the thread and
the place in it; the quotes themselves are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.sources.sinks import shared_dir

#: Quote marks at the start of a line: ``>``, ``> >``, ``>>``. The possessive
#: repeat keeps the stack flat on lines with very many marks.
MARKS = r"\A((?:[ ]?>)*+)[ ]?"


def without_quotes(text: Column) -> Column:
    """The text without its quoted lines and without white space at its ends; null stays null."""
    return F.regexp_replace(F.regexp_replace(text, r"(?m)^[ ]?>.*(?:\r?\n|\z)", ""), r"\A\s+|\s+\z", "")


def passages(messages: DataFrame) -> DataFrame:
    """Every passage of every message: (within, id, sent, level, digest).

    A passage is a run of lines at one quote level (0: the author's own words), cut
    at blank lines. The digest ignores case, spacing and line breaks.
    """
    line = messages.select("within", "id", "sent", F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\r?\n")).alias("at", "line"))
    line = line.select(
        "within", "id", "sent", "at", F.length(F.regexp_replace(F.regexp_extract("line", MARKS, 1), " ", "")).alias("level"),
        F.trim(F.regexp_replace(F.regexp_replace("line", MARKS, ""), r"\s+", " ")).alias("words"))
    inside = Window.partitionBy("id").orderBy("at")
    starts = (F.col("level") != F.lag("level", 1, -1).over(inside)) | (F.col("words") == "")
    numbered = line.withColumn("starts", starts.cast("int")).withColumn("number", F.sum("starts").over(inside)).filter("words <> ''")
    return numbered.groupBy("within", "id", "sent", "level", "number").agg(
        F.array_sort(F.collect_list(F.struct("at", "words"))).alias("lines")
    ).select("within", "id", "sent", "level", F.md5(F.lower(F.array_join("lines.words", " "))).alias("digest"))


def lookup_keys(found: DataFrame) -> DataFrame:
    """What each quote level is looked up by: (id, sent, level, rank, key), from ``passages``.

    A level's passages are keyed alone (rank 0), with all passages of the next
    deeper level (1), and all together with those (2). A message's own words are
    level 0, so its keys equal those of the replies that quote it.
    """
    deeper = F.lead("own").over(Window.partitionBy("id").orderBy("level"))
    levels = found.groupBy("within", "id", "sent", "level").agg(F.array_sort(F.collect_set("digest")).alias("own"))
    levels = levels.withColumn("deeper", F.md5(F.array_join(F.coalesce(deeper, F.array().cast("array<string>")), " ")))
    key = lambda rank, words: F.struct(F.lit(rank).alias("rank"), F.unhex(F.md5(F.concat_ws("|", F.lit(rank), "within", words, *["deeper"] * (rank > 0)))).alias("key"))
    keys = F.concat(F.transform("own", lambda d: key(0, d)), F.transform("own", lambda d: key(1, d)),
                    F.when(F.size("own") > 1, F.array(key(2, F.array_join("own", " ")))).otherwise(F.array()))
    return levels.select("id", "sent", "level", F.explode(keys).alias("k")).select("id", "sent", "level", "k.*")


def latest_authors(keys: DataFrame) -> DataFrame:
    """The latest earlier author of every quoted key: (id, level, rank, by), ``by`` being (sent, id).

    Rows are dealt out by ranges of key and time, so a key in very many messages
    is spread over tasks; each range starts with the author that those before it
    end with.
    """
    order = ["sent", "author", "id"]  # at one time quotes come first, as their authors must be earlier
    author = F.when(F.col("author"), F.struct("sent", "id"))
    ranged = (
        keys.filter("sent IS NOT NULL").withColumn("author", F.col("level") == 0)
        .repartitionByRange("key", *order).withColumn("part", F.spark_partition_id()).checkpoint())
    # One row per range, so the ordered window and the broadcast stay small.
    ends = ranged.groupBy("part").agg(F.min("key").alias("first"), F.max(F.struct("key", author.alias("by"))).alias("last"))
    ends = ends.withColumn("upto", F.max("last.by").over(Window.partitionBy("last.key").orderBy("part")))
    before = F.lag(F.struct("last.key", "upto")).over(Window.orderBy("part"))
    ends = ends.withColumn("before", before).filter("before.key = first").select("part", F.col("first").alias("key"), F.col("before.upto").alias("carried"))
    earlier = Window.partitionBy("part", "key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("by", F.last(author, ignorenulls=True).over(earlier)).filter("NOT author")
        .join(F.broadcast(ends), ["part", "key"], "left")
        .withColumn("by", F.coalesce("by", F.when(F.col("carried.sent") < F.col("sent"), F.col("carried"))))
        .filter("by IS NOT NULL").select("id", "level", "rank", "by"))


def reply_threads(messages: DataFrame, key: str = "message_id", sent: str = "sent", text: str = "text",
                  within: str | None = None) -> DataFrame:
    """Messages without quotes, with their places in the reply-ordered conversation.

    Returns (message_id, parent_id, thread_id, depth, sent, text), one row per
    message id. The parent is the message that a reply quotes at the lowest level,
    the latest one if it quotes several; it must be sent earlier and, with
    ``within``, agree in that column (a list or forum). If several messages wrote
    the same passage, those whose own quotes are the reply's next deeper ones come
    first, and of these the latest before the reply. ``thread_id`` is the
    first message of the conversation and ``depth`` the number of replies since;
    a conversation reads in the order of depth and time. Messages that quote
    nothing known start a thread. Null texts stay null; rows with a null id are
    left out; of rows that repeat an id the earliest stays.

    Every quote finds one author in a sorted pass, so a passage that very many
    messages quote or repeat makes no pairs.
    """
    shared_dir(messages.sparkSession)
    group = F.col(within).cast("string") if within else F.lit("")
    one = messages.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(
        F.min(F.struct(F.col(sent).alias("sent"), F.coalesce(group, F.lit("")).alias("within"), F.col(text).alias("text"))).alias("m")
    ).select("id", "m.*").checkpoint()
    parents = (
        latest_authors(lookup_keys(passages(one)).checkpoint())
        .groupBy("id").agg(F.max(F.struct((-F.col("level")).alias("near"), "rank", F.col("by.sent").alias("sent"), F.col("by.id").alias("parent"))).alias("p"))
        .select("id", F.col("p.parent").alias("parent_id")))
    climbed = one.select("id").join(parents, "id", "left").select(
        "id", "parent_id", F.coalesce("parent_id", "id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("depth")).checkpoint()
    while True:
        # Every message skips to where its ancestor has got to, which doubles the distance each time.
        above = climbed.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = climbed.join(above, "top").select("id", "parent_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
                                                  (F.col("more") > 0).alias("moved")).checkpoint()
        climbed = moved.drop("moved")
        if not moved.agg(F.coalesce(F.bool_or("moved"), F.lit(False))).first()[0]:
            break
    return one.join(climbed, "id").select(
        F.col("id").alias(key), "parent_id", F.col("top").alias("thread_id"), "depth", F.col("sent").alias(sent), without_quotes(F.col("text")).alias(text))
