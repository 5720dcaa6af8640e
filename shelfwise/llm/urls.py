"""Allow and block rules for URLs, matched by an equality join.

A rule names a host and the start of a path. Instead of testing every URL against
every rule, each URL is expanded into the rule keys that could fit it: every
suffix of its host with every leading folder of its path. The keys meet the rules
on a short hash prefix, the full digests confirm, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of the digest that the join compares.
PREFIX = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, r"(?s)\A.*/", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """The verdict on every URL: (key, host, path, rule, verdict), one row per input row.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits its
    host and all subdomains when the URL's path starts with the rule's. The rule
    with the most characters wins, then the one with the longer host, then
    ``block``. ``rule`` is the winner's host and path, null where none fits; such
    URLs get ``default``. Rules with a null host or path are ignored. Repeated
    pages keep their rows.

    All that the final aggregate compares is packed into one number, so pages are
    reduced to one row each before the only shuffle; the winning rule's text is
    then cut from the URL itself.
    """
    listed = (
        rules.filter("host IS NOT NULL AND path IS NOT NULL")
        .select(F.translate("host", UPPER, LOWER).alias("r_host"), F.col("path").alias("r_path"),
                (F.col("verdict") == "block").alias("blocks"))
        .withColumn("r_digest", F.sha2(F.concat("r_host", F.lit("\n"), _folder(F.col("r_path"))), 256))
        .withColumn("r_short", F.substring("r_digest", 1, PREFIX))
    )
    # Keys deeper than the deepest rule cannot match.
    deepest = listed.agg(F.struct(
        F.max(F.size(F.split("r_host", r"\."))).alias("labels"),
        F.max(F.size(F.split("r_path", "/"))).alias("folders"),
    ).alias("d"))
    host, path = host_and_path(F.col(url))
    parsed = (
        pages.select(F.col(key).alias("_key"), host.alias("host"), path.alias("path"))
        .withColumn("_deep", deepest.scalar())
        .withColumn("_labels", F.reverse(F.split("host", r"\.")))
        .withColumn("_parts", F.split("path", "/"))
    )
    hosts = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size("_labels"), F.coalesce("_deep.labels", F.lit(1))))),
        lambda i: F.array_join(F.reverse(F.slice("_labels", F.lit(1), i)), "."))
    folders = F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size("_parts"), F.coalesce("_deep.folders", F.lit(1))))),
        lambda i: F.when(i == 1, F.lit("")).otherwise(
            F.concat(F.array_join(F.slice("_parts", F.lit(1), i - 1), "/"), F.lit("/"))))
    digests = F.flatten(F.transform(hosts, lambda host: F.transform(
        folders, lambda folder: F.sha2(F.concat(host, F.lit("\n"), folder), 256))))
    # One key per page is null and fits nothing, so it counts the page's rows.
    keys = (
        parsed.select("_key", "host", "path", F.explode(F.concat(F.array(F.lit(None).cast("string")), digests)).alias("digest"))
        .withColumn("short", F.substring("digest", 1, PREFIX))
    )
    fits = (
        (F.col("short") == F.col("r_short")) & (F.col("digest") == F.col("r_digest"))
        & F.col("path").startswith(F.col("r_path"))
    )
    host_len, path_len = F.length("r_host").cast("bigint"), F.length("r_path").cast("bigint")
    rank = (host_len + path_len) * (1 << 32) + host_len * 2 + F.col("blocks").cast("bigint")
    best = (
        keys.join(listed, fits, "left").groupBy("_key", "host", "path")
        .agg(F.max(rank).alias("rank"), F.count_if(F.col("digest").isNull()).cast("int").alias("rows"))
        .withColumn("_row", F.explode(F.sequence(F.lit(1), "rows")))
    )
    won = F.col("rank").isNotNull()
    r_host = F.shiftright(F.col("rank").bitwiseAND(F.lit((1 << 32) - 1)), 1).cast("int")
    r_path = F.shiftright("rank", 32).cast("int") - r_host
    return best.select(
        F.col("_key").alias(key), "host", "path",
        F.when(won, F.concat(F.right("host", r_host), F.left("path", r_path))).alias("rule"),
        F.when(~won, default).when(F.col("rank") % 2 == 1, "block").otherwise("allow").alias("verdict"),
    )
