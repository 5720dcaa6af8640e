"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document: the ledger keeps the measurements and
one bit per failed rule. A policy is then only a mask, so new policies, changes
between versions and the effect of dropping a rule are bit operations on the
ledger and never read the texts again.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "n_lines bigint, n_letters bigint, n_capitals bigint")

#: Rule name -> (bit, condition under which a document fails). Bits never change
#: their meaning; new rules take new bits.
RULES: dict[str, tuple[int, str]] = {
    "few_words": (0, "n_words < 10"),
    "repeated_words": (1, "100 * n_repeat_words > 20 * n_words"),
    "symbols": (2, "10 * n_symbols > n_words"),
    "repeated_lines": (3, "2 * n_dup_lines > n_lines"),
    "capitals": (4, "10 * n_capitals > 7 * n_letters"),
    "short_words": (5, "word_chars < 2 * n_words"),
    "long_words": (6, "word_chars > 15 * n_words"),
}

#: Policy version -> rules that reject. Long words are recorded but reject
#: nothing, since scripts without spaces have long words by nature.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "2": ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "short_words"),
}
CURRENT = "2"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a ``window``-word sequence found twice or more in the text, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    numbers = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = (mixed ^ numbers[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    _, group, size = np.unique(mixed, return_inverse=True, return_counts=True)
    maybe = np.flatnonzero(size[group] > 1)
    if not len(maybe):
        return 0
    # Equal windows always mix alike; the words themselves settle the rest.
    exact = Counter(tuple(words[i : i + window]) for i in maybe.tolist())
    starts = np.array([i for i in maybe.tolist() if exact[tuple(words[i : i + window])] > 1], np.int64)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``; all 0 for a null text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.encode("utf-8", "surrogatepass").split()]
    letters = sum(map(str.isalpha, text))
    return (
        len(words), len(text) - sum(text.count(c) for c in " \t\n\v\f\r"), sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)), repeated_words(words), len(lines), letters, sum(map(str.isupper, text)),
    )


def measurements(text: Column) -> Column:
    """The measurements of a text column as one struct."""
    names = [column.split()[0] for column in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")

    return of(text)


def mask(policy: str) -> int:
    """The policy's rules as a bit mask."""
    return sum(1 << RULES[rule][0] for rule in POLICIES[policy])


def rejected(policy: str = CURRENT, failed: str = "failed") -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy)).cast("bigint")) != 0


def ledger(documents: DataFrame) -> DataFrame:
    """Columns of ``documents`` other than text, the measurements, and ``failed`` with one bit per failed rule.

    Null texts measure 0 throughout and fail ``few_words``. Input columns named
    like a measurement or ``failed`` are left out.
    """
    own = {column.split()[0] for column in MEASURES.split(", ")} | {"failed", "text"}
    keep = [c for c in documents.columns if c not in own]
    measured = documents.select(*keep, measurements(F.col("text")).alias("_m")).select(*keep, "_m.*")
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint") for bit, condition in RULES.values()]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def ablation(entries: DataFrame, policy: str = CURRENT) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only it rejects.

    The second figure is what the policy would keep if the rule were dropped. One
    aggregate over the ledger; an empty ledger gives zeros.
    """
    hit = F.col("failed").bitwiseAND(F.lit(mask(policy)).cast("bigint"))
    counts = []
    for rule in POLICIES[policy]:
        bit = F.lit(1 << RULES[rule][0]).cast("bigint")
        counts.append(F.struct(F.lit(rule).alias("rule"), F.count_if(hit.bitwiseAND(bit) != 0).alias("failing"),
                               F.count_if(hit == bit).alias("only_this")))
    return entries.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def keep_good(documents: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The rows of ``documents`` that the policy does not reject, with all their columns."""
    checked = documents.withColumn("_m", measurements(F.col("text")))
    fails = F.lit(False)
    for rule in POLICIES[policy]:
        fails = fails | F.expr(_on_struct(RULES[rule][1]))
    return checked.filter(~fails).select(documents.columns)


def _on_struct(condition: str) -> str:
    return " ".join(f"_m.{x}" if x.startswith(("n_", "word_")) else x for x in condition.split())
