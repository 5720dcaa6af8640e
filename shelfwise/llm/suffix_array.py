"""Suffix arrays of byte strings by induced sorting, with whole-array steps.

A suffix is *S* if it is smaller than the one that starts a byte later, else *L*;
an S suffix after an L one is *leftmost-smaller*. Once the leftmost-smaller
suffixes are in order, one pass over the buckets from the smallest byte up places
every L suffix and one pass down places every S suffix. The leftmost-smaller
substrings are ordered by the same two passes, named, and the string of names is
sorted recursively.
"""

from __future__ import annotations

import numpy as np

_NONE = np.zeros(0, np.int32)


def classify(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(is S, positions of leftmost-smaller suffixes); the last suffix is L."""
    n = len(text)
    smaller = np.zeros(n, bool)
    if n > 1:
        step = np.sign(text[1:].astype(np.int16) - text[:-1])
        # Equal neighbours take the type of the next pair that differs.
        at = np.where(step != 0, np.arange(n - 1, dtype=np.int32), n - 1)
        at = np.minimum.accumulate(at[::-1])[::-1]
        smaller[:-1] = np.append(step, -1)[at] > 0
    return smaller, (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)


def _deal(where: list[list[np.ndarray]], text: np.ndarray, before: np.ndarray) -> None:
    """Append positions to the bucket of their byte, keeping their order."""
    letters = text[before]
    order = np.argsort(letters, kind="stable")
    counts = np.bincount(letters, minlength=256)
    at = 0
    for letter in np.flatnonzero(counts):
        where[letter].append(before[order[at : at + counts[letter]]])
        at += counts[letter]


def induce(text: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the leftmost-smaller suffixes ``starts``, in this order, imply."""
    larger_of: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(seeds, text, starts)
    larger_of[text[-1]].append(np.array([len(text) - 1], np.int32))
    for letter in range(256):
        found = larger_of[letter]
        new = np.concatenate(found) if found else _NONE
        rest = []
        while len(new):  # a run of one byte keeps filling its own bucket
            before = new[new > 0] - 1
            before = before[~smaller[before]]
            own = text[before] == letter
            if own.all():
                rest.append(_NONE)
                new = before
            else:
                rest.append(before[~own])
                new = before[own]
            found.append(new)
        larger_of[letter] = [np.concatenate(found)] if found else []
        seed = np.concatenate(seeds[letter]) if seeds[letter] else _NONE
        if rest or len(seed):
            _deal(larger_of, text, np.concatenate([*rest, seed - 1]))
    smaller_of: list[list[np.ndarray]] = [[] for _ in range(256)]  # from the largest down
    for letter in range(255, -1, -1):
        found = smaller_of[letter]
        new = np.concatenate(found) if found else _NONE
        rest = []
        while len(new):
            before = new[new > 0] - 1
            before = before[smaller[before]]
            own = text[before] == letter
            rest.append(before[~own])
            new = before[own]
            found.append(new)
        smaller_of[letter] = [np.concatenate(found)] if found else []
        if larger_of[letter]:
            before = larger_of[letter][0][::-1]
            before = before[before > 0] - 1
            rest.append(before[smaller[before]])
        if rest:
            _deal(smaller_of, text, np.concatenate(rest))
    return np.concatenate([part for letter in range(256)
                           for part in (*larger_of[letter], *(x[::-1] for x in smaller_of[letter]))])


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number; equal numbers mean equal bytes."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.as_strided(padded, (len(text) + 1, 8), (1, 1))


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes ``a`` and ``b``, at most ``most``."""
    views = _words(text)
    most = np.minimum(most, len(text) - np.maximum(a, b))
    length = np.zeros(len(a), np.int32)
    open_ = np.flatnonzero(most > 0)
    done = 0
    while len(open_):
        x = views[np.minimum(a[open_] + done, len(text))].view(np.uint64)[:, 0]
        y = views[np.minimum(b[open_] + done, len(text))].view(np.uint64)[:, 0]
        differ = x ^ y
        low = differ & (~differ + np.uint64(1))  # the lowest differing bit lies in the first differing byte
        same = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8).astype(np.int32)
        length[open_] = np.minimum(done + same, most[open_])
        done += 8
        open_ = open_[(same == 8) & (most[open_] > done)]
    return length


def sort_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a string of names, by their first ``depth`` names at least.

    Each level names every three consecutive names of the level before.
    """
    covered = 1
    while covered < depth and names.max(initial=0) + 1 < len(names):
        base = np.uint64(names.max() + 2)
        padded = np.concatenate([names.astype(np.uint64) + np.uint64(1), np.zeros(2 * covered, np.uint64)])
        n = len(names)
        triple = (padded[:n] * base + padded[covered : covered + n]) * base + padded[2 * covered :]
        names = np.unique(triple, return_inverse=True)[1]
        covered *= 3
    return names


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes of a byte array in ascending order.

    With ``depth``, suffixes that agree in so many bytes may come in any order.
    Texts up to two million bytes, so that three names fit one number.
    """
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    smaller, starts = classify(text)
    if len(starts) > 1:
        marked = np.zeros(len(text), bool)
        marked[starts] = True
        order = induce(text, smaller, starts)
        order = order[marked[order]]
        # Name the substrings between leftmost-smaller positions: equal ones share a name.
        end = np.zeros(len(text), np.int32)
        end[starts] = np.append(starts[1:], len(text) - 1) + 1
        size = end[order] - order
        same = size[1:] == size[:-1]
        pairs = np.flatnonzero(same)
        same[pairs] = common_prefix(text, order[:-1][pairs], order[1:][pairs], size[1:][pairs]) == size[1:][pairs]
        same &= end[order[1:]] != len(text)  # the last substring ends with the text and equals no other
        same &= end[order[:-1]] != len(text)
        name = np.zeros(len(text), np.int64)
        name[order] = np.concatenate([[0], np.cumsum(~same)])
        ranks = sort_names(name[starts], len(starts) if depth is None else depth // 2 + 1)
        starts = starts[np.argsort(ranks, kind="stable")]
    return induce(text, smaller, starts)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position its predecessor in ``order`` (-1 for the first) and their common prefix, at most ``most``.

    In text order, a position whose predecessor is the next after the previous
    position's one has that prefix less its first byte, so only the others are
    compared. ``most`` must fall by one from a position to the next or start anew.
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] == before[:-1] + 1) & (before[:-1] >= 0) & (text[:-1] == text[before[:-1]]) & (most[:-1] > 1)
    heads = np.flatnonzero(~follows)
    first = before[heads]
    length = np.where(first < 0, 0, common_prefix(text, heads, np.maximum(first, 0), most[heads]))
    run = np.cumsum(~follows) - 1
    return before, (length[run] - (np.arange(n) - heads[run])).clip(0).astype(np.int32)
