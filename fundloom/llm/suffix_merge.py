"""Merging Burrows-Wheeler transforms of many short strings to find the substrings that they share."""

from __future__ import annotations

import numpy as np

SHARD_SYMBOLS = 1 << 16


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order and ranks of the suffixes of strings that each end in symbol 0.

    An end mark sorts before all other symbols, and the mark of an earlier string before that of a later one, so no two
    suffixes are equal.  They are sorted by 8 symbols, then those still level by 16, 32, ... symbols.
    """
    n = len(symbols)
    places = np.arange(n)
    ends = np.flatnonzero(symbols == 0)
    left = ends[np.searchsorted(ends, places)] - places
    padded = np.r_[symbols, np.zeros(8, np.uint8)].astype(np.uint64)
    head = np.zeros(n, np.uint64)
    for i in range(8):
        head = head << np.uint64(8) | np.where(i < left, padded[i : i + n], np.uint64(0))
    order = np.argsort(head, kind="stable")
    new = np.r_[True, np.diff(head[order]) != 0] | (left[order] < 8)
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, places, 0))
    step = 8
    while len(level := np.flatnonzero(~(new & np.r_[new[1:], True]))):
        part = order[level]
        key = rank[part] * n + rank[part + step]
        by_key = np.argsort(key)
        part, key = part[by_key], key[by_key]
        order[level], new[level] = part, np.r_[True, np.diff(key) != 0]
        rank[part] = np.maximum.accumulate(np.where(new[level], level, 0))
        step *= 2
    return order, rank


def shard_transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array, transform and step back of strings that each end in symbol 0.

    The transform holds the two symbols before each sorted suffix, and the step back the place of the suffix that they
    begin.  What follows an end mark has no part in the order, so a pair that begins with one is 0.
    """
    order, rank = sort_suffixes(symbols)
    start = (order - 2) % len(symbols)
    first = symbols[start].astype(np.uint16)
    return order, np.where(first > 0, first << 8 | symbols[order - 1], 0).astype(np.uint16), rank[start]


def merge_transforms(transforms: list[np.ndarray], steps: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted shards without sorting their suffixes again (Holt and McMillan 2014).

    One pass lets every suffix pull the one that starts a pair of symbols earlier into that pair's bucket, in the present
    order.  The order of a shard's own suffixes never changes, and after k passes the whole is right for 2k symbols.
    Returns for each merged place, when it is right for ``length`` symbols (an even number), which of the joined shards'
    suffixes is there, and the number of its interval: the suffixes with the same first ``length`` symbols.
    """
    sizes = np.array([len(t) for t in transforms])
    offsets = np.cumsum(sizes) - sizes
    pairs = np.concatenate(transforms)
    back = np.concatenate([s + o for s, o in zip(steps, offsets, strict=True)]).astype(np.int32)
    # Each pass fills the same buckets.  Suffixes of less than two symbols keep the order of their strings in them.
    buckets = np.sort(pairs, kind="stable")
    short = (buckets & 255) == 0
    begins = np.concatenate([np.sort(t, kind="stable") for t in transforms])
    short_places = np.flatnonzero((begins & 255) == 0)
    short_places = short_places[np.argsort(begins[short_places], kind="stable")]
    edge = short | np.r_[False, buckets[1:] != buckets[:-1]]
    edge[0] = False

    place, interval = np.arange(len(pairs), dtype=np.int32), np.zeros(len(pairs), np.int32)
    new = np.zeros(len(pairs), bool)
    for _ in range(length // 2):
        pulled = np.argsort(pairs[place], kind="stable")
        old = interval[pulled]
        np.not_equal(old[1:], old[:-1], out=new[1:])
        place, interval = back[place[pulled]], np.cumsum(new | edge, dtype=np.int32)
        place[short] = short_places
    return place, interval


def repeated_windows(strings: list[bytes], owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that a string with a smaller owner has too: their string and their start in it.

    Strings are parts of UTF-8 text, in which no byte is 255.
    """
    sizes = np.array([len(s) + 1 for s in strings])
    starts = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8) + np.uint8(1)
    symbols[starts + sizes - 1] = 0
    string_of = np.repeat(np.arange(len(strings)), sizes)
    cuts = [0, *np.flatnonzero(np.diff(starts // SHARD_SYMBOLS)) + 1, len(strings)]
    suffixes, transforms, steps = [], [], []
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        at, to = starts[low], starts[high - 1] + sizes[high - 1]
        order, transform, step = shard_transform(symbols[at:to])
        suffixes.append(order + at)
        transforms.append(transform)
        steps.append(step)
    place, interval = merge_transforms(transforms, steps, length)
    suffix = np.concatenate(suffixes)[place]

    string = string_of[suffix]
    whole = suffix - starts[string] + length < sizes[string]
    owner = np.where(whole, owners[string], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(owner, np.flatnonzero(np.diff(interval, prepend=-1)))
    found = np.sort(suffix[whole & (owner > least[interval])])
    return string_of[found], found - starts[string_of[found]]
