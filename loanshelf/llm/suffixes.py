"""Suffix arrays by induced sorting, and permuted common prefixes, over byte strings in numpy.

Suffixes are smaller (S) or larger (L) than the next one. Those that begin a rise (leftmost S) are
sorted first: their substrings are sorted by a first induction, named, and the string of names is sorted
in turn. All other suffixes then follow in two sweeps over the buckets of first bytes. A sweep handles
the entries of a bucket together; entries that land in the same bucket form its next wave.
"""

from __future__ import annotations

import numpy as np

from loanshelf.llm.text import RangeHash


def _rises(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the next one. The end of the text is smaller than any byte."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1)).astype(np.int8)
    change = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(change[::-1])[::-1]] > 0


def _sweep(text: np.ndarray, order: np.ndarray, wanted: np.ndarray, begin: np.ndarray, end: np.ndarray, seeds: list[np.ndarray], up: bool) -> None:
    """Puts each wanted suffix in its bucket, in the order in which the suffixes that follow them come up.

    `seeds` are, for each byte, the sorted suffixes that the other sweep (or the caller) has placed. Going
    up, wanted suffixes fill buckets from their begin; going down, from their end.
    """
    at = (begin if up else end).copy()
    mark = at.copy()

    def place(found: np.ndarray) -> None:
        before = found[found > 0] - 1
        before = before[wanted[before]]
        if not len(before):
            return
        first = text[before]
        by_byte = np.argsort(first, kind="stable")
        before, first = before[by_byte], first[by_byte]
        count = np.bincount(first, minlength=256)
        rank = np.arange(len(before)) - (np.cumsum(count) - count)[first]
        if up:
            order[at[first] + rank] = before
            at[:] += count
        else:
            order[at[first] - 1 - rank] = before
            at[:] -= count

    if up:
        last = len(text) - 1  # follows the empty suffix, the smallest of all
        order[at[text[last]]] = last
        at[text[last]] += 1
    for byte in range(256) if up else range(255, -1, -1):
        while mark[byte] != at[byte]:
            wave = order[mark[byte]:at[byte]] if up else order[at[byte]:mark[byte]][::-1]
            mark[byte] = at[byte]
            place(wave)
        place(seeds[byte] if up else seeds[byte][::-1])


def _induce(text: np.ndarray, rises: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes from that of the leftmost S suffixes."""
    count = np.bincount(text, minlength=256)
    end = np.cumsum(count)
    begin = end - count
    order = np.zeros(len(text), dtype=np.int64)
    first = text[leftmost]
    grouped = leftmost[np.argsort(first, kind="stable")]
    cuts = np.cumsum(np.bincount(first, minlength=256))[:-1]
    _sweep(text, order, ~rises, begin, end, np.split(grouped, cuts), up=True)
    falls = np.bincount(text[~rises], minlength=256)
    _sweep(text, order, rises, begin, end, [order[a:a + n].copy() for a, n in zip(begin, falls)], up=False)
    return order


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string over a large alphabet.

    Ranks (the number of suffixes that are surely smaller) cover twice the length in each round, in which
    only suffixes that still share a rank are sorted again.
    """
    n = len(names)
    count = np.bincount(names)
    rank = (np.cumsum(count) - count)[names]
    tied, step = np.flatnonzero(count[names] > 1), 1
    while len(tied):
        after = np.full(len(tied), 0)
        inside = tied + step < n
        after[inside] = rank[tied[inside] + step] + 1
        key = rank[tied] * (n + 1) + after
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        old, here = key // (n + 1), np.arange(len(key))
        group = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, here, 0))
        first = np.diff(key, prepend=-1) != 0
        rank[tied] = old + np.maximum.accumulate(np.where(first, here, 0)) - group
        alone = first & np.append(first[1:], True)
        tied, step = tied[~alone], 2 * step
    order = np.empty(n, dtype=np.int64)
    order[rank] = np.arange(n)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of a byte string, in ascending order of the suffixes."""
    if len(text) < 2:
        return np.arange(len(text))
    rises = _rises(text)
    leftmost = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    if len(leftmost) > 1:
        order = _induce(text, rises, leftmost)
        is_leftmost = np.zeros(len(text), dtype=bool)
        is_leftmost[leftmost] = True
        by_substring = order[is_leftmost[order]]
        place = np.empty(len(text), dtype=np.int64)
        place[leftmost] = np.arange(len(leftmost))
        stop = np.append(leftmost[1:] + 1, len(text))
        content = RangeHash(text).of(leftmost, stop) + (stop - leftmost).astype(np.uint64)
        content[-1] += np.uint64(1)  # the last one ends with the text and equals no other
        content = content[place[by_substring]]
        names = np.empty(len(leftmost), dtype=np.int64)
        names[place[by_substring]] = np.cumsum(np.concatenate([[0], content[1:] != content[:-1]]))
        leftmost = leftmost[_sort_names(names)]
    return _induce(text, rises, leftmost)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, fresh: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one sorted before it.

    Lengths from `shortest` to `longest` are exact; a smaller one may come out as any smaller number.

    Where the bytes before both are equal, the length is one less than at the position before. Only the
    others are compared, and those marked `fresh`, which must be at most `longest` apart.
    """
    before = np.full(len(text), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    here = np.arange(len(text))
    compare = fresh | (before <= 0) | (text[here - 1] != text[np.maximum(before, 1) - 1])
    compare[0] = True
    at = here[compare & (before >= 0)]
    other, hashes = before[at], RangeHash(text)
    enough = np.maximum(at, other) + shortest <= len(text)
    enough[enough] = hashes.of(at[enough], at[enough] + shortest) == hashes.of(other[enough], other[enough] + shortest)
    at, other = at[enough], other[enough]
    same = np.full(len(at), shortest)
    step = 1 << (2 * longest - 1).bit_length()
    while step:
        longer = np.maximum(at, other) + same + step <= len(text)
        a, b = at[longer] + same[longer], other[longer] + same[longer]
        longer[longer] = hashes.of(a, a + step) == hashes.of(b, b + step)
        same[longer] += step
        step //= 2
    known = np.zeros(len(text), dtype=np.int64)
    known[at] = same
    source = np.maximum.accumulate(np.where(compare, here, 0))
    return np.maximum(known[source] - (here - source), 0)
