"""Two-stage suffix sorting of byte arrays, vectorised.

Only suffixes smaller than their successors are sorted directly. All others
follow: going through the buckets of equal first bytes in order, the suffix one
byte before each sorted one is the next of its own bucket.
"""

from __future__ import annotations

import numpy as np

DEPTH = 56  # bytes that decide the order; suffixes alike so far come in any order


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that compares like them."""
    padded = np.concatenate((text, np.zeros(DEPTH + 8, np.uint8)))
    return np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))


def sort_directly(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """``suffixes`` in order, by eight bytes at a time; later bytes only matter where the earlier ones tie."""
    words = _words(text)
    first = words[suffixes].astype(np.uint64)
    order = np.argsort(first, kind="stable")
    out, keys = suffixes[order], first[order]
    group = np.cumsum(np.concatenate(([0], keys[1:] != keys[:-1])))
    for depth in range(8, DEPTH, 8):
        same = np.concatenate(([False], group[1:] == group[:-1], [False]))
        tied = np.flatnonzero(same[1:] | same[:-1])
        if not len(tied):
            break
        keys = words[out[tied] + depth].astype(np.uint64)
        order = np.lexsort((keys, group[tied]))
        out[tied], keys = out[tied][order], keys[order]
        new = np.zeros(len(out), bool)
        new[tied[1:]] = keys[1:] != keys[:-1]
        new[1:] |= group[1:] != group[:-1]
        group = np.cumsum(new)
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (unsigned bytes), ordered by their first ``DEPTH`` bytes."""
    if not len(text):
        return np.zeros(0, np.int64)
    last = np.flatnonzero(np.concatenate((text[1:] != text[:-1], [True])))  # of each run of one byte
    rises = np.concatenate((text[last[1:]] > text[last[:-1]], [False]))
    smaller = np.repeat(rises, np.diff(last, prepend=-1))  # than the suffix one byte later
    direct = sort_directly(text, np.flatnonzero(smaller))
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    buckets = []
    for byte in range(256):
        bucket = list(waiting[byte])
        for found in bucket:  # grows while runs of this byte are followed back
            before = found[found > 0] - 1
            if len(before := before[text[before] == byte]):
                bucket.append(before)
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        full = np.concatenate(bucket)
        buckets.append(full)
        before = full[full > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        targets = text[before]
        order = np.argsort(targets, kind="stable")
        before, cuts = before[order], np.searchsorted(targets[order], np.arange(257))
        for target in np.unique(targets).tolist():
            waiting[target].append(before[cuts[target] : cuts[target + 1]])
    return np.concatenate(buckets)


def repeats_previous(text: np.ndarray, ordered: np.ndarray, length: int) -> np.ndarray:
    """Whether each of the ``ordered`` suffixes shares its first ``length`` bytes (8 to ``DEPTH``) with the one before."""
    words = _words(text)
    same = np.ones(max(0, len(ordered) - 1), bool)
    for depth in [*range(0, length - 8, 8), length - 8]:
        keys = words[ordered + depth]
        same &= keys[1:] == keys[:-1]
    return np.concatenate(([False], same))[: len(ordered)]
