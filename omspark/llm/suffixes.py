"""Suffix arrays by induced sorting, and lengths of common prefixes, in whole-array steps.

A suffix is smaller or greater than the next one. Smaller suffixes that follow a
greater one are the leftmost of their kind; they cut the text into short
substrings. Once these are sorted and numbered, the order of all suffixes follows
from them in two sweeps over the array. Where substrings are equal, the text of
their numbers is sorted first: by pairs of numbers, pairs of pairs, and so on.
"""

from __future__ import annotations

import numpy as np

#: Fewest and most entries of the array that one step of a sweep takes.
_STEP = (256, 1 << 16)
#: The lowest bit of each byte of a word, and bits of a word of four characters beyond so many of them.
_BYTES = np.array([1 << 8 * k for k in range(8)], np.uint64)
_UNREAD = np.array([64, 48, 32, 16, 0], np.uint64)


def _sweep(order: np.ndarray, text: np.ndarray, wanted: np.ndarray, free: np.ndarray) -> None:
    """Put the predecessor of every suffix in ``order`` into the next free slot of its character.

    Only ``wanted`` suffixes are placed. Slots lie after the entry that fills
    them, so a step ends before the first slot that it fills itself.
    """
    at, step = 0, _STEP[0]
    while at < len(order):
        part = order[at : at + step]
        source = np.flatnonzero(part > 0)
        before = part[source] - 1
        fits = wanted[before]
        source, before = source[fits], before[fits]
        done = len(part)
        if len(before):
            characters = text[before]
            by_character = np.argsort(characters, kind="stable")
            characters = characters[by_character]
            first = np.flatnonzero(np.concatenate(([True], characters[1:] != characters[:-1])))
            counts = np.diff(np.append(first, len(characters)))
            slots = np.repeat(free[characters[first]] - first, counts) + np.arange(len(characters))
            source, before = source[by_character], before[by_character]
            own = int(slots.min()) - at
            if own < done:
                final = source < own
                slots, before, characters, done = slots[final], before[final], characters[final], own
            order[slots] = before
            free[characters] = slots + 1
        at += done
        step = min(2 * step, _STEP[1]) if done == len(part) else max(2 * done, _STEP[0])


def _induce(text: np.ndarray, smaller: np.ndarray, ends: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes that follows from the order given for the leftmost smaller ones."""
    size = len(text)
    order = np.full(size, -1, np.int32)
    characters = text[leftmost]
    groups = np.argsort(characters, kind="stable")
    counts = np.bincount(characters, minlength=len(ends))
    last = np.cumsum(counts)
    order[np.arange(len(leftmost)) + np.repeat(ends - last, counts)] = leftmost[groups]
    starts = np.concatenate(([0], ends[:-1]))
    _sweep(order, text, ~smaller, starts.copy())
    filled = order >= 0
    filled[filled] = smaller[order[filled]]
    order[filled] = -1
    order[0] = size - 1
    _sweep(order[::-1], text, smaller, size - ends)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in ascending order. ``text`` holds 16-bit numbers and ends with its only 0."""
    size = len(text)
    if size < 3:
        return np.arange(size, dtype=np.int32)[::-1].copy()
    differs = np.append(np.flatnonzero(text[1:] != text[:-1]), size - 1)
    runs = np.diff(differs, prepend=-1)
    rises = np.append(text[differs[:-1]] < text[differs[:-1] + 1], True)
    smaller = np.repeat(rises, runs)
    leftmost = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    ends = np.cumsum(np.bincount(text))
    order = _induce(text, smaller, ends, leftmost)

    number = np.full(size, -1, np.int32)
    number[leftmost] = np.arange(len(leftmost), dtype=np.int32)
    ranked = number[order]
    ranked = ranked[ranked >= 0]  # the leftmost ones by their substrings, as positions in ``leftmost``
    changed = _changes(text, leftmost, ranked)
    if not changed.all():
        ranked = _by_pairs(ranked, changed)
    return _induce(text, smaller, ends, leftmost[ranked])


def _changes(text: np.ndarray, leftmost: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Whether each substring, in sorted order, differs from the one before it."""
    fours = np.ndarray(len(text), "<u8", np.concatenate((text, np.zeros(4, np.uint16))), strides=(2,))
    lengths = np.diff(leftmost, append=leftmost[-1]) + 1  # each ends with the first character of the next
    changed = np.ones(len(ranked), bool)
    same = np.flatnonzero((lengths[ranked[1:]] == lengths[ranked[:-1]]) & (lengths[ranked[1:]] > 1))
    a, b, left = leftmost[ranked[same]], leftmost[ranked[same + 1]], lengths[ranked[same]]
    while len(same):
        equal = (fours[a] ^ fours[b]) << _UNREAD[np.minimum(left, 4)] == 0
        changed[same[equal & (left <= 4)] + 1] = False
        more = equal & (left > 4)
        same, a, b, left = same[more], a[more] + 4, b[more] + 4, left[more] - 4
    return changed


def _by_pairs(ranked: np.ndarray, changed: np.ndarray) -> np.ndarray:
    """Order of all suffixes of a text of numbers, given the order and the changes of the numbers.

    Suffixes that share a number are numbered anew by what follows: by pairs of
    numbers, then by pairs of pairs, until no two are equal.
    """
    size = len(ranked)
    order = ranked.astype(np.int64)
    starts = np.flatnonzero(changed)
    rank = np.empty(size + 1, np.int64)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, size)))
    rank[size] = -1
    places = np.flatnonzero(~(changed & np.append(changed[1:], True)))
    reach = 1
    while len(places):
        suffixes = order[places]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + reach, size)] + 1
        by_key = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[by_key], keys[by_key]
        order[places] = suffixes
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[suffixes] = places[np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))]
        places = places[~(new & np.append(new[1:], True))]
        reach *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each suffix of ``data`` shares with the one before it in ``order``, by place in the text.

    A suffix that follows the same byte as its neighbour shares one byte less
    than the suffix before it in the text. Only the others are compared.
    """
    size = len(data)
    neighbour = np.full(size, -1, np.int64)
    neighbour[order[1:]] = order[:-1]
    places = np.arange(size)
    inherits = np.zeros(size, bool)
    inherits[1:] = (neighbour[1:] > 0) & (neighbour[:-1] >= 0) & (data[:-1] == data[neighbour[1:] - 1])
    compared = np.flatnonzero(~inherits)
    shared = np.zeros(size, np.int64)
    padded = np.concatenate((data, np.zeros(16, np.uint8)))
    words = np.ndarray(size + 8, "<u8", padded, strides=(1,))
    open_ = compared[neighbour[compared] >= 0]
    while len(open_):
        a, b = open_ + shared[open_], neighbour[open_] + shared[open_]
        differ = words[a] ^ words[b]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.searchsorted(_BYTES, lowest, "right") - 1)
        shared[open_] += np.minimum(equal, size - np.maximum(a, b))
        open_ = open_[(equal == 8) & (np.maximum(a, b) + 8 < size)]
    source = np.maximum.accumulate(np.where(inherits, 0, places))
    return np.maximum(shared[source] - (places - source), 0)
