"""Suffix arrays of byte strings by induced sorting, with array operations throughout.

Positions are 32-bit numbers, so a string has less than 2 GiB.
"""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``data`` (bytes) in the order of their first ``depth`` bytes at least.

    Each suffix is classed as larger or smaller than the next one.  The leftmost
    smaller suffixes are sorted by the stretch up to the next of their kind,
    then, where stretches repeat, by the order of what follows them; all other
    suffixes are induced from theirs in one pass up and one pass down the
    first bytes.
    """
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    smaller = classes(text)
    starts = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    order = induced(text, smaller, starts)
    order = order[np.isin(order, starts, kind="table")] if len(order) else order
    names = stretch_names(text, starts, order)
    order = starts[ordered(names, depth // 2 + 1)]
    return induced(text, smaller, order)[1:]


def classes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; equal first bytes decide as the next suffix does."""
    change = np.flatnonzero(np.diff(text))
    return np.append(np.repeat(text[change] < text[change + 1], np.diff(change, prepend=-1)), True)


def induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the leftmost smaller ones, ``seeds``."""
    top = int(text.max()) + 1
    seeded = by_first(text, seeds)
    larger: list[list[np.ndarray]] = [[] for _ in range(top)]
    for c in range(top):
        wave = np.concatenate(larger[c]) if larger[c] else np.zeros(0, np.int32)
        found = [wave]
        while len(wave):
            before = wave[wave > 0] - 1
            before = before[~smaller[before]]
            same = text[before] == c
            spread(text, before[~same], larger)
            wave = before[same]
            found.append(wave)
        larger[c] = [np.concatenate(found)]
        if c in seeded:
            before = seeded[c][seeded[c] > 0] - 1
            spread(text, before[~smaller[before]], larger)
    less: list[list[np.ndarray]] = [[] for _ in range(top)]
    for c in range(top - 1, -1, -1):
        wave = np.concatenate(less[c]) if less[c] else np.zeros(0, np.int32)
        found = [wave]
        while len(wave):
            before = wave[wave > 0] - 1
            before = before[smaller[before]]
            same = text[before] == c
            spread(text, before[~same], less)
            wave = before[same]
            found.append(wave)
        less[c] = [np.concatenate(found)]
        before = larger[c][0][::-1]
        before = before[before > 0] - 1
        spread(text, before[smaller[before]], less)
    end = np.array([len(text) - 1], np.int32)
    return np.concatenate([end, *[part for c in range(top) for part in (larger[c][0], less[c][0][::-1])]])


def by_first(text: np.ndarray, at: np.ndarray) -> dict[int, np.ndarray]:
    """Positions by their byte, in the order given."""
    first = text[at]
    order = np.argsort(first, kind="stable")
    values, begins = np.unique(first[order], return_index=True)
    return dict(zip(values.tolist(), np.split(at[order], begins[1:]), strict=True)) if len(at) else {}


def spread(text: np.ndarray, at: np.ndarray, lists: list[list[np.ndarray]]) -> None:
    for c, part in by_first(text, at).items():
        lists[c].append(part)


def words_at(text: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one number (zeros past the end)."""
    padded = np.concatenate([text.astype(np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(text), "<u8", padded.tobytes(), strides=(1,))


def common_length(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Whether the first ``limit`` bytes at positions ``a`` and ``b`` are equal, pair by pair."""
    equal = np.ones(len(a), bool)
    active, done = np.arange(len(a)), 0
    while len(active):
        x = words[np.minimum(a[active] + done, len(words) - 1)] ^ words[np.minimum(b[active] + done, len(words) - 1)]
        left = np.clip(limit[active] - done, 0, 8).astype(np.uint64)
        mask = np.where(left == 8, np.uint64(2**64 - 1), (np.uint64(1) << (np.uint64(8) * (left % np.uint64(8)))) - np.uint64(1))
        same = (x & mask) == 0
        equal[active[~same]] = False
        done += 8
        active = active[same & (limit[active] > done)]
    return equal


def stretch_names(text: np.ndarray, starts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks of the stretches from each start to the next, equal ones sharing a rank."""
    ends = np.append(starts[1:], len(text) - 1)
    which = np.searchsorted(starts, order)
    size = (ends - starts)[which] + 1
    same = size[1:] == size[:-1]
    near = np.flatnonzero(same)
    same[near] = common_length(words_at(text), order[near], order[near + 1], size[near])
    names = np.empty(len(starts), np.int64)
    names[which] = np.concatenate([[0], np.cumsum(~same)]) if len(order) else which
    return names


def ordered(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of ``names`` by their first ``depth`` names: pairs of ranks, doubled until they differ."""
    rank, reach = names, 1
    while len(rank) and rank.max() + 1 < len(rank) and reach < depth:
        after = np.concatenate([rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64)])
        pair = rank * (len(rank) + 1) + after
        _, rank = np.unique(pair, return_inverse=True)
        reach *= 2
    return np.argsort(rank, kind="stable")


def repeated_windows(data: np.ndarray, valid: np.ndarray, size: int) -> np.ndarray:
    """Which of the ``valid`` starts begin ``size`` bytes that begin at another valid start too.

    Neighbours in the suffix array share the longest prefixes.  Common prefixes
    are taken in text order (the permuted array), as far as ``size``.
    """
    order = suffix_array(data, size)
    keep = np.zeros(len(data), bool)
    keep[valid] = True
    order = order[keep[order]]
    before = np.full(len(data), -1, np.int32)
    before[order[1:]] = order[:-1]
    has = valid[before[valid] >= 0]
    equal = common_length(words_at(data), has, before[has], np.full(len(has), size))
    out = np.zeros(len(data), bool)
    out[has[equal]] = True
    out[before[has[equal]]] = True
    return out[valid]
