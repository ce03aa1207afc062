"""Suffix arrays by two-stage sorting, over many short texts at once, in numpy.

A suffix is *rising* if it is smaller than the suffix one place on. Only rising suffixes are
sorted directly. The others follow from them: scanning the buckets of first symbols in ascending
order, each suffix met puts the one before it, if that isn't rising, next in its own bucket.

Orders and common prefixes are exact up to a given depth.
"""

from __future__ import annotations

import numpy as np

PACK = 7  # symbols of nine bits in a 64-bit word
END = 0  # symbol behind each text; bytes are 1 to 256


def packed(symbols: np.ndarray) -> np.ndarray:
    """At each place, the next ``PACK`` symbols as one number."""
    padded = np.concatenate([symbols, np.zeros(PACK, symbols.dtype)]).astype(np.uint64)
    out = np.zeros(len(symbols), np.uint64)
    for k in range(PACK):
        out = (out << np.uint64(9)) | padded[k:k + len(symbols)]
    return out


def rising(symbols: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than the next; a run of equal symbols is as its end is."""
    step = np.concatenate([np.diff(symbols.astype(np.int16)), [-1]])
    places = np.where(step != 0, np.arange(len(step)), len(step))
    return step[np.minimum.accumulate(places[::-1])[::-1]] > 0


def sort_directly(places: np.ndarray, pack: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of their suffixes' first ``depth`` symbols."""
    order = np.argsort(pack[places], kind="stable")
    places = places[order]
    keys = pack[places]
    group = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))
    open_ = np.arange(len(places))
    for offset in range(PACK, depth, PACK):
        own = group[open_]
        tied = np.zeros(len(own), bool)
        same = own[1:] == own[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        open_ = open_[tied]
        if not len(open_):
            break
        own, at = group[open_], places[open_] + offset
        keys = np.where(at < len(pack), pack[np.minimum(at, len(pack) - 1)], 0)
        order = np.lexsort((keys, own))
        places[open_], keys = places[open_][order], keys[order]
        new = np.concatenate([[True], (own[1:] != own[:-1]) | (keys[1:] != keys[:-1])])
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(own)), 0))]  # a name that sorts as its place does
    return places


def suffix_array(symbols: np.ndarray, pack: np.ndarray, depth: int) -> np.ndarray:
    """The places of all suffixes, sorted by their first ``depth`` symbols."""
    up = rising(symbols)
    direct = sort_directly(np.flatnonzero(up & (symbols != END)), pack, depth)
    cuts = np.searchsorted(symbols[direct], np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
    out = []
    for symbol in range(257):
        if symbol == END:
            bucket = [np.flatnonzero(symbols == END)]
        else:
            bucket = [np.concatenate(waiting[symbol])] if waiting[symbol] else []
            while bucket and len(bucket[-1]):
                before = bucket[-1] - 1
                before = before[before >= 0]
                bucket.append(before[(symbols[before] == symbol) & ~up[before]])
            bucket.append(direct[cuts[symbol]:cuts[symbol + 1]])
        whole = np.concatenate(bucket)
        out.append(whole)
        before = whole[whole > 0] - 1
        before = before[symbols[before] > symbol]
        first = symbols[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        edges = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]])) if len(first) else []
        for part in np.split(before, edges[1:]) if len(first) else []:
            waiting[symbols[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(suffixes: np.ndarray, pack: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix but the first: how many symbols it shares with the one before it, up to ``depth``."""
    shared = np.zeros(len(suffixes), np.int64)
    sizes = np.uint64(1) << np.arange(0, 9 * PACK, 9, dtype=np.uint64)  # least numbers of one, two, ... symbols
    open_ = np.arange(1, len(suffixes))
    for offset in range(0, depth, PACK):
        x, y = (np.minimum(suffixes[i] + offset, len(pack) - 1) for i in (open_, open_ - 1))
        differ = pack[x] ^ pack[y]
        shared[open_] += PACK - np.searchsorted(sizes, differ, "right")
        open_ = open_[differ == 0]
    return np.minimum(shared, depth)
