"""Suffix arrays by induced sorting, and common prefixes of neighbouring suffixes."""

from __future__ import annotations

import numpy as np

from sensorlake.llm import hashing


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them (S); the others are L. The last symbol is the least."""
    run_starts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    symbols = text[run_starts]
    rises = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(rises, np.diff(np.append(run_starts, len(text))))


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes, from leftmost-smaller ones in order: first the larger, then the smaller ones follow."""
    size = int(text.max()) + 1

    def scan(symbols: range, seeds: list[np.ndarray], wanted: np.ndarray, step: int) -> list[list[np.ndarray]]:
        buckets: list[list[np.ndarray]] = [[] for _ in range(size)]

        def spread(found: np.ndarray) -> None:
            before = found[found > 0] - 1
            before = before[wanted[before]]
            into = text[before]
            order = np.argsort(into, kind="stable")
            before, into = before[order], into[order]
            cuts = np.flatnonzero(into[1:] != into[:-1]) + 1
            for part in np.split(before, cuts) if len(before) else ():
                buckets[text[part[0]]].append(part)

        for symbol in symbols:
            done = 0
            while done < len(buckets[symbol]):  # a bucket grows while runs of its symbol are followed
                spread(buckets[symbol][done])
                done += 1
            spread(seeds[symbol][::step])
        return buckets

    nothing = np.zeros(0, dtype=np.int64)

    def by_symbol(places: np.ndarray) -> list[np.ndarray]:
        cuts = np.searchsorted(text[places], np.arange(size + 1))
        return [places[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    leftmost = leftmost[np.argsort(text[leftmost], kind="stable")]
    larger = [np.concatenate([*x, nothing]) for x in scan(range(size), by_symbol(leftmost), ~small, 1)]
    smaller = [np.concatenate([*x, nothing])[::-1] for x in scan(range(size - 1, -1, -1), larger, small, -1)]
    smaller[text[-1]] = np.append(len(text) - 1, smaller[text[-1]])
    return np.concatenate([part for pair in zip(larger, smaller) for part in pair])


def _order_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string over a large alphabet, by doubling what is compared."""
    rank, width = names.astype(np.int64), 1
    while True:
        after = np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), dtype=np.int64))[: len(rank)]
        keys = rank * (int(rank.max()) + 2) + after
        _, rank = np.unique(keys, return_inverse=True)
        if int(rank.max()) == len(rank) - 1:
            return np.argsort(rank)
        width *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. ``text`` holds small numbers; its last symbol is 0 and stands nowhere else.

    Suffixes smaller than the next, with a larger one before them, are leftmost-smaller. The stretches
    between them are sorted by induction and named by rank, and the string of names, at most half as
    long, is sorted in turn. From these suffixes' order that of all others follows.
    """
    small = _smaller_than_next(text)
    leftmost = np.flatnonzero(small & np.append(False, ~small[:-1]))
    if len(leftmost) > 1:
        order = _induce(text, small, leftmost)
        is_leftmost = np.zeros(len(text), dtype=bool)
        is_leftmost[leftmost] = True
        ordered = order[is_leftmost[order]]
        ends = np.append(leftmost[1:] + 1, len(text))
        hashes = hashing.Stretches(hashing.mix(text.astype(np.uint64) + np.uint64(1))).hash(leftmost, ends)
        at = np.searchsorted(leftmost, ordered)
        names = np.empty(len(leftmost), dtype=np.int64)
        names[at] = np.cumsum(np.append(0, hashes[at[1:]] != hashes[at[:-1]]))
        leftmost = leftmost[_order_names(names)]
    return _induce(text, small, leftmost)


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each place, whether the ``length`` symbols from there also stand elsewhere in ``text``.

    Common prefixes are taken in text order, each suffix with its neighbour in the suffix array, and
    only as far as ``length``.
    """
    order = suffix_array(text)
    neighbour = np.empty(len(text), dtype=np.int64)
    neighbour[order[1:]] = order[:-1]
    neighbour[order[0]] = len(text)
    places = np.flatnonzero((np.arange(len(text)) + length <= len(text)) & (neighbour + length <= len(text)))
    stretches = hashing.Stretches(hashing.mix(text.astype(np.uint64) + np.uint64(1)))
    width = 8
    while len(places):
        reach = min(width, length)
        a, b = places, neighbour[places]
        places = places[stretches.hash(a, a + reach) == stretches.hash(b, b + reach)]
        if reach == length:
            break
        width *= 2
    found = np.zeros(len(text), dtype=bool)
    found[places] = True
    found[neighbour[places]] = True
    return found
