"""Splitting texts into pieces for a tokenizer, and encoding each distinct piece once.

Most texts use common characters alone. Their pieces follow from the classes of neighbouring
characters, so a whole group of texts is split by array operations. A table keeps the token ids
of every piece that a worker has met, found by the piece's hash.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd

from sensorlake.llm import hashing

#: Characters below this one, but for the apostrophe and a capital I with a dot, count as common.
COMMON = 0x250

SPACE, LETTER, NUMBER, OTHER = range(4)

#: A worker forgets its pieces beyond this many; it affects speed alone.
REMEMBERED = 500_000


def _class_of(char: str) -> int:
    if char in "\t\n\v\f\r \x85\xa0":
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(char)[0], OTHER)


_CLASSES = np.array([_class_of(chr(i)) for i in range(COMMON)], dtype=np.int8)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)


def are_common(texts: list[str]) -> np.ndarray:
    """Which texts have common characters alone and no special token's first characters."""
    points = code_points("".join(texts))
    rare = (points >= COMMON) | (points == ord("'")) | (points == 0x130)
    rare[:-1] |= (points[:-1] == ord("<")) & (points[1:] == ord("|"))
    edges = np.cumsum([0, *map(len, texts)])
    return np.diff(np.concatenate(([0], np.cumsum(rare)))[edges]) == 0


def _runs(points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of each character, and where a run of one class begins within a text."""
    classes = _CLASSES[points]
    begins = np.ones(len(classes), dtype=bool)
    begins[1:] = classes[1:] != classes[:-1]
    begins[first[first < len(classes)]] = True
    return classes, begins


def word_pieces(points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters, single digits and runs of other marks; white space is dropped."""
    classes, begins = _runs(points, first)
    starts = np.flatnonzero(begins | (classes == NUMBER))
    ends = np.append(starts[1:], len(points))
    solid = classes[starts] != SPACE
    return starts[solid], ends[solid]


def spaced_pieces(points: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters, digits or other marks, each with one blank before it, and runs of white space.

    Of white space before a run, the last character stands apart from the rest: a blank joins the run.
    """
    classes, begins = _runs(points, first)
    n = len(points)
    text_begins = np.zeros(n + 1, dtype=bool)
    text_begins[first] = True
    text_begins[n] = True
    space = classes == SPACE
    last = np.zeros(n, dtype=bool)
    last[:-1] = space[:-1] & begins[1:] & ~text_begins[1:-1]
    joins = last & (points == 32)
    starts = begins | last
    starts[1:][joins[:-1]] = False
    starts = np.flatnonzero(starts)
    return starts, np.append(starts[1:], n)


def ragged(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``values[start : start + size]`` end to end."""
    shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return values[shift + np.arange(len(shift))]


class PieceTable:
    """Token ids by piece; ``encode`` gives the ids of new pieces end to end, and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.index = pd.Index(np.zeros(0, dtype=np.uint64))
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)

    def look_up(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces end to end, and how many each piece has."""
        hashes = hashing.hash_words(points.view(np.uint8), 4 * starts, 4 * ends)
        if len(self.index) > REMEMBERED:
            self._forget()
        at = self.index.get_indexer(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            fresh, one = np.unique(hashes[new], return_index=True)
            where = new[one]
            text = points.astype("<u4").tobytes()
            pieces = [text[4 * a : 4 * b].decode("utf-32-le") for a, b in zip(starts[where].tolist(), ends[where].tolist())]
            ids, sizes = self.encode(pieces)
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(sizes) - sizes))
            self.sizes = np.concatenate((self.sizes, sizes))
            self.ids = np.concatenate((self.ids, ids))
            at[new] = len(self.index) + np.searchsorted(fresh, hashes[new])
            self.index = self.index.append(pd.Index(fresh))
        sizes = self.sizes[at]
        return ragged(self.ids, self.starts[at], sizes), sizes


def category(letter: str) -> str:
    """All characters of a Unicode category, as ranges for a bracket expression."""
    ranges: list[list[int]] = []
    for point in range(sys.maxunicode + 1):
        if unicodedata.category(chr(point))[0] == letter:
            if ranges and ranges[-1][1] == point - 1:
                ranges[-1][1] = point
            else:
                ranges.append([point, point])
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)
