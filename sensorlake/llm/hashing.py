"""Whole texts as numpy arrays: words, hashes of any stretch, and anchors of equal windows.

Executors receive texts in Arrow batches. The functions here work on the UTF-8 bytes of many
texts at once, so the cost per word is a few array operations and no Python loop. Hashes are
sums of values times powers of an odd base modulo 2**64; the hash of any stretch then follows
from two running totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts of a batch are worked on in groups of about this many bytes (one long text may exceed it).
GROUP_BYTES = 1 << 20

#: The white space that separates words: tab, line feed, vertical tab, form feed, return, blank.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64); one-to-one."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _power_tables(which: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a base and of its inverse, kept between calls."""
    have = _powers.get(which)
    if have is None or len(have[0]) < n:
        size = max(n, GROUP_BYTES + 1)
        base = _BASES[which]
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        have = _powers[which] = (tables[0], tables[1])
    return have


class Stretches:
    """Hashes of any stretch ``values[start:end]`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, which: int = 0):
        self.powers, self.inverse = _power_tables(which, len(values) + 1)
        self.totals = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=self.totals[1:])

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.totals[ends] - self.totals[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all windows of ``length`` values, by their start."""
        n = max(0, len(self.totals) - length)
        return mix((self.totals[length:] - self.totals[:n]) * self.inverse[:n]) if n else np.zeros(0, np.uint64)


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into groups of whole texts: first row, end row, bytes, offsets.

    ``offsets`` has one more entry than rows and counts from the group's first byte. A null
    is an empty text.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + group_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of all words, and where each text's words begin among them.

    A word is a longest run of bytes other than white space within one text.
    """
    solid = np.zeros(len(data) + 2, dtype=bool)
    solid[1:-1] = ~IS_SPACE[data]
    starts = solid[1:] & ~solid[:-1]
    ends = solid[:-1] & ~solid[1:]
    edges = offsets[1:-1]
    inner = edges[(edges > 0) & (edges < len(data))]
    touching = inner[solid[inner] & solid[inner + 1]]
    starts[touching] = True
    ends[touching] = True
    word_starts = np.flatnonzero(starts)
    return word_starts, np.flatnonzero(ends), np.searchsorted(word_starts, offsets)


#: Which bits of eight bytes belong to a stretch that has 0 to 8 bytes left.
_LEFT = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``data[start:end]`` of bytes, however long.

    Eight bytes at a time are mixed with their place in the stretch, so no regular pattern of letters
    cancels out. That costs less than ``Stretches`` for short stretches, each of which must be named.
    """
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    sizes = ends - starts
    total = mix(eights[starts] & _LEFT[np.minimum(sizes, 8)])
    long = np.flatnonzero(sizes > 8)
    if len(long):
        more = (sizes[long] - 1) // 8
        first = np.cumsum(more) - more
        place = np.arange(int(more.sum())) - np.repeat(first, more) + 1
        left = np.repeat(sizes[long], more) - 8 * place
        values = eights[np.repeat(starts[long], more) + 8 * place] & _LEFT[np.minimum(left, 8)]
        total[long] += np.add.reduceat(mix(values ^ mix(place)), first)
    return mix(total + sizes.astype(np.uint64) * np.uint64(_BASES[0]))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case; all others as they are."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


#: Bits that hold a piece's place while anchors are searched; longer texts are searched in blocks.
PLACE_BITS = 26


def anchors(pieces: np.ndarray, first_piece: np.ndarray, last_piece: np.ndarray, pieces_per_window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window: its piece with the least hash, the leftmost of equals.

    ``pieces`` are hashes of all short pieces by start; windows start at the positions from
    ``first_piece`` to before ``last_piece`` of each text. Equal windows have the same anchor at
    the same place within them, wherever they stand. Returns the window starts and the anchor
    position of each.
    """
    counts = np.maximum(last_piece - first_piece, 0)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.uint64((1 << PLACE_BITS) - 1)
    block = int(low) - pieces_per_window
    places = []
    for start in range(0, len(pieces) - pieces_per_window + 1, block):
        part = pieces[start : start + block + pieces_per_window - 1]  # blocks overlap by all but one piece of a window
        least = (part & ~low) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while 2 * width <= pieces_per_window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = pieces_per_window - width
        if rest:
            least = np.minimum(least[:-rest], least[rest:])
        places.append((least & low).astype(np.int64) + start)
    windows = np.repeat(first_piece - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(total)
    return windows, np.concatenate(places)[windows]


def join_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one blank, as a string column."""
    chosen = np.flatnonzero(kept)
    last_of_text = np.ones(len(chosen), dtype=bool)
    text_of = np.searchsorted(first, chosen, side="right")
    last_of_text[:-1] = text_of[1:] != text_of[:-1]
    step = np.zeros(len(data) + 2, dtype=np.int8)
    stops = ends[chosen] + ~last_of_text
    step[starts[chosen]] += 1
    step[stops] -= 1
    inside = np.cumsum(step[: len(data)], dtype=np.int8) > 0
    spaced = data.copy()
    spaced[ends[chosen][~last_of_text]] = 32
    before = np.concatenate(([0], np.cumsum(inside)))[offsets].astype(np.int32)
    return strings_of(spaced[inside], before)


def strings_of(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column from UTF-8 bytes and the offsets of its rows."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of number lists, and the row of each; a null list is empty."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    return np.asarray(column.flatten()), np.repeat(np.arange(len(column)), lengths)
