"""Test items that leaked into training texts, found in spite of small changes.

An item may occur with a few characters changed, added or missing: its error budget. Cut into one
piece more than the budget allows errors, at least one piece must occur unchanged. One automaton finds
all pieces in a single run over a text; around a hit, Myers' bit-parallel method gives the edit distance
between the whole item and the best matching part of the text. Items are the small side. They go to all tasks in
blocks of bounded size, and each block is matched with all texts.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import hashing
from sensorlake.llm.scratch import texts
from sensorlake.sources.tables import read_table


#: From this character on, scripts put no blanks between words (Chinese, Japanese) or seldom need them.
FIRST_UNSPACED = "\u2e80"


def normalised(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Texts in lower case with one blank between words, in groups with their first row."""
    for row, _, data, offsets in hashing.text_groups(pc.utf8_lower(column)):
        starts, ends, first = hashing.find_words(data, offsets)
        yield row, hashing.join_words(data, offsets, starts, ends, first, np.ones(len(starts), dtype=bool))


def best_distance(item: str, text: str, most: int) -> int | None:
    """The least edit distance between ``item`` and any part of ``text``, if it is at most ``most``."""
    masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        masks[char] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance, best = full, 0, len(item), len(item)
    for char in text:
        equal = masks.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | ~(diagonal | plus) & full
        down = plus & diagonal
        distance += bool(up & top) - bool(down & top)
        best = min(best, distance)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(diagonal | up) & full
        minus = up & diagonal
    return best if best <= most else None


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` isn't part of longer words; scripts written without blanks have no such words."""
    joined = lambda a, b: all(x.isalnum() and x < FIRST_UNSPACED for x in (a, b))
    return not (start and joined(text[start - 1], text[start])) and not (end < len(text) and joined(text[end - 1], text[end]))


class Matcher:
    """Finds a block of items in texts; those under ``exact_below`` characters as whole words without a change."""

    def __init__(self, items: tuple[str, ...], error_rate: float, exact_below: int):
        self.items = items
        self.exact_below = exact_below
        self.budgets = [int(len(item) * error_rate) if len(item) >= exact_below else 0 for item in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (item, budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                pieces[item[start:end]].append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The items that occur in a normalised text, with their least distances."""
        if not self.items:
            return {}
        places: dict[int, set[int]] = defaultdict(set)
        for end, owners in self.automaton.iter(text):
            for number, offset in owners:
                places[number].add(end + 1 - offset)
        found = {}
        for number, starts in places.items():
            item, budget = self.items[number], self.budgets[number]
            if len(item) < self.exact_below:
                if any(stands_alone(text, start, start + len(item)) for start in starts):
                    found[number] = 0
                continue
            if item in text:
                found[number] = 0
                continue
            done, best = -1, None
            for start in sorted(starts):
                # One stretch covers all hits whose places differ by no more than the budget.
                if start > done:
                    done = start + budget
                    part = text[max(0, start - budget) : done + len(item) + budget]
                    distance = best_distance(item, part, budget)
                    if distance is not None and (best is None or distance < best):
                        best = distance
            if best is not None:
                found[number] = best
        return found


@functools.lru_cache(maxsize=2)
def _matcher(items: tuple[str, ...], error_rate: float, exact_below: int) -> Matcher:
    return Matcher(items, error_rate, exact_below)


def _search(ids: list[int | None], items: tuple[str, ...], error_rate: float, exact_below: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(items, error_rate, exact_below)
        for batch in batches:
            rows, numbers, distances, sizes = [], [], [], []
            for row, group in normalised(batch.column("text")):
                for i, text in enumerate(group.to_pylist()):
                    for number, distance in matcher.find(text).items():
                        rows.append(row + i)
                        numbers.append(ids[number])
                        distances.append(distance)
                        sizes.append(len(items[number]))
            hit = batch.select(["doc_id", "row_key"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*hit.columns, pa.array(numbers, pa.int64()), pa.array(distances, pa.int32()), pa.array(sizes, pa.int32())],
                names=["doc_id", "row_key", "item_id", "distance", "item_chars"],
            )

    return run


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.05,
    exact_below: int = 40,
    block_chars: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, row_key, item_id, distance, item_chars`` for each text and each item that it contains.

    An item occurs if some part of the text is within ``error_rate`` times the item's length of it in
    edit distance; letter case and the kind and amount of white space don't count. Items of fewer than
    ``exact_below`` characters must stand there unchanged and as whole words. They can be common phrases,
    so ``item_chars``, an item's length, lets the caller decide. Null and blank items match nothing, nor
    does a null or empty text. Repeated rows or items give repeated results.
    Items are matched in blocks of about ``block_chars`` characters. Other columns are ignored.
    """
    chosen = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where(
        "text is not null"
    )
    size = chosen.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    rows = texts(docs, id_col, text_col)
    found = None
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        column = part.column("text").combine_chunks()
        plain = [text for _, group in normalised(column) for text in group.to_pylist()]
        kept = [(i, text) for i, text in zip(part.column("item_id").to_pylist(), plain) if text]
        search = _search([i for i, _ in kept], tuple(text for _, text in kept), error_rate, exact_below)
        hits = rows.mapInArrow(search, "doc_id long, row_key long, item_id long, distance int, item_chars int")
        found = hits if found is None else found.union(hits)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of document and benchmark item that it contains."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("row_key")
