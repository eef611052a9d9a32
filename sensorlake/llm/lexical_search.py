"""Ranked search for the texts that share the most telling words with each item.

The terms of all items form one automaton, which every task gets. It counts the terms straight from the
texts, so no index of the texts exists: a first scan counts in how many texts each term stands, a second
one scores every text for all items and passes on each item's best alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm import hashing
from sensorlake.llm.pieces import ragged
from sensorlake.llm.scratch import Scratch, texts
from sensorlake.sources.tables import read_table

#: Terms are runs of letters, digits and all characters beyond ASCII. This maps bytes to their term's
#: form: A-Z in lower case, and a blank for each byte between terms.
_TERM_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
_TERM_TABLE = np.frombuffer(_TERM_BYTES, dtype=np.uint8)

#: Sums of scores stay exact in doubles up to here.
_EXACT = 1 << 53

#: Scores that one step holds: its texts times all items.
_STEP = 1 << 21

#: Candidates that a task holds before it drops those beyond each item's best.
_HELD = 1 << 18

#: Stands for a missing id, which comes after all others.
_NO_ID = np.iinfo(np.int64).max


class Items:
    """The items' terms as an automaton that finds whole terms only, and the items of each term."""

    def __init__(self, contents: list[str]):
        numbers: dict[str, int] = {}
        owners: list[list[int]] = []
        for item, text in enumerate(contents):
            # A term's bytes stand for themselves as characters, so that places in a text are cheap to keep.
            for term in dict.fromkeys(text.encode().translate(_TERM_BYTES).decode("latin-1").split(" ")):
                if term:
                    if term not in numbers:
                        numbers[term] = len(owners)
                        owners.append([])
                    owners[numbers[term]].append(item)
        self.n_items, self.n_terms = len(contents), len(owners)
        self.sizes = np.array([len(x) for x in owners], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.owners = np.array([i for x in owners for i in x], dtype=np.int64)
        self.automaton = ahocorasick.Automaton()
        for term, number in numbers.items():
            self.automaton.add_word(f" {term} ", number)  # the blanks guard the term's boundaries
        if numbers:
            self.automaton.make_automaton()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """How many terms each text has; then text, term and number of occurrences of each item term in it."""
        plain = _TERM_TABLE[data]
        starts, _, first = hashing.find_words(plain, offsets)
        found: list[int] = []
        ends = [0]
        if self.n_terms:
            raw = plain.tobytes().decode("latin-1")
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                found += [number for _, number in self.automaton.iter(f" {raw[start:end]} ")]
                ends.append(len(found))
        else:
            ends *= len(offsets)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(ends))
        pairs, times = np.unique(text * max(1, self.n_terms) + np.array(found, dtype=np.int64), return_counts=True)
        return np.diff(first), pairs // max(1, self.n_terms), pairs % max(1, self.n_terms), times


def _measure(shared: Broadcast):
    """Sums over a task's texts: in how many each term stands; then how many have terms, and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        sums = np.zeros(items.n_terms + 2, dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in hashing.text_groups(batch.column("text")):
                n, _, terms, _ = items.count(data, offsets)
                sums[:-2] += np.bincount(terms, minlength=items.n_terms)
                sums[-2:] += np.count_nonzero(n), n.sum()
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], names=["at", "n"])

    return run


class _Best:
    """The best texts of each item so far."""

    def __init__(self, n_items: int, k: int):
        self.k, self.parts, self.held = k, [], 0
        self.least = np.ones(n_items, dtype=np.int64)  # scores of 0 are no results

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        text, item = np.nonzero(scores >= self.least)
        self.parts.append((item, ids[text], scores[text, item]))
        self.held += len(text)
        if self.held > _HELD:
            item, _, score = self.found()
            full = np.bincount(item, minlength=len(self.least)) == self.k
            last = np.append(item[1:] != item[:-1], True)
            self.least[full] = score[last][full[item[last]]]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, ids and scores, each item's best first."""
        item, ids, score = (np.concatenate(x) for x in zip(*self.parts)) if self.parts else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((ids, -score, item))
        item, ids, score = item[order], ids[order], score[order]
        kept = np.arange(len(item)) - np.searchsorted(item, item) < self.k
        self.parts, self.held = [(item[kept], ids[kept], score[kept])], int(kept.sum())
        return self.parts[0]


def _rank(shared: Broadcast, weights: np.ndarray, n_texts: int, n_terms: int, k: int):
    """The task's best texts for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = _Best(items.n_items, k)
        step = max(1, _STEP // max(1, items.n_items))
        for batch in batches:
            names = np.asarray(batch.column("doc_id").fill_null(_NO_ID))
            for row, end, data, offsets in hashing.text_groups(batch.column("text")):
                n, text, term, times = items.count(data, offsets)
                lengths = np.array([50 + 50 * x * n_texts // max(1, n_terms) for x in n.tolist()], dtype=np.int64)
                share = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * lengths[text]))
                for first in range(0, end - row, step):
                    last = min(first + step, end - row)
                    part = slice(*np.searchsorted(text, [first, last]))
                    sizes = items.sizes[term[part]]
                    at = np.repeat((text[part] - first) * items.n_items, sizes) + ragged(items.owners, items.starts[term[part]], sizes)
                    each = np.repeat(share[part], sizes)
                    scores = np.bincount(at, each, (last - first) * items.n_items)
                    if scores.max(initial=0) < _EXACT:
                        scores = scores.astype(np.int64)
                    else:
                        scores = np.zeros(len(scores), dtype=np.int64)
                        np.add.at(scores, at, each)
                    best.add(names[row + first : row + last], scores.reshape(last - first, items.n_items))
        item, ids, score = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == _NO_ID), pa.array(score)], names=["item", "doc_id", "score"])

    return run


def rank_texts(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    block_chars: int = 20_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Each item's ``k`` highest-scoring texts: ``item_id, rank, doc_id, score``.

    A text's score adds, for each different term that it shares with the item, the term's weight (higher
    for terms in fewer texts) times a share that grows with its occurrences and falls with the text's
    length. Equal scores are ranked by ``doc_id``, missing ids last; texts without a common term are no
    results. A null or empty text has no terms; each repeated row counts as a text. Equal items count once;
    items that share only their id are ranked each. Every task holds the terms of about ``block_chars``
    characters of items; more items take further scans. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "lexical-search")
    rows = texts(docs, id_col, text_col).select("doc_id", "text")
    wanted = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text")).where("text is not null").distinct()
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // block_chars
    found = None
    for block in range(blocks):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        automaton = spark.sparkContext.broadcast(known := Items([x.text for x in part]))
        sums = np.zeros(known.n_terms + 2, dtype=np.int64)
        for at, n in rows.select("text").mapInArrow(_measure(automaton), "at long, n long").groupBy("at").agg(F.sum("n")).collect():
            sums[at] = n
        n_texts, n_terms = sums[-2:].tolist()
        weights = [math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in sums[:-2].tolist()]
        ranked = rows.mapInArrow(_rank(automaton, np.array(weights, dtype=np.int64), n_texts, n_terms, k), "item long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        names = spark.createDataFrame([(i, x.item_id) for i, x in enumerate(part)], "item long, item_id long")
        ranked = ranked.withColumn("rank", place).where(F.col("rank") <= k).join(F.broadcast(names), "item")
        ranked = scratch.keep(ranked.select("item_id", "rank", "doc_id", "score"), f"block-{block}")
        automaton.unpersist()
        found = ranked if found is None else found.union(ranked)
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most with each benchmark item."""
    return rank_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
