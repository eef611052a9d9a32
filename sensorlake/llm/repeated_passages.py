"""Removal of word passages that stand in more than one place of a text collection.

The collection is read as a de Bruijn graph. Its nodes are short runs of words (``piece``),
thinned out to those that anchor some window of ``window`` words; its edges are the stretches
from one node to the next. A node that is always reached and left by the same edges doesn't
branch, and neighbouring nodes of that kind join into one path: each place of the path has the
same words, so the whole stretch is repeated without a look at its single windows. Only windows
where paths branch are compared, by a 128-bit hash of all their words.

Shuffled data: one row per node (about every tenth word), then rows of repeated nodes only.
Counts combine before the shuffle, so a passage that a third of all texts share adds one row
per task. Texts are shuffled to meet their marks, never gathered by content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import hashing
from sensorlake.llm.scratch import Scratch, texts
from sensorlake.sources.tables import read_table

UNIQUE, PATH, BRANCH = 0, 1, 2


class _Graph:
    """Words, windows and nodes of one group of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int, piece: int):
        self.window, self.piece = window, piece
        self.starts, self.ends, self.first = hashing.find_words(data, offsets)
        self.words = hashing.hash_words(data, self.starts, self.ends)
        self.stretches = hashing.Stretches(self.words)
        self.pieces = self.stretches.windows(piece)
        last = np.maximum(self.first[1:] - window + 1, self.first[:-1])
        self.windows, anchor = hashing.anchors(self.pieces, self.first[:-1], last, window - piece + 1)
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = anchor[1:] != anchor[:-1]
        self.nodes = anchor[new]
        self.node_of_window = np.cumsum(new) - 1
        self.text = np.searchsorted(self.first, self.nodes, side="right") - 1

    def _neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """For each node, where the edge into it begins and the edge out of it ends."""
        begin, end = self.first[self.text].copy(), self.first[self.text + 1].copy()
        joined = self.text[1:] == self.text[:-1]
        begin[1:][joined] = self.nodes[:-1][joined]
        end[:-1][joined] = self.nodes[1:][joined] + self.piece
        return begin, end

    def edges(self) -> np.ndarray:
        """One hash for the edges into and out of each node; a text's first and last edges are marked as such."""
        begin, end = self._neighbours()
        into = self.stretches.hash(begin, self.nodes + self.piece)
        out = self.stretches.hash(self.nodes, end)
        ends = (begin == self.first[self.text]).astype(np.uint64) + np.uint64(2) * (end == self.first[self.text + 1]).astype(np.uint64)
        return hashing.mix(into * np.uint64(3) + out + ends)

    def marked(self, marks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which windows lie on repeated paths, and which must be compared."""
        values, rows = hashing.list_values(marks)
        kind = np.zeros(len(self.nodes), dtype=np.int8)
        at = np.searchsorted(self.nodes, self.first[rows] + (values >> 1))
        kind[at] = np.where(values & 1, BRANCH, PATH)
        on_path = kind == PATH
        follows = np.zeros(len(kind), dtype=bool)
        follows[1:] = on_path[1:] & on_path[:-1] & (self.text[1:] == self.text[:-1])
        heads = np.flatnonzero(on_path & ~follows)
        tails = np.flatnonzero(on_path & ~np.append(follows[1:], False))
        begin, end = self._neighbours()
        left, right = begin[heads], end[tails] - self.window + 1
        whole = right > left
        step = np.zeros(len(self.words) + 1, dtype=np.int32)
        np.add.at(step, left[whole], 1)
        np.subtract.at(step, right[whole], 1)
        repeated = (np.cumsum(step) > 0)[self.windows]
        owner = kind[self.node_of_window] if len(kind) else np.zeros(0, np.int8)
        return repeated, (owner == BRANCH) | ((owner == PATH) & ~repeated)


def _find_nodes(window: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("row_key"))
            for row, end, data, offsets in hashing.text_groups(batch.column("text")):
                graph = _Graph(data, offsets, window, piece)
                if len(graph.nodes):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(graph.pieces[graph.nodes].view(np.int64)),
                            pa.array(graph.edges().view(np.int64)),
                            pa.array(keys[row:end][graph.text]),
                            pa.array((graph.nodes - graph.first[graph.text]).astype(np.int32)),
                        ],
                        names=["node", "edges", "row_key", "place"],
                    )

    return run


def _windows_to_compare(window: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("marks").is_valid())
            keys = np.asarray(batch.column("row_key"))
            for row, end, data, offsets in hashing.text_groups(batch.column("text")):
                graph = _Graph(data, offsets, window, piece)
                _, open_ = graph.marked(batch.column("marks")[row:end])
                at = graph.windows[open_]
                text = graph.text[graph.node_of_window[open_]]
                other = hashing.Stretches(graph.words, which=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(graph.stretches.hash(at, at + window).view(np.int64)),
                        pa.array(other.hash(at, at + window).view(np.int64)),
                        pa.array(keys[row:end][text]),
                        pa.array((at - graph.first[text]).astype(np.int32)),
                    ],
                    names=["hash_a", "hash_b", "row_key", "place"],
                )

    return run


def _remove(window: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in hashing.text_groups(batch.column("text")):
                graph = _Graph(data, offsets, window, piece)
                repeated, _ = graph.marked(batch.column("marks")[row:end])
                places, rows = hashing.list_values(batch.column("places")[row:end])
                starts = np.concatenate((graph.windows[repeated], graph.first[rows] + places)).astype(np.int64)
                step = np.zeros(len(graph.words) + 1, dtype=np.int32)
                np.add.at(step, starts, 1)
                np.subtract.at(step, starts + window, 1)
                removed = np.cumsum(step[:-1]) > 0
                total = np.concatenate(([0], np.cumsum(removed)))[graph.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[row:end],
                        pa.array(np.diff(graph.first).astype(np.int64)),
                        pa.array(np.diff(total).astype(np.int64)),
                        hashing.join_words(data, offsets, graph.starts, graph.ends, graph.first, ~removed),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return run


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, piece: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts anywhere else.

    Returns ``doc_id, n_words, n_removed, kept_text`` for each row of ``docs``; the kept words are
    joined by one blank. "Anywhere else" includes the same text. Windows are judged on the input,
    not on what is left. A null or empty text, and one of fewer words than a window, keeps all it
    has. Rows may repeat or lack an id: a repeated row counts as another place, so both copies
    lose their shared passages. Other columns of ``docs`` are ignored. ``piece`` (words of a node)
    affects speed alone.
    """
    piece = piece or max(1, window // 3)
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeated-passages")
    rows = texts(docs, id_col, text_col)
    nodes = scratch.keep(
        rows.select("row_key", "text").mapInArrow(
            _find_nodes(window, piece), "node long, edges long, row_key long, place int"
        ),
        "nodes",
    )
    repeated = (
        nodes.groupBy("node")
        .agg(F.count("*").alias("n"), F.min("edges").alias("least"), F.max("edges").alias("most"))
        .where("n > 1")
        .select("node", (F.col("least") != F.col("most")).cast("int").alias("branches"))
    )
    marks = scratch.keep(
        nodes.join(repeated, "node")
        .groupBy("row_key")
        .agg(F.collect_set(F.col("place").cast("long") * 2 + F.col("branches")).alias("marks")),
        "marks",
    )
    scratch.drop("nodes")
    windows = scratch.keep(
        rows.select("row_key", "text")
        .join(marks, "row_key")
        .mapInArrow(_windows_to_compare(window, piece), "hash_a long, hash_b long, row_key long, place int"),
        "windows",
    )
    same = windows.groupBy("hash_a", "hash_b").count().where("count > 1").drop("count")
    places = windows.join(same, ["hash_a", "hash_b"]).groupBy("row_key").agg(F.collect_set("place").alias("places"))
    return (
        rows.join(marks, "row_key", "left")
        .join(places, "row_key", "left")
        .mapInArrow(_remove(window, piece), "doc_id long, n_words long, n_removed long, kept_text string")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document without its passages of 35 words that stand elsewhere too."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
