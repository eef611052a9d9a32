"""Removal of byte strings that stand in more than one place of a text collection, by suffix arrays.

A suffix array of all texts would fit no machine, so shards hold what can repeat. Every string of
``length`` bytes has an anchor, its piece with the least hash; equal strings have equal anchors. The
strings of one anchor overlap in one stretch of text. An anchor that occurs once is dropped. Stretches
that are equal throughout count as one with its number of copies. What differs around the same anchor
goes to one shard, where induced sorting brings equal strings together, however the texts around differ.
An anchor with too many different surroundings for one shard gives way to longer ones: its strings are dealt
by where they start, and by the bytes that all strings starting thereabouts share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import hashing
from sensorlake.llm.pieces import ragged
from sensorlake.llm.scratch import Scratch, texts
from sensorlake.llm.suffixes import repeated_starts
from sensorlake.sources.tables import read_table

#: A task sorts stretches in shards of about this many bytes; one anchor's stretches stay together.
SHARD_BYTES = 1 << 21

#: An anchor whose different stretches have more bytes than this is crowded: longer anchors take its place.
CROWDED_BYTES = 1 << 22


def _find_stretches(length: int, piece: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("row_key"))
            for row, end, data, offsets in hashing.text_groups(batch.column("text")):
                stretches = hashing.Stretches(hashing.BYTE_VALUES[data])
                pieces = stretches.windows(piece)
                last = np.maximum(offsets[1:] - length + 1, offsets[:-1])
                windows, anchor = hashing.anchors(pieces, offsets[:-1], last, length - piece + 1)
                if not len(windows):
                    continue
                heads = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
                first, count = windows[heads], np.diff(np.append(heads, len(windows)))
                inner = anchor[heads] - first
                text = np.searchsorted(offsets, first, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(pieces[anchor[heads]].view(np.int64)),
                        pa.array(hashing.mix(stretches.hash(first, first + count + length - 1) + inner.astype(np.uint64)).view(np.int64)),
                        pa.array(keys[row:end][text]),
                        pa.array((first - offsets[text]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        pa.array(inner.astype(np.int32)),
                    ],
                    names=["anchor", "stretch", "row_key", "place", "strings", "inner"],
                )

    return run


def _cut_stretches(length: int):
    """The bytes of the stretches that a text stands for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
                raw = text.as_buffer().to_pybytes()
                for x in wanted:
                    cut = raw[x["place"] : x["place"] + x["strings"] + length - 1]
                    for values, value in zip(out, (x["anchor"], x["stretch"], x["copies"], x["inner"], cut)):
                        values.append(value)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([*map(pa.array, out, types)], names=["anchor", "stretch", "copies", "inner", "bytes"])

    return run


def _sort_shards(length: int):
    """Runs of repeated strings in each stretch, from stretches in the order of their anchors."""

    def judge(rows: list[tuple]) -> pa.RecordBatch:
        joined = np.frombuffer(b"".join(x[3] for x in rows), dtype=np.uint8)
        sizes = np.array([len(x[3]) for x in rows])
        starts = np.cumsum(sizes + 1) - sizes - 1
        # Stretches end in a symbol of their own, so no string reaches from one into the next.
        text = np.ones(int(sizes.sum()) + len(rows) + 1, dtype=np.int64)
        text[-1] = 0
        text[ragged(np.arange(len(text)), starts, sizes)] = joined.astype(np.int64) + 2
        strings = sizes - length + 1
        at = ragged(np.arange(len(text)), starts, strings)
        of = np.repeat(np.arange(len(rows)), strings)
        again = repeated_starts(text, length)[at] | (np.array([x[2] for x in rows]) > 1)[of]
        heads = again & np.append(True, ~again[:-1] | (of[1:] != of[:-1]))
        tails = again & np.append(~again[1:] | (of[1:] != of[:-1]), True)
        first, last, of = at[heads] - starts[of[heads]], at[tails] - starts[of[tails]], of[heads]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([rows[i][0] for i in of], pa.int64()),
                pa.array([rows[i][1] for i in of], pa.int64()),
                pa.array(first.astype(np.int32)),
                pa.array((last - first + 1).astype(np.int32)),
            ],
            names=["anchor", "stretch", "first", "strings"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(x).to_pylist() for x in ("anchor", "stretch", "copies", "bytes"))):
                if size > SHARD_BYTES and row[0] != held[-1][0]:
                    yield judge(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield judge(held)

    return run


def _part_crowded(stretches: DataFrame, length: int, width: int) -> DataFrame:
    """Parts of stretches, each with the strings that start in one range of ``width`` places before the anchor.

    Equal strings start equally far before their anchor, so they meet in one range. All strings of a range
    share ``length - width + 1`` bytes; these are the part's own anchor, ``part_anchor``.
    """
    near = F.col("inner") - F.octet_length("bytes") + length  # how far before the anchor the last string starts
    ranges = stretches.withColumn("range", F.explode(F.sequence(F.floor(near / width), F.floor(F.col("inner") / width))))
    ranges = ranges.withColumn("range", F.col("range").cast("int")).withColumn("far", F.least("inner", (F.col("range") + 1) * width - 1))
    strings = F.col("far") - F.greatest(near, F.col("range") * width) + 1
    shared = F.substring("bytes", F.col("inner") - F.col("range") * width + 1, F.lit(length - width + 1))
    return ranges.select(
        "anchor",
        "stretch",
        "copies",
        (F.col("inner") - F.col("far")).alias("skipped"),
        F.col("far").alias("inner"),
        F.xxhash64("anchor", "range", shared).alias("part_anchor"),
        F.substring("bytes", F.col("inner") - F.col("far") + 1, strings + length - 1).alias("bytes"),
    ).withColumn("part", F.xxhash64("part_anchor", "inner", "bytes"))


def _find_runs(scratch: Scratch, stretches: DataFrame, length: int, width: int) -> DataFrame:
    """``anchor, stretch, first, strings``: runs of repeated strings in different stretches.

    ``width`` is the number of places before its anchor at which a string may start. At a width of one, an
    anchor is a whole string and has one stretch, so dealing crowded anchors anew comes to an end.
    """
    size = F.sum(F.octet_length("bytes"))
    crowded = scratch.keep(stretches.groupBy("anchor").agg(size.alias("size")).where(F.col("size") > CROWDED_BYTES).select("anchor"), f"crowded-{width}")
    dealt = width > 1 and not crowded.isEmpty()
    runs = (
        (stretches.join(crowded, "anchor", "left_anti") if dealt else stretches)
        .select("anchor", "stretch", "copies", "bytes")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_sort_shards(length), "anchor long, stretch long, first int, strings int")
    )
    if not dealt:
        return runs
    width = max(1, width // 8)
    parts = scratch.keep(_part_crowded(stretches.join(crowded, "anchor", "left_semi"), length, width), f"parts-{width}")
    different = parts.groupBy(F.col("part_anchor").alias("anchor"), F.col("part").alias("stretch")).agg(
        F.sum("copies").alias("copies"), F.min("inner").alias("inner"), F.min("bytes").alias("bytes")
    )
    found = _find_runs(scratch, scratch.keep(different, f"stretches-{width}"), length, width)
    found = found.select(F.col("anchor").alias("part_anchor"), F.col("stretch").alias("part"), "first", "strings")
    return runs.union(
        parts.join(found, ["part_anchor", "part"]).select("anchor", "stretch", (F.col("skipped") + F.col("first")).alias("first"), "strings")
    )


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in hashing.text_groups(batch.column("text")):
                runs, rows = hashing.list_values(batch.column("runs")[row:end])
                first, count = offsets[rows] + (runs >> 32), runs & 0xFFFFFFFF
                step = np.zeros(len(data) + 1, dtype=np.int32)
                np.add.at(step, first, 1)
                np.subtract.at(step, first + count + length - 1, 1)
                removed = np.cumsum(step[:-1]) > 0
                begins = removed.copy()
                begins[1:] &= ~removed[:-1]
                edges = offsets[:-1][offsets[:-1] < len(data)]
                begins[edges] = removed[edges]
                sums = lambda flags: np.concatenate(([0], np.cumsum(flags)))[offsets]
                kept = pa.Array.from_buffers(
                    pa.binary(), end - row, [None, pa.py_buffer(sums(~removed).astype(np.int32)), pa.py_buffer(data[~removed])]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:end], *(pa.array(np.diff(x)) for x in (offsets, sums(removed), sums(begins))), kept],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept`` for each row: sizes of the UTF-8 text, the number
    of removed runs, and the remaining bytes end to end, which may cut a character. Strings never reach
    across texts and are judged on the input, not on what is left. A null text is empty; a repeated row
    counts as another place. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    rows = texts(docs, id_col, text_col)
    piece = max(1, length // 6)
    all_ = scratch.keep(
        rows.select("row_key", "text").mapInArrow(
            _find_stretches(length, piece), "anchor long, stretch long, row_key long, place int, strings int, inner int"
        ),
        "all",
    )
    # Written first, so that the join reads both sides as they are and can split a frequent anchor.
    again = scratch.keep(all_.groupBy("anchor").count().where("count > 1").drop("count"), "again")
    shared = scratch.keep(all_.join(again, "anchor"), "shared")
    scratch.drop("all")
    distinct = shared.groupBy("anchor", "stretch").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "place", "strings", "inner")).alias("at")
    )
    wanted = distinct.groupBy("at.row_key").agg(
        F.collect_list(F.struct("anchor", "stretch", "copies", "at.place", "at.strings", "at.inner")).alias("wanted")
    )
    stretches = scratch.keep(
        rows.select("row_key", "text")
        .dropDuplicates(["row_key"])
        .join(wanted, "row_key")
        .mapInArrow(_cut_stretches(length), "anchor long, stretch long, copies long, inner int, bytes binary"),
        "stretches",
    )
    runs = scratch.keep(_find_runs(scratch, stretches, length, length - piece + 1), "runs")
    scratch.drop("stretches")
    packed = F.shiftleft((F.col("place") + F.col("first")).cast("long"), 32) + F.col("n")
    marks = (
        shared.drop("strings", "inner")
        .join(runs.withColumnRenamed("strings", "n"), ["anchor", "stretch"])
        .groupBy("row_key")
        .agg(F.collect_set(packed).alias("runs"))
    )
    return rows.join(marks, "row_key", "left").mapInArrow(
        _remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document without its strings of 200 bytes that stand elsewhere too."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
