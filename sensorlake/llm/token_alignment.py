"""How the tokens of two vocabularies match: which ones overlap in texts, and how often in the whole collection.

Tasks encode runs of texts by both vocabularies and link each pair of tokens that share a byte. Pairs and the
texts that hold them leave a task as sorted, compressed runs, dealt by the second vocabulary's ids. A merge of
the runs' pair lists, a block at a time, adds up each pair; as pairs come in the order of the second ids, each
id's highest count follows at once. The totals then meet the runs again and go back to the texts.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import hashing
from sensorlake.llm.scratch import Scratch, texts
from sensorlake.llm.word_tokens import byte_characters, vocabulary
from sensorlake.sources.tables import read_table

#: Bytes and texts of a run; a longer text is a run by itself.
RUN_BYTES, RUN_TEXTS = 16 << 20, 1 << 20

#: Parts into which runs are dealt, pairs in a compressed block, and runs that one merge takes.
PARTS, BLOCK, FAN_IN = 16, 1 << 16, 64

#: The words of a byte-level vocabulary: contractions, then letters, digits or other marks with a blank before them.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string"
_RUNS = "run long, number long, part int, pairs array<binary>, texts binary"


class Vocabularies:
    """Both tokenizers, and the bytes that each of their tokens stands for."""

    def __init__(self, definition: str, pieces: bytes):
        spec = json.loads(definition)
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("the first vocabulary must be a byte-level one without a normalizer")
        byte_of = {char: byte for byte, char in enumerate(byte_characters())}
        special = {x["content"] for x in spec["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
        # Ids follow the order of the merges, so they serve as ranks; special tokens are plain text here.
        self.first = tiktoken.Encoding("first", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        self.second_bytes = []
        for i in range(self.second.get_piece_size()):
            piece = self.second.id_to_piece(i)
            self.second_bytes.append(bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode())
        self.sizes = [np.array([len(x) for x in table], dtype=np.int64) for table in (self.first_bytes, self.second_bytes)]
        self.digits = [_digits(len(table)) for table in (self.first_bytes, self.second_bytes)]

    def encode(self, batch: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by both vocabularies; none where either doesn't give back the text's bytes."""
        first = [self.first.encode_ordinary(f" {text}") if text else [] for text in batch]
        second = self.second.encode(batch, num_threads=1)
        for i, text in enumerate(batch):
            raw = b" " + text.encode()
            if b"".join(map(self.first_bytes.__getitem__, first[i])) != raw or b"".join(map(self.second_bytes.__getitem__, second[i])) != raw:
                first[i], second[i] = [], []
        return first, second


def _digits(n: int) -> np.ndarray:
    """Each id in decimal, a row of characters with room for a separator, and its length in the last column."""
    names = [str(i).encode() for i in range(n)]
    width = len(names[-1])
    table = np.zeros((n, width + 2), dtype=np.uint8)
    table[:, :width] = np.frombuffer(b"".join(x.ljust(width) for x in names), np.uint8).reshape(n, width)
    table[:, -1] = [len(x) for x in names]
    return table


@functools.lru_cache(maxsize=1)
def _vocabularies(definition: str, pieces: bytes) -> Vocabularies:
    """A worker process keeps its tokenizers from task to task."""
    return Vocabularies(definition, pieces)


class Alignment:
    """Where the tokens of texts end, by two vocabularies; the texts lie end to end."""

    def __init__(self, known: Vocabularies, found: tuple[list[list[int]], list[list[int]]]):
        self.known = known
        self.ids = [np.fromiter((i for x in side for i in x), np.int64) for side in found]
        self.first = [np.concatenate(([0], np.cumsum([len(x) for x in side]))).astype(np.int64) for side in found]
        self.ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(known.sizes, self.ids)]
        total = int(self.ends[0][-1]) if len(self.ends[0]) else 0
        flags = np.zeros((2, total + 1), dtype=bool)
        flags[0, self.ends[0]] = flags[1, self.ends[1]] = True
        #: Bytes after which both have an end, and how many tokens of each side have ended before a byte.
        self.common = np.flatnonzero(flags[0] & flags[1])
        self.ended = np.cumsum(flags, axis=1)
        # No two ends lie within a shared stretch, so each byte where any token ends closes exactly one link.
        self.links = np.flatnonzero(flags[0] | flags[1])
        edges = np.concatenate(([0], self.ends[0]))[self.first[0]]  # bytes before each text
        self.group_edges = np.searchsorted(self.common, edges, side="right")
        self.link_edges = np.searchsorted(self.links, edges, side="right")

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The two ids of every link."""
        return tuple(ids[ended[self.links - 1]] for ids, ended in zip(self.ids, self.ended))

    def groups(self) -> list[bytes]:
        """Each text's groups: ids of the first vocabulary, a bar, ids of the second, and a semicolon between groups."""
        starts = np.concatenate(([0], self.common))
        n = len(self.ids[0]) + len(self.ids[1])
        width = max(x.shape[1] for x in self.known.digits) - 1
        rows, lengths = np.zeros((n, width), dtype=np.uint8), np.zeros(n, dtype=np.int64)
        for side, mark in ((0, b"|"), (1, b";")):
            ends, table = self.ends[side], self.known.digits[side][self.ids[side]]
            group = np.searchsorted(self.common, ends)
            at = np.arange(len(ends)) + self.ended[1 - side][starts[group + side]]
            size = table[:, -1].astype(np.int64)
            table[np.arange(len(table)), size] = np.where(self.common[group] == ends, ord(mark), ord(","))
            rows[at, : table.shape[1] - 1] = table[:, :-1]
            lengths[at] = size + 1
        data = rows[np.arange(width) < lengths[:, None]].tobytes()
        edges = np.concatenate(([0], np.cumsum(lengths)))[self.first[0] + self.first[1]].tolist()
        return [data[start : max(start, end - 1)] for start, end in zip(edges[:-1], edges[1:])]


def _pack(values: np.ndarray) -> bytes:
    """Compressed whole numbers, their lowest bytes first, then the next ones."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8).T), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").reshape(-1)


def _blocks(pairs: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [_pack(np.concatenate((pairs[i : i + BLOCK], counts[i : i + BLOCK]))) for i in range(0, len(pairs), BLOCK)]


def _keys(known: Vocabularies, a: np.ndarray, b: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A number for each link that orders a run: by part, then second id, first id and text."""
    rows = -(-len(known.second_bytes) // PARTS)
    return (((b % PARTS) * rows + b // PARTS) * len(known.first_bytes) + a) * RUN_TEXTS + text


def _close_run(known: Vocabularies, run: int, links: list[np.ndarray]) -> Iterator[dict]:
    """A run's links as sorted parts: its pairs with their counts, then for each pair its texts."""
    size = -(-len(known.second_bytes) // PARTS) * len(known.first_bytes)
    keys, times = np.unique(np.concatenate(links), return_counts=True)
    codes, text = keys // RUN_TEXTS, keys % RUN_TEXTS
    heads = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, np.int64)
    pairs, each = codes[heads], np.diff(np.append(heads, len(codes)))
    counts = np.add.reduceat(times, heads) if len(heads) else heads
    for part in range(PARTS):
        first, last = np.searchsorted(pairs, [part * size, (part + 1) * size])
        if first < last:
            records = slice(heads[first], heads[first] + int(each[first:last].sum()))
            found = np.concatenate((each[first:last], text[records], times[records]))
            yield {"run": run, "part": part, "pairs": _blocks(pairs[first:last], counts[first:last]), "texts": _pack(found)}


def _align(definition: str, pieces: bytes, digest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabularies(definition, pieces)
        schema = pa.schema([("doc_id", pa.int64()), *((x, pa.int64()) for x in ("n_a", "n_b", "n_groups", "n_links")), ("groups", pa.string()),
                            ("run", pa.int64()), ("number", pa.int64()), ("part", pa.int32()), ("pairs", pa.list_(pa.binary())), ("texts", pa.binary())])
        name, links, held, number = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            for row, end, data, _ in hashing.text_groups(batch.column("text")):
                if links and (held + len(data) > RUN_BYTES or number + end - row > RUN_TEXTS):
                    for part in _close_run(known, name, links):
                        yield pa.RecordBatch.from_pylist([part], schema=schema)
                    name, links, held, number = name + 1, [], 0, 0
                found = Alignment(known, known.encode(batch.column("text")[row:end].fill_null("").to_pylist()))
                count, groups = np.diff(found.link_edges), found.groups()
                links.append(_keys(known, *found.pairs(), np.repeat(np.arange(end - row) + number, count)))
                columns = {
                    "doc_id": batch.column("doc_id")[row:end],
                    "n_a": pa.array(np.diff(found.first[0])),
                    "n_b": pa.array(np.diff(found.first[1])),
                    "n_groups": pa.array(np.diff(found.group_edges)),
                    "n_links": pa.array(count),
                    "groups": pa.array([hashlib.sha256(x).hexdigest() if x else "" for x in groups] if digest else [x.decode() for x in groups], pa.string()),
                    "run": pa.array(np.full(end - row, name)),
                    "number": pa.array(np.arange(end - row) + number),
                }
                yield pa.RecordBatch.from_arrays([columns.get(x.name, pa.nulls(end - row, x.type)) for x in schema], schema=schema)
                held, number = held + len(data), number + end - row
        for part in _close_run(known, name, links) if links else ():
            yield pa.RecordBatch.from_pylist([part], schema=schema)

    return run


def merge(runs: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of all sorted runs in order, each with the sum of its counts, while a block of each run is open."""
    open_, ends = {}, []

    def advance(run: int, blocks: Iterator[bytes]) -> None:
        if block := next(blocks, None):
            values = _unpack(block).reshape(2, -1)
            open_[run] = (*values, blocks)
            heapq.heappush(ends, (int(values[0, -1]), run))

    for i, blocks in enumerate(runs):
        advance(i, iter(blocks))
    while ends:
        # The open block that ends first bounds what is complete: no block to come begins before its end.
        bound = ends[0][0]
        taken = []
        for i, (pairs, counts, blocks) in list(open_.items()):
            if cut := int(np.searchsorted(pairs, bound, side="right")):
                taken.append((pairs[:cut], counts[:cut]))
                open_[i] = pairs[cut:], counts[cut:], blocks
        while ends and ends[0][0] == bound:
            run = heapq.heappop(ends)[1]
            advance(run, open_.pop(run)[2])
        pairs, at = np.unique(np.concatenate([x for x, _ in taken]), return_inverse=True)
        sums = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(sums, at, np.concatenate([x for _, x in taken]))
        yield pairs, sums


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One run for all those of a part and group, which come one after another."""
    key, runs = None, []

    def close() -> pa.RecordBatch:
        blocks = [x for pairs, counts in merge(runs) for x in _blocks(pairs, counts)]
        return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int64()), pa.array([blocks], pa.list_(pa.binary()))], names=["part", "run", "pairs"])

    for batch in batches:
        for part, group, pairs in zip(*(batch.column(x).to_pylist() for x in ("part", "group", "pairs"))):
            if key != (part, group):
                if runs:
                    yield close()
                key, runs = (part, group), []
            runs.append(pairs)
    if runs:
        yield close()


def _give_back(width: int):
    """What each run's texts get from a part's totals, which come before the runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, name, blocks, records in zip(*(batch.column(x) for x in ("part", "run", "pairs", "texts"))):
                pairs, counts = (np.concatenate(x) for x in zip(*(_unpack(x.as_py()).reshape(2, -1) for x in blocks.values)))
                if not records.is_valid:
                    second = pairs // width
                    heads = np.flatnonzero(np.append(True, second[1:] != second[:-1]))
                    highest = np.repeat(np.maximum.reduceat(counts, heads), np.diff(np.append(heads, len(pairs))))
                    known, totals, best = pairs, counts, counts == highest
                    continue
                values = _unpack(records.as_py())
                each, (text, times) = values[: len(pairs)], values[len(pairs) :].reshape(2, -1)
                at = np.repeat(np.searchsorted(known, pairs), each)
                sums = np.zeros((2, int(text.max()) + 1), dtype=np.int64)
                np.add.at(sums[0], text, times * best[at])
                np.add.at(sums[1], text, times * totals[at])
                held = np.flatnonzero(sums[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(held), name.as_py())), pa.array(held), pa.array(sums[0, held]), pa.array(sums[1, held])],
                    names=["run", "number", "n_best", "count_sum"],
                )

    return run


def align_tokens(docs: DataFrame, definition: str, pieces: bytes, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align each text's tokens by two vocabularies: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``.

    ``definition`` is the content of a byte-level tokenizers file (A), which encodes a blank and the text, and
    ``pieces`` that of a sentencepiece model (B), which adds the blank itself. Special tokens that a text spells out are
    plain text. Tokens of A and B that share a byte are linked; bytes where both have an end cut the text into groups.
    ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``, or holds the list's SHA-256 with ``digest``. A pair of ids counts as
    often as it is linked in all texts: ``count_sum`` adds this over a text's links, ``n_best`` is the number of links
    whose pair has the highest count of its B id, ties included. Null and empty texts have no tokens, nor do texts whose bytes either
    vocabulary can't give back. Each repeated row counts as a text; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token-alignment")
    rows = texts(docs, id_col, text_col).select("doc_id", "text")
    found = scratch.keep(rows.mapInArrow(_align(definition, pieces, digest), f"doc_id long, {_ALIGNED}, {_RUNS}"), "runs")
    aligned, runs = found.where("part is null"), found.where("part is not null").select("run", "part", "pairs", "texts")
    n = runs.select("run").distinct().count()
    groups = max(1, -(-n // FAN_IN))
    totals, level = runs.drop("texts"), 0
    while True:
        into = max(1, -(-n // FAN_IN))
        dealt = totals.select("part", F.pmod(F.xxhash64("run"), F.lit(into)).alias("group"), "pairs")
        merged = dealt.repartitionById(PARTS * into, (F.col("part") * into + F.col("group")).cast("int")).sortWithinPartitions("part", "group")
        totals, n, level = scratch.keep(merged.mapInArrow(_merge, "part int, run long, pairs array<binary>"), f"totals-{level}"), into, level + 1
        if n == 1:
            break
    width = len(_vocabularies(definition, pieces).first_bytes)
    # Each group of runs meets its part's totals in one task.
    meeting = runs.withColumn("group", F.pmod(F.xxhash64("run"), F.lit(groups)).cast("int")).unionByName(
        totals.select("part", "run", "pairs", F.lit(None).cast("binary").alias("texts"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    )
    given = (
        meeting.repartitionById(PARTS * groups, F.col("part") * groups + F.col("group"))
        .sortWithinPartitions("part", "group", F.col("texts").isNotNull())
        .select("part", "run", "pairs", "texts")
        .mapInArrow(_give_back(width), "run long, number long, n_best long, count_sum long")
        .groupBy("run", "number")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    joined = aligned.drop("part", "pairs", "texts").join(given, ["run", "number"], "left")
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), "groups")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document match between a byte-level and a piece vocabulary."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    found = align_tokens(read_table(spark, data_dir, "documents"), vocabulary(name="byte_bpe_50k.json"), pieces, digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
