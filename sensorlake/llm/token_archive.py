"""Token ids of a text collection in binary files that give quick access to single documents.

Each document's ids are compressed by themselves, with one zstandard dictionary for the whole
archive, which makes up for the little that a short document offers to a compressor. A file holds

    frames | index (an Arrow stream of doc_id, start, size, n_tokens) | footer

and the footer names the index's place and size, the bytes per id, and the SHA-256 of the dictionary,
which lies beside the files. Files follow each other in the order of document ids.
"""

from __future__ import annotations

import functools
import hashlib
import os
import struct
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import hashing, pieces
from sensorlake.llm.scratch import Scratch, open_folder, texts
from sensorlake.llm.word_tokens import vocabulary
from sensorlake.sources.tables import read_table

_FOOTER = "<QQQ32s8s"
_MAGIC = b"TOKENS01"
_INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("size", pa.int64()), ("n_tokens", pa.int64())])

#: A file is sized for about this many bytes of text.
FILE_BYTES = 128 << 20

#: The dictionary learns from whole documents of at most this many characters, so the sample has a bounded size.
SAMPLE_CHARS = 20_000


class TextEncoder:
    """The tokenizers library, asked once for each distinct piece of common texts."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.table = pieces.PieceTable(self._encode)

    def _encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], dtype=np.int64)
        return np.array([i for x in found for i in x], dtype=np.int32), sizes

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """Each text's ids."""
        common = pieces.are_common(batch)
        plain = [text for text, is_common in zip(batch, common) if is_common]
        points, first = pieces.code_points("".join(plain)), np.cumsum([0, *map(len, plain)])
        starts, ends = pieces.spaced_pieces(points, first)
        ids, sizes = self.table.look_up(points, starts, ends)
        totals = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, first)]
        done = iter(zip(totals[:-1], totals[1:]))
        result = []
        for text, is_common in zip(batch, common):
            if is_common:
                start, end = next(done)
                result.append(ids[start:end])
            else:
                result.append(self._encode([text])[0])
        return result


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """A worker process keeps its encoder from task to task."""
    return TextEncoder(definition)


def _write(definition: str, dictionary: bytes, end_id: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        store, root = open_folder(folder)
        context = TaskContext.get()
        name = f"part-{context.partitionId():06d}.tokens"
        # Attempts write files of their own, so a lost or doubled one never harms the finished file.
        attempt = f"{root}/_{name}-{context.taskAttemptId()}"
        index: list[tuple] = []
        with store.open_output_stream(attempt) as out:
            for batch in batches:
                for row, end, _, _ in hashing.text_groups(batch.column("text"), 2 << 20):
                    part = batch.slice(row, end - row)
                    encoded = encoder.encode(part.column("text").fill_null("").to_pylist())
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoded):
                        frame = compressor.compress(np.append(ids, end_id).astype(f"<u{encoder.width}").tobytes())
                        index.append((doc_id, out.tell(), len(frame), len(ids) + 1))
                        out.write(frame)
            place = out.tell()
            columns = [pa.array([row[i] for row in index], field.type) for i, field in enumerate(_INDEX)]
            with pa.ipc.new_stream(out, _INDEX) as writer:
                writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=_INDEX))
            size = out.tell() - place
            out.write(struct.pack(_FOOTER, place, size, encoder.width, hashlib.sha256(dictionary).digest(), _MAGIC))
        store.move(attempt, f"{root}/{name}")
        total = sum(row[3] for row in index)
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([total], pa.int64())], names=["file", "n_tokens"])

    return run


class TokenFile:
    """One file of an archive, open for reading."""

    def __init__(self, path: str):
        store, inner = open_folder(path)
        self.file = store.open_input_file(inner)
        self.file.seek(self.file.size() - struct.calcsize(_FOOTER))
        place, size, self.width, digest, magic = struct.unpack(_FOOTER, self.file.read(struct.calcsize(_FOOTER)))
        if magic != _MAGIC:
            raise ValueError(f"{path} isn't a token file")
        with store.open_input_stream(f"{inner.rsplit('/', 1)[0]}/{digest.hex()}.dictionary") as found:
            dictionary = found.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"{path} was written with another dictionary")
        self.decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        self.index = pa.ipc.open_stream(self.file.read_at(size, place)).read_all().combine_chunks()

    def _ids(self, frame: bytes) -> np.ndarray:
        return np.frombuffer(self.decompressor.decompress(frame), dtype=f"<u{self.width}").astype("<u4")

    def document(self, doc_id: int) -> np.ndarray | None:
        """One document's ids, by a look at the index and a read of its frame alone."""
        ids = self.index.column("doc_id").drop_null().to_pylist()
        at = bisect_left(ids, doc_id)
        if at == len(ids) or ids[at] != doc_id:
            return None
        row = self.index.slice(self.index.num_rows - len(ids) + at, 1).to_pylist()[0]
        return self._ids(self.file.read_at(row["size"], row["start"]))

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        self.file.seek(0)
        for doc_id, size in zip(self.index.column("doc_id").to_pylist(), self.index.column("size").to_pylist()):
            yield doc_id, self._ids(self.file.read(size))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "ids"]
    for batch in batches:
        for path, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
            ids, starts, values, held = [], [], [], 0
            for doc_id, found in TokenFile(path).documents():
                ids.append(doc_id)
                starts.append(start)
                values.append(found.tobytes())
                start += len(found)
                held += found.nbytes
                if held > 8 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(values, pa.binary())], names=names)
                    ids, starts, values, held = [], [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(values, pa.binary())], names=names)


def write_tokens(
    docs: DataFrame,
    folder: str,
    definition: str,
    end_id: int = 2,
    files: int | None = None,
    dictionary_sample: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[tuple[str, int]]:
    """Encode all texts into token files in a new ``folder`` that every executor can reach.

    Returns each file's path and the number of ids in all files before it. ``definition`` is the
    content of a tokenizers vocabulary file; ``end_id`` closes every document. A null or empty text has
    the end id alone; rows without an id come first, and rows of one id stay together in any order.
    The dictionary is trained on ``dictionary_sample`` documents with the least hashes of their ids, of
    those with at most ``SAMPLE_CHARS`` characters; that affects file sizes alone. Unless ``files`` is
    given, their number follows the size of the texts. An empty table gives files without documents.
    """
    rows = texts(docs, id_col, text_col).select("doc_id", "text")
    seen = Observation()
    sampled = rows.observe(seen, F.sum(F.octet_length("text")).alias("bytes")).where(F.length("text") <= SAMPLE_CHARS)
    sample = sampled.orderBy(F.xxhash64("doc_id")).limit(dictionary_sample).toArrow().column("text").to_pylist()
    encoder = TextEncoder(definition)
    samples = [np.append(x, end_id).astype(f"<u{encoder.width}").tobytes() for x in encoder.encode(sample)]
    try:
        dictionary = zstandard.train_dictionary(1 << 16, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few or too uniform documents: frames do without one
        dictionary = b""
    store, root = open_folder(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{hashlib.sha256(dictionary).hexdigest()}.dictionary") as out:
        out.write(dictionary)
    spark = docs.sparkSession
    least_files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    files = files or max(least_files, (seen.get["bytes"] or 0) // FILE_BYTES)
    written = (
        rows.repartitionByRange(files, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_write(definition, dictionary, end_id, folder), "file string, n_tokens long")
        .collect()  # a row for each file
    )
    start, found = 0, []
    for path, n_tokens in sorted(map(tuple, written)):
        found.append((path, start))
        start += n_tokens
    return found


def read_tokens(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """``doc_id, start, ids``: every document of an archive, with its ids as little-endian 32-bit integers."""
    listed = spark.createDataFrame(files, "file string, start long").repartition(max(1, len(files)), "file")
    return listed.mapInArrow(_read, "doc_id long, start long, ids binary")


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token archive and return, from its files, each one's place and checksum."""
    definition = vocabulary(name="byte_bpe_50k.json")
    files = write_tokens(read_table(spark, data_dir, "documents"), f"{Scratch(spark, 'token-archive').root}/tokens", definition)
    return read_tokens(spark, files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
