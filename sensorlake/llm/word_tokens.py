"""Byte-pair encoding of texts with word ends, and decoding of the token ids.

A task splits its texts into words and encodes each distinct word once, all together: an index
holds, for every mergeable pair, all its positions among these words. The pair of the lowest rank
is merged everywhere in one step, then the index gains the pairs that this created, until none is
left. That gives each word the merges it would get by itself.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import hashing, pieces
from sensorlake.llm.scratch import texts
from sensorlake.sources.tables import read_table

def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


#: Unicode's white space; the standard expressions count a few control characters more.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class WordEncoder:
    """Encodes and decodes as the vocabulary file's own library does, without added special tokens."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        symbols = byte_characters()
        self.inner = np.array([vocab[x] for x in symbols], dtype=np.int32)
        self.final = np.array([vocab[x + suffix] for x in symbols], dtype=np.int32)
        pairs = [tuple(x.split(" ")) if isinstance(x, str) else tuple(x) for x in model["merges"]]
        codes = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int32)
        self.pair_rank = np.argsort(codes, kind="stable")
        self.codes, self.pair_codes = codes, codes[self.pair_rank]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.names = {i: x for x, i in vocab.items()} | {i: x for x, i in self.special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        for name, members in ((r"\s", _WHITE), (r"\p{L}", pieces.category("L")), (r"\p{N}", pieces.category("N"))):
            splitter = splitter.replace(name, members)
        self.find_words = re.compile(splitter).findall
        self.table = pieces.PieceTable(self._encode_words)

    def words(self, text: str) -> list[str]:
        """The text's words in order; special tokens stay whole."""
        if "<" in text and (parts := self.split_special.split(text))[1:]:
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._plain_words(part))]
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text)
        # A final sigma is an ordinary one here, as each letter is lowered by itself.
        return self.find_words(text.replace("Σ", "σ").lower())

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ordinary = [word.encode() for word in words if word not in self.special]
        ids, sizes = self._merge(np.frombuffer(b"".join(ordinary), dtype=np.uint8), np.array([len(x) for x in ordinary], dtype=np.int64))
        if len(ordinary) == len(words):
            return ids, sizes
        parts = iter(np.split(ids, np.cumsum(sizes)[:-1]))
        each = [np.array([self.special[w]], np.int32) if w in self.special else next(parts) for w in words]
        return np.concatenate(each), np.array([len(x) for x in each])

    def _merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(lengths)
        n = len(data)
        # One more cell, which fits no pair, stands on either side of every word.
        symbol = np.append(self.inner[data], -1)
        symbol[ends - 1] = self.final[data[ends - 1]]
        after = np.arange(1, n + 2)
        before = np.arange(-1, n)
        after[ends - 1] = n
        before[ends - lengths] = n
        alive = np.ones(n, dtype=bool)
        fresh = np.zeros(n + 1, dtype=bool)
        fresh[n] = True
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(left: np.ndarray) -> None:
            """Add the pairs that begin at ``left`` to their ranks' positions."""
            a, b = symbol[left], symbol[after[left]]
            codes = a.astype(np.int64) << 32 | np.maximum(b, 0)
            at = np.minimum(np.searchsorted(self.pair_codes, codes), len(self.pair_codes) - 1)
            good = (self.pair_codes[at] == codes) & (b >= 0) & (a >= 0)
            ranks, left = self.pair_rank[at[good]], left[good]
            order = np.argsort(ranks)
            ranks, left = ranks[order], left[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            bounds = [0, *cuts.tolist(), len(ranks)]
            for i, j in zip(bounds[:-1], bounds[1:]):
                if j > i:
                    rank = int(ranks[i])
                    if rank not in positions:
                        positions[rank] = []
                        heapq.heappush(active, rank)
                    positions[rank].append(left[i:j])

        index(np.arange(n))
        while active:
            rank = heapq.heappop(active)
            lists = positions.pop(rank)
            left = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            if len(lists) == 1 and int(self.codes[rank] >> 32) == int(self.codes[rank] & 0xFFFFFFFF):
                left = np.sort(left)
            a, b = int(self.codes[rank] >> 32), int(self.codes[rank] & 0xFFFFFFFF)
            left = left[alive[left]]
            left = left[(symbol[left] == a) & (symbol[after[left]] == b)]
            if a == b and len(left) > 1:
                left = self._every_other(left, after)
            if not len(left):
                continue
            right = after[left]
            alive[right] = False
            symbol[left] = self.merged[rank]
            after[left] = after[right]
            inner = after[left] < n
            before[after[left][inner]] = left[inner]
            previous = before[left]
            fresh[left] = True
            previous = previous[~fresh[previous]]
            fresh[left] = False
            index(np.concatenate((left, previous)))
        word_of = np.repeat(np.arange(len(lengths)), lengths)
        return symbol[:n][alive].astype(np.int32), np.bincount(word_of[alive], minlength=len(lengths))

    @staticmethod
    def _every_other(left: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of pairs that overlap in a run of equal symbols, the first, third and so on."""
        chained = np.zeros(len(left), dtype=bool)
        chained[1:] = after[left[:-1]] == left[1:]
        heads = np.flatnonzero(~chained)
        return left[(np.arange(len(left)) - np.repeat(heads, np.diff(np.append(heads, len(left))))) % 2 == 0]

    def encode(self, batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, and how many each text has."""
        common = pieces.are_common(batch)
        if common.all():
            points = pieces.code_points("".join(batch).lower())
            first = np.cumsum([0, *map(len, batch)])
            starts, ends = pieces.word_pieces(points, first)
            ids, sizes = self.table.look_up(points, starts, ends)
            totals = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, first)]
            return ids, np.diff(totals)
        if len(batch) > 1:
            # Few texts have rare characters; they go one by one, what lies between them together.
            cuts = np.flatnonzero(np.diff(common.astype(np.int8), prepend=1) | ~common)
            bounds = [0, *cuts[cuts > 0].tolist(), len(batch)]
            done = [self.encode(batch[i:j]) for i, j in zip(bounds[:-1], bounds[1:])]
            return np.concatenate([x for x, _ in done]), np.concatenate([x for _, x in done])
        words = self.words(batch[0])
        edges = np.cumsum([0, *map(len, words)])
        ids, _ = self.table.look_up(pieces.code_points("".join(words)), edges[:-1], edges[1:])
        return ids, np.array([len(ids)])

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary writes them, joined by blanks; the file names no other decoder."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """A worker process keeps its encoder, and the words it knows, from task to task."""
    return WordEncoder(definition)


def _encode(definition: str, decoded: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            for row, end, _, _ in hashing.text_groups(batch.column("text"), 2 << 20):
                part = batch.slice(row, end - row)
                ids, sizes = encoder.encode(part.column("text").fill_null("").to_pylist())
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                columns = {"doc_id": part.column("doc_id"), "row_key": part.column("row_key"), "token_ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))}
                if decoded:
                    columns["decoded"] = pa.array([encoder.decode(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    return run


def _decode(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in batches:
            ids = batch.column("token_ids")
            values, edges = np.asarray(ids.flatten()), np.concatenate(([0], np.cumsum(np.asarray(ids.value_lengths().fill_null(0)))))
            for row in range(0, len(batch), 500):
                part = range(row, min(row + 500, len(batch)))
                decoded = pa.array([encoder.decode(values[edges[i] : edges[i + 1]]) for i in part], pa.string())
                kept = batch.slice(row, len(part))
                yield pa.RecordBatch.from_arrays([*kept.columns, decoded], names=[*kept.schema.names, "decoded"])

    return run


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file's content, read where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_words(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``doc_id, row_key, token_ids``: each text's token ids by the vocabulary file ``definition``.

    With ``decoded`` also the text that they stand for, as ``decode_words`` gives it, from the same workers.

    A null or empty text has no ids. Special tokens that a text spells out become their ids.
    Repeated rows are encoded alike; other columns are ignored.
    """
    schema = "doc_id long, row_key long, token_ids array<int>" + (", decoded string" if decoded else "")
    return texts(docs, id_col, text_col).mapInArrow(_encode(definition, decoded), schema)


def decode_words(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with the text that its ``token_ids`` stand for, as ``decoded``."""
    return encoded.mapInArrow(_decode(definition), f"{encoded._jdf.schema().toDDL()}, decoded string")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_words(read_table(spark, data_dir, "documents"), vocabulary(), decoded=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
