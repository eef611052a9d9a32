"""Exact search for the vectors with the highest inner products, over a bit-sliced index.

The index of a shard holds, for every component, a few bitmaps: bitmap ``i`` has bit ``i`` of the
component's quantised value in all rows of the shard. Adding the components of a query's score is
then arithmetic on bitmaps, 64 rows at a time. The sum is a bit-sliced number itself, so its best
rows follow from a walk over its slices, the most significant first. Quantising blurs scores by a
known bound at most; rows within it of the last place are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.scratch import Scratch
from sensorlake.sources.tables import read_table

#: Rows of a shard: at most this many, and no fewer than the second number for the sake of more tasks.
SHARD_ROWS, LEAST_ROWS = 1 << 16, 1 << 12

#: Bits of a quantised component. A query's weight has two digits from -4 to 4 in base 8.
LEVEL_BITS, DIGIT, BASE = 6, 4, 8
_LEVELS, _WEIGHTS = (1 << LEVEL_BITS) - 1, DIGIT * BASE + DIGIT

#: Components beyond a million count as a million, so that scores fit 64 bits.
_LARGEST = 1e6

#: Words of bitmaps that one step works on; queries are answered in groups of this size.
_STEP_WORDS = 1 << 15


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two bit-sliced numbers; slices are along the first axis, the lowest first."""
    total = np.empty((len(a) + 1, *a.shape[1:]), dtype=np.uint64)
    carry = np.zeros(a.shape[1:], dtype=np.uint64)
    for i in range(len(a)):
        differ = a[i] ^ b[i]
        total[i] = differ ^ carry
        carry = (a[i] & b[i]) | (differ & carry)
    total[-1] = carry
    return total


def _sum(values: np.ndarray) -> np.ndarray:
    """Bit-sliced numbers added up along the third axis."""
    while values.shape[2] > 1:
        half = values.shape[2] // 2
        added = _add(values[:, :, :half], values[:, :, half : 2 * half])
        if values.shape[2] % 2:
            last = np.zeros((len(added), *values.shape[1:2], 1, values.shape[3]), dtype=np.uint64)
            last[:-1] = values[:, :, -1:]
            added = np.concatenate((added, last), axis=2)
        values = added
    return values[:, :, 0]


class BitSlicedIndex:
    """The vectors of a shard (integers, a row each), ordered by their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
        self.ids, self.vectors = ids[new], vectors[new]
        n, size = self.vectors.shape
        largest = max(1, int(np.abs(self.vectors).max(initial=0)))
        self.step = 2 * largest / _LEVELS
        levels = np.rint((self.vectors + largest) / self.step).astype(np.uint8)
        rounded = levels * self.step - largest
        self.rounded_norm = float(np.sqrt((rounded**2).sum(axis=1)).max(initial=0))
        self.error_norm = float(np.sqrt(((rounded - self.vectors) ** 2).sum(axis=1)).max(initial=0))
        self.words = -(-n // 64)
        self.rows = self._bitmap(np.ones((1, n), dtype=bool))[0]
        plain = np.stack([self._bitmap((levels.T >> i) & 1) for i in range(LEVEL_BITS)])
        # A negative digit counts the complement, so that no sum is negative; that shifts all rows alike.
        self.multiples = np.zeros((LEVEL_BITS + 2, size, 2 * DIGIT + 1, self.words), dtype=np.uint64)
        for sign, slices in ((1, plain), (-1, ~plain)):
            for digit in range(1, DIGIT + 1):
                for shift in (s for s in range(3) if digit >> s & 1):
                    wide = np.zeros((LEVEL_BITS + 2, size, self.words), dtype=np.uint64)
                    wide[shift : shift + LEVEL_BITS] = slices
                    into = self.multiples[:, :, DIGIT + sign * digit]
                    into[:] = _add(into, wide)[:-1]

    def _bitmap(self, flags: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(flags), 64 * self.words), dtype=bool)
        bits[:, : flags.shape[1]] = flags
        return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)

    def _sums(self, weights: np.ndarray) -> np.ndarray:
        """The bit-sliced scores of quantised queries: slices, queries, words."""
        high = np.rint(weights / BASE).astype(np.int64)
        low = weights - BASE * high
        at = np.arange(weights.shape[1])
        low, high = (_sum(self.multiples[:, at, digits + DIGIT]) for digits in (low, high))
        shift = BASE.bit_length() - 1
        wide = np.zeros((2, len(high) + shift, *high.shape[1:]), dtype=np.uint64)
        wide[0, : len(low)], wide[1, shift:] = low, high
        return _add(*wide)

    def _best(self, sums: np.ndarray, rows: np.ndarray, k: int, blur: np.ndarray) -> np.ndarray:
        """The rows of each query that may be among its ``k`` best, as bitmaps."""
        chosen, tied = np.zeros_like(rows), rows.copy()
        least = np.zeros(len(rows), dtype=np.int64)
        for i in reversed(range(len(sums))):
            more = tied & sums[i]
            enough = np.bitwise_count(chosen | more).sum(axis=1) >= k
            least += enough.astype(np.int64) << i
            chosen = np.where(enough[:, None], chosen, chosen | more)
            tied = np.where(enough[:, None], more, tied & ~sums[i])
        least = np.maximum(least - blur, 0)
        above, tied = np.zeros_like(rows), rows.copy()
        for i in reversed(range(len(sums))):
            one = (least >> i & 1).astype(bool)[:, None]
            above = np.where(one, above, above | (tied & sums[i]))
            tied = tied & np.where(one, sums[i], ~sums[i])
        return above | tied

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number and the rows and scores of its ``k`` best in this shard, best first."""
        width = max(queries.shape[1], self.vectors.shape[1])
        if width > self.vectors.shape[1]:  # components that a vector lacks count as 0
            queries = queries[:, : self.vectors.shape[1]]
        elif width > queries.shape[1]:
            queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
        count = max(1, _STEP_WORDS // max(1, self.words * width // 2))
        for first in range(0, len(queries), count):
            part = queries[first : first + count]
            steps = np.maximum(np.abs(part).max(axis=1, initial=0), 1) / _WEIGHTS
            weights = np.rint(part / steps[:, None]).astype(np.int64)
            error = np.sqrt(((part - weights * steps[:, None]) ** 2).sum(axis=1)) * self.rounded_norm
            error += np.sqrt((part.astype(np.float64) ** 2).sum(axis=1)) * self.error_norm
            blur = np.ceil(2 * error / (steps * self.step) * (1 + 1e-9)).astype(np.int64) + 1
            rows = np.repeat(self.rows[None], len(part), axis=0)
            own = np.searchsorted(self.ids, ids[first : first + count]), np.searchsorted(self.ids, ids[first : first + count], side="right")
            for i, (start, end) in enumerate(zip(*own)):
                for row in range(start, end):
                    rows[i, row >> 6] &= ~(np.uint64(1) << np.uint64(row & 63))
            found = self._best(self._sums(weights), rows, k, blur)
            for i, bits in enumerate(found):
                near = np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
                scores = self.vectors[near] @ part[i]
                best = np.lexsort((near, -scores))[:k]
                yield first + i, near[best], scores[best]


def _integers(column: pa.Array, scale: float) -> np.ndarray:
    """Scaled components rounded down, a row for each vector; shorter vectors end in zeros."""
    sizes = np.asarray(column.value_lengths())
    values = np.floor(np.clip(np.asarray(column.flatten(), dtype=np.float64), -_LARGEST, _LARGEST) * scale).astype(np.int64)
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1)
    table = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=np.int64)
    table[np.arange(table.shape[1]) < sizes[:, None]] = values
    return table


def _stack(parts: list[np.ndarray]) -> np.ndarray:
    width = max(x.shape[1] for x in parts)
    return np.concatenate([np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in parts])


def _search(k: int, scale: float):
    """Answers a shard's queries; its vectors come before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, ids, vectors, index = None, [], [], None
        for batch in batches:
            shards = np.asarray(batch.column("shard"))
            asked = np.asarray(batch.column("query").is_valid())
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (asked[1:] != asked[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if shards[start] != shard:
                    shard, ids, vectors, index = shards[start], [], [], None
                values, names = _integers(part.column("vector"), scale), np.asarray(part.column("id"))
                if not asked[start]:
                    ids.append(names)
                    vectors.append(values)
                    continue
                if not ids and index is None:
                    continue  # the shard holds no vectors
                if index is None:
                    index = BitSlicedIndex(np.concatenate(ids), _stack(vectors))
                    ids, vectors = [], []
                found = list(index.search(names, values, k))
                of = np.repeat([i for i, _, _ in found], [len(rows) for _, rows, _ in found]).astype(np.int64)
                rows = np.concatenate([rows for _, rows, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("query").take(pa.array(of)),
                        pa.array(names[of]),
                        pa.array(index.ids[rows]),
                        pa.array(np.concatenate([scores for _, _, scores in found])),
                    ],
                    names=["query", "query_id", "vec_id", "score"],
                )

    return run


def _usable(id_col: str, vector_col: str) -> Column:
    """Rows with an id whose vector has finite numbers alone."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Each query's ``k`` vectors of the highest scores: ``query_id, rank, vec_id, score``.

    The score is the inner product of both vectors, each component multiplied by ``scale`` and rounded
    down. Equal scores are ranked by ``vec_id``. A query never finds vectors with its own id. Rows without an
    id, and null vectors or such with null or non-finite components, take no part; components that one of two
    vectors lacks count as 0. Equal rows count once; rows that share only their id count each, also as
    queries. With fewer than ``k`` other vectors all are returned. Other columns are ignored.
    """
    spark = vectors.sparkSession
    pick = lambda df: df.where(_usable(id_col, vector_col)).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows, asked = pick(vectors), pick(queries)
    n = rows.count()
    shards = max(-(-n // SHARD_ROWS), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_ROWS)), 1)
    rows = rows.select(F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("long").alias("query"), "id", "vector")
    # Every shard answers every query, one shard's queries at a time after its vectors.
    asked = asked.distinct().select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.xxhash64("id", "vector").alias("query"), "id", "vector")
    found = (
        rows.union(asked)
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", F.col("query").isNotNull())
        .mapInArrow(_search(k, scale), "query long, query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return Scratch(spark, "vector-search").keep(ranked.select("query_id", "rank", "vec_id", "score"), "found")


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
