"""Near-duplicate texts, found by MinHash and odd sketches and confirmed on full sets.

Each text is the set of its word shingles. MinHash samples of the set serve twice: in bands they
bring similar texts together, and folded into a parity bitmap (an odd sketch) they estimate a
pair's similarity from the number of differing bits, since samples that agree cancel out. Only
pairs whose sketches come close are compared on their full sets.

Groups may be large, so no group's pairs are listed. Equal sets count as one. Of a band's group
each member is first compared with one leader, which links most of a group of copies. Only members
that this leaves apart from the group's main component are then compared with the others, by longer
sketches that tell near misses from links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import hashing
from sensorlake.llm.scratch import Scratch, texts
from sensorlake.operators.components import components
from sensorlake.sources.tables import read_table

#: Samples in a band, and bands. At a similarity of 0.8 a pair shares no band once in 300,000 times.
BAND_SIZE, BANDS = 5, 32
#: Samples and bits of an odd sketch, and how far below the threshold its estimate may lie: over four
#: times its standard deviation. The second is for members that no leader has linked.
SKETCH = (BAND_SIZE * BANDS, 512, 0.14)
LONG_SKETCH = (2048, 4096, 0.042)
#: Bands of which each group follows the same ranking of leaders, so that a member meets few of them.
SHARED_RANKING = 4

_FACTORS = hashing.mix(np.arange(1, LONG_SKETCH[0] + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = hashing.mix(np.arange(10_001, LONG_SKETCH[0] + 10_001, dtype=np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each text's set begins.

    A text of fewer words has its whole sequence as its only shingle; one without words has none.
    """
    data = hashing.lower_ascii(data)
    starts, ends, first = hashing.find_words(data, offsets)
    stretches = hashing.Stretches(hashing.hash_words(data, starts, ends))
    size = np.diff(first)
    count = np.where(size > 0, np.maximum(size - words + 1, 1), 0)
    text = np.repeat(np.arange(len(size)), count)
    begin = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count) + first[:-1][text]
    hashes = stretches.hash(begin, np.minimum(begin + words, first[1:][text]))
    edges = np.concatenate(([0], np.cumsum(count)))
    sets = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int64)


def _sample(hashes: np.ndarray, first: np.ndarray, number: int) -> np.ndarray:
    """One MinHash sample of each set: equal for two sets as often as they are similar."""
    least = np.minimum.reduceat(hashes * _FACTORS[number] + _SHIFTS[number], first[:-1])
    return hashing.mix(least ^ _SHIFTS[number])


def signatures(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band hashes (one column a band) and odd sketches (64 bits a column) of non-empty sets."""
    bands = np.zeros((len(first) - 1, BANDS), dtype=np.uint64)

    def into_bands(number: int, sample: np.ndarray) -> None:
        band = bands[:, number // BAND_SIZE]
        band[:] = hashing.mix(band * np.uint64(3) + sample + np.uint64(number))

    sketches = odd_sketches(hashes, first, SKETCH, into_bands)
    return bands, sketches


def odd_sketches(hashes: np.ndarray, first: np.ndarray, kind: tuple[int, int, float], also=lambda number, sample: None) -> np.ndarray:
    """Each set's samples folded into a bitmap: a bit is set if an odd number of samples fall on it."""
    samples, bits, _ = kind
    parity = np.zeros((len(first) - 1, bits), dtype=bool)
    rows = np.arange(len(parity))
    for number in range(samples):
        sample = _sample(hashes, first, number)
        parity[rows, (sample % np.uint64(bits)).astype(np.int64)] ^= True
        also(number, sample)
    return np.packbits(parity, axis=1).view(np.uint64)


def _sign(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in hashing.text_groups(batch.column("text")):
                hashes, first = shingle_sets(data, offsets, words)
                size = np.diff(first)
                full = np.flatnonzero(size)
                edges = np.append(first[:-1][full], len(hashes))
                sums = np.zeros(len(size), dtype=np.uint64)
                if len(full):
                    bands, sketches = signatures(hashes, edges)
                    sums[full] = hashing.mix(np.add.reduceat(hashing.mix(hashes), edges[:-1]) + size[full].astype(np.uint64))
                else:
                    bands, sketches = np.zeros((0, BANDS), np.uint64), np.zeros((0, SKETCH[1] // 64), np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[row:end],
                        batch.column("row_key")[row:end],
                        pa.array(size),
                        pa.array(sums.view(np.int64), mask=size == 0),
                        _lists(bands, full, len(size)),
                        _lists(sketches, full, len(size)),
                    ],
                    names=["doc_id", "row_key", "n_shingles", "node", "bands", "sketch"],
                )

    return run


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.Array:
    """A list column with the matrix's rows at ``rows`` and empty lists elsewhere."""
    length = np.zeros(n + 1, dtype=np.int32)
    length[rows + 1] = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(length, dtype=np.int32)), pa.array(values.reshape(-1).view(np.int64)))


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in hashing.text_groups(batch.column("text")):
                hashes, first = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("node")[row:end],
                        pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64))),
                    ],
                    names=["node", "shingles"],
                )

    return run


def _long_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), 500):
            part = batch.slice(row, 500)
            hashes, of = hashing.list_values(part.column("shingles"))
            first = np.searchsorted(of, np.arange(len(part) + 1))
            sketches = odd_sketches(hashes.view(np.uint64), first, LONG_SKETCH)
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), _lists(sketches, np.arange(len(part)), len(part))], names=["node", "sketch"]
            )


def _may_link(threshold: float, kind: tuple[int, int, float]) -> Column:
    """Whether the sketches and sizes of a pair (``a``, ``b``) allow a similarity of ``threshold``."""
    samples, bits, margin = kind
    apart = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(bits // 64)), F.lit(0))
    most = bits / 2 * (1 - math.exp(-4 * samples / bits * (1 - threshold + margin)))
    sizes = F.least("a.n_shingles", "b.n_shingles") >= F.greatest("a.n_shingles", "b.n_shingles") * F.lit(threshold - 1e-9)
    return sizes & (apart <= F.lit(int(most)))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a, b`` those whose full sets are similar enough."""
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared))
        .select("a", "b")
    )


def link_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles are at least ``percent`` % similar.

    Similarity is the size of the intersection over that of the union; A-Z count as a-z. Returns
    ``doc_id, row_key, n_shingles, component_id, kept`` for each row of ``docs``: the set's size, the
    least id that links lead to (its own included), and whether the row is the one that stands for
    its component. A null or blank text has no shingles and stays alone. Equal rows have the same
    verdict. Other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    rows = texts(docs, id_col, text_col)
    signed = scratch.keep(
        rows.mapInArrow(
            _sign(words), "doc_id long, row_key long, n_shingles long, node long, bands array<long>, sketch array<long>"
        ),
        "signed",
    )
    nodes = scratch.keep(
        signed.where("node is not null")
        .groupBy("node")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("least"),
            F.min("row_key").alias("row_key"),
            F.any_value("n_shingles").alias("n_shingles"),
            F.any_value("sketch").alias("sketch"),
            F.any_value("bands").alias("bands"),
        ),
        "nodes",
    )
    entries = nodes.select("node", F.posexplode("bands").alias("at", "band"))
    ranking = F.floor(F.col("at") / SHARED_RANKING)
    leaders = entries.groupBy("band").agg(
        # Several rankings, so that a member that one leader doesn't link has others to meet.
        F.min(F.struct(F.xxhash64("node", ranking), "node"))["node"].alias("leader"),
        F.count("*").alias("n"),
    )
    leaders = leaders.where("n > 1").drop("n")
    members = scratch.keep(entries.drop("at").join(leaders, "band"), "members")
    sketches = nodes.select("node", "n_shingles", "sketch")
    shared = members.select("node").distinct()
    sets = scratch.keep(
        rows.select("row_key", "text")
        .join(nodes.join(shared, "node", "left_semi").select("row_key", "node"), "row_key")
        .select("node", "text")
        .dropDuplicates(["node"])
        .mapInArrow(_full_sets(words), "node long, shingles array<long>"),
        "sets",
    )

    led = members.where("node != leader").select(F.least("leader", "node").alias("a"), F.greatest("leader", "node").alias("b")).distinct()
    close = (
        led.join(sketches.select(F.col("node").alias("a"), F.struct("n_shingles", "sketch").alias("of_a")), "a")
        .join(sketches.select(F.col("node").alias("b"), F.struct("n_shingles", "sketch").alias("of_b")), "b")
        .select(F.struct(F.col("a").alias("node"), "of_a.*").alias("a"), F.struct(F.col("b").alias("node"), "of_b.*").alias("b"))
        .where(_may_link(percent / 100, SKETCH))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )
    links = scratch.keep(_confirm(close, sets, percent), "links")
    groups = components(links, scratch.keep, "first")

    sizes = groups.groupBy("b").count().select(F.col("b").alias("group"), "count")
    placed = (
        members.select("band", "node")
        .join(groups.select(F.col("a").alias("node"), F.col("b").alias("found")), "node", "left")
        .select("band", "node", F.coalesce("found", "node").alias("group"))
        .join(sizes, "group", "left")
    )
    main = placed.groupBy("band").agg(
        F.max(F.struct(F.coalesce("count", F.lit(0)).alias("size"), "group"))["group"].alias("main"),
        (F.min("group") != F.max("group")).alias("mixed"),
    )
    apart = scratch.keep(placed.drop("count").join(main.where("mixed").drop("mixed"), "band"), "apart")
    long_sketches = sets.join(apart.select("node").distinct(), "node", "left_semi").mapInArrow(
        _long_sketches, "node long, sketch array<long>"
    )
    open_ = scratch.keep(apart.join(long_sketches, "node").join(nodes.select("node", "n_shingles", "bands"), "node"), "open")
    a, b = open_.where(F.col("group") != F.col("main")).alias("a"), open_.alias("b")
    # A pair counts in the first band that it shares.
    same = F.zip_with("a.bands", "b.bands", lambda x, y: x == y)
    later = (
        a.join(
            b,
            (F.col("a.band") == F.col("b.band"))
            & (F.col("a.group") != F.col("b.group"))
            & ((F.col("b.group") == F.col("b.main")) | (F.col("a.node") < F.col("b.node")))
            & _may_link(percent / 100, LONG_SKETCH)
            & (F.col("a.bands")[F.array_position(same, True).cast("int") - 1] == F.col("a.band")),
        )
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    )
    more = scratch.keep(_confirm(later, sets, percent), "more")
    groups = components(groups.union(more), scratch.keep, "all")

    named = nodes.select("node", "least").join(groups.withColumnRenamed("a", "node"), "node", "left")
    named = named.select("node", "least", F.coalesce("b", "node").alias("group"))
    found = named.join(named.groupBy("group").agg(F.min("least").alias("keeper")), "group").select("node", "keeper")
    alone = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    return (
        signed.select("doc_id", "row_key", "n_shingles", "node")
        .join(found, "node", "left")
        .withColumn("keeper", F.coalesce("keeper", alone))
        .select(
            "doc_id", "row_key", "n_shingles", F.col("keeper.doc_id").alias("component_id"), (F.col("keeper") == alone).alias("kept")
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 85 % similar."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85).drop("row_key")
