"""The language of texts, by the order of their most frequent letter groups.

A language's profile lists its most frequent runs of one to three letters, by rank. A text gets a list
of its own, and each of its entries adds how far it is out of place in the profile; the language with
the least sum wins. Runs of letters are kept as slots of a fixed number of hashes, so counts stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm import hashing
from sensorlake.llm.pieces import code_points
from sensorlake.llm.scratch import texts
from sensorlake.sources.tables import read_table

SLOTS = 1 << 20

_LETTER = np.array([chr(i).isalpha() for i in range(1 << 16)])


def letter_groups(text: str) -> np.ndarray:
    """Slots of all runs of one, two and three characters; words in lower case with one blank around each."""
    points = code_points(text.lower())
    letters = _LETTER[np.minimum(points, 0xFFFF)]
    high = points > 0xFFFF
    if high.any():
        letters[high] = [chr(p).isalpha() for p in points[high].tolist()]
    if not letters.any():
        return np.zeros(0, np.int32)
    points = np.concatenate(([32], np.where(letters, points, 32), [32])).astype(np.uint64)
    points = points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))]
    pairs = points[:-1] << np.uint64(21) | points[1:]
    triples = pairs[:-1] << np.uint64(21) | points[2:]
    codes = np.concatenate((points[points != 32], pairs, triples))
    return (hashing.mix(codes) >> np.uint64(44)).astype(np.int32)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter groups by language, added up over up to 16 languages at a time."""
    counts: dict[str, np.ndarray] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            slots = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(found[slots])], names=["lang", "slot", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            if lang not in counts:
                if len(counts) == 16:
                    yield from flush()
                counts[lang] = np.zeros(SLOTS, dtype=np.int64)
            np.add.at(counts[lang], letter_groups(text), 1)
    yield from flush()


def learn_profiles(docs: DataFrame, size: int = 400, text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """Each language's ``size`` most frequent letter groups, from all rows with a text and a language."""
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counts = rows.mapInArrow(_count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "slot")  # at most SLOTS rows a language
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").toLocalIterator():
        profiles.setdefault(row["lang"], []).append(row["slot"])
    return profiles


def _predict(profiles: dict[str, list[int]], size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = sorted(profiles)
        known = np.unique([slot for lang in langs for slot in profiles[lang]]).astype(np.int64)
        ranks = np.full((len(known) + 1, len(langs)), -1)  # the last row is for slots of no profile
        for i, lang in enumerate(langs):
            ranks[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))
        row_of = np.full(SLOTS, len(known), dtype=np.int32)
        row_of[known] = np.arange(len(known))
        for batch in batches:
            found, scores = [], []
            for text in batch.column("text").to_pylist():
                groups = letter_groups(text or "")
                if not len(groups) or not langs:
                    found.append("und")
                    scores.append(0.0)
                    continue
                slots, counts = np.unique(groups, return_counts=True)
                mine = ranks[row_of[slots[np.lexsort((slots, -counts))[:size]]]]
                places = np.arange(len(mine))[:, None]
                away = np.where(mine >= 0, np.minimum(np.abs(mine - places), size), size).sum(axis=0)
                best = int(away.argmin())
                found.append(langs[best])
                scores.append(1 - float(away[best]) / (size * len(mine)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "row_key", "lang_pred", "score"],
            )

    return run


def identify_languages(
    docs: DataFrame, profiles: dict[str, list[int]], size: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, row_key, lang_pred, score`` for each row, from its text alone.

    ``score`` is 1 for a text whose list equals the profile's and 0 for one without a common entry. A null
    text, or one without a letter, is ``und`` with a score of 0, as are all if there are no profiles. Of
    languages that are as close, the first by name wins. Other columns are ignored.
    """
    return texts(docs, id_col, text_col).mapInArrow(_predict(profiles, size), "doc_id long, row_key long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """The third of documents that is kept from learning, to measure how well it works."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, predicted by profiles that two thirds of the documents taught."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs, profiles).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
