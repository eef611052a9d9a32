"""Quality rules: repetition and length limits, and a perplexity band for each language.

The first pass measures all texts and stores them in blocks; the second counts their character trigrams by
language. Spark makes a modified Kneser-Ney model of the counts, a table that grows with the texts, joins
each block's trigrams to it and stores them as sorted arrays, a file for each block. Texts stay where they are
and are scored with their block's file. A language's band follows from the perplexities of its prose,
so no threshold is tied to one collection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import hashing
from sensorlake.llm.language_model import log_probabilities, trigrams
from sensorlake.llm.scratch import Scratch, open_folder, texts
from sensorlake.sources.tables import read_table

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

#: Bytes of a block's texts, about. A block's trigrams are looked up once for all its texts.
_BLOCK_BYTES = 64 << 20

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: whether its text has an equal one before it, and whether it has one at all."""
    keys = hashing.mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, first, of, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return first[of] != np.arange(len(keys)), counts[of] > 1


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The rules' counts for each text of a group."""
    n = len(offsets) - 1
    starts, ends, first = hashing.find_words(data, offsets)
    solid = ~hashing.IS_SPACE[data]

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(line_starts[1:], len(data)), len(data))
    line_ends = line_ends - (data[np.maximum(line_ends - 1, 0)] == 10)
    solid_before = np.concatenate(([0], np.cumsum(solid)))
    line_ends = np.maximum(line_ends, line_starts)
    worded = solid_before[line_ends] > solid_before[line_starts]
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    again, _ = _repeats(line_text, hashing.hash_words(data, line_starts, line_ends))

    windows = hashing.Stretches(hashing.hash_words(data, starts, ends)).windows(3)
    word_text = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
    inside = np.flatnonzero(word_text[: len(windows)] == word_text[2:]) if len(windows) else np.zeros(0, np.int64)
    _, twice = _repeats(word_text[inside], windows[inside])
    covered = np.zeros(len(starts), dtype=bool)
    for shift in range(3):
        covered[inside[twice] + shift] = True
    return {
        "n_words": np.diff(first),
        "word_chars": _sums(solid & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _sums(_SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_text[again], minlength=n),
        "n_repeat_words": _sums(covered, first),
    }


def _fails(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _prose(m: dict[str, np.ndarray]) -> np.ndarray:
    """Texts that may teach a model: they pass the limits and have few symbols."""
    return ~_fails(m) & (20 * m["n_symbols"] <= m["n_words"])


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams of a group's characters and where each text's begin."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    first = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    starts = first[:-1]
    return trigrams(points, starts[starts < len(points)]), first


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, held = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        for row, end, data, offsets in hashing.text_groups(batch.column("text")):
            if held and held + len(data) > _BLOCK_BYTES:
                block, held = block + 1, 0
            held += len(data)
            found = measure(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(end - row, block)),
                    *(batch.column(x)[row:end] for x in ("doc_id", "row_key", "model", "text")),
                    *(pa.array(x.astype(np.int64)) for x in found.values()),
                    pa.array(_fails(found)),
                    pa.array(_prose(found)),
                ],
                names=["block", "doc_id", "row_key", "model", "text", *found, "base_failed", "prose"],
            )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's trigrams by model, and in how many texts of prose they stand."""
    for batch in batches:
        keys = list(zip(batch.column("block").to_pylist(), batch.column("model").to_pylist()))
        known = {key: i for i, key in enumerate(dict.fromkeys(keys))}
        of, names = np.array([known[x] for x in keys], dtype=np.int64), list(known)
        prose = np.asarray(batch.column("prose").to_numpy(zero_copy_only=False), dtype=bool)
        for row, end, data, offsets in hashing.text_groups(batch.column("text")):
            grams, first = _grams(data, offsets)
            for key in np.unique(of[row:end]):
                mine = np.flatnonzero(of[row:end] == key)
                parts = [np.unique(grams[first[i] : first[i + 1]]) for i in mine]
                found, at = np.unique(np.concatenate(parts), return_inverse=True)
                if len(found):
                    n = np.bincount(at, weights=np.repeat(prose[row:end][mine], [len(x) for x in parts])).astype(np.int64)
                    block, model = names[key]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), block)), pa.array([model], pa.string()).take(pa.array(np.zeros(len(found), np.int64))), pa.array(found), pa.array(n)],
                        names=["block", "model", "gram", "n"],
                    )


def _read_model(folder: str, block: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """A block's trigrams in order and their log-probabilities, by model."""
    store, root = open_folder(folder)
    rows = pq.read_table(f"{root}/block={block}", filesystem=store, partitioning=None, columns=["model", "gram", "log"], use_threads=False)
    models = rows.column("model").combine_chunks().dictionary_encode()
    of, grams, logs = np.asarray(models.indices), np.asarray(rows.column("gram")), np.asarray(rows.column("log"))
    found = {}
    for i, name in enumerate(models.dictionary.to_pylist()):
        order = np.flatnonzero(of == i)
        order = order[np.argsort(grams[order])]
        found[name] = grams[order], logs[order]
    return found


def _score(folder: str):
    """Mean log-perplexities of texts, by the model of their block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, models = None, {}
        for batch in batches:
            blocks, names = batch.column("block").to_pylist(), batch.column("model").to_pylist()
            logs = np.full(len(blocks), np.nan)
            for i, text in enumerate(batch.column("text")):
                if text.is_valid and (size := len(data := np.frombuffer(text.as_buffer(), np.uint8))):
                    if blocks[i] != block:
                        block, models = blocks[i], _read_model(folder, blocks[i])
                    wanted, _ = _grams(data, np.array([0, size]))
                    grams, values = models[names[i]]
                    logs[i] = -values[np.searchsorted(grams, wanted)].mean()
            columns = [x for x in batch.schema.names if x not in ("block", "text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in columns), pa.array(logs, mask=np.isnan(logs))], names=[*columns, "log_perplexity"])

    return run


def judge_quality(
    docs: DataFrame,
    width: float = 3.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Judge every text by the rules and by its language's perplexity band.

    Returns ``doc_id, row_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, log_perplexity`` for each row. A text fails the base rules with fewer than 50
    words, or with over half its words in three-word runs that it repeats. Others are kept while
    their mean log-perplexity lies in the band: the median of the language's prose, less ``width``
    times the distance down to its tenth percentile, and plus as many times the distance up to its
    ninetieth. Where perplexities spread normally, a ``width`` of 3 ends the band at about four standard
    deviations. Every language has a model and a band of its own; rows without a language share one. A null or
    blank text has counts of 0 and fails. Repeated rows are judged alike; other columns are ignored.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "quality-rules")
    rows = texts(docs, id_col, text_col, F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("model"))
    judged = f"{MEASURES}, base_failed boolean, prose boolean"
    measured = scratch.keep(rows.mapInArrow(_measure, f"block long, doc_id long, row_key long, model string, text string, {judged}"), "measured")
    grams = scratch.keep(
        measured.select("block", "model", "text", "prose")
        .mapInArrow(_count, "block long, model string, gram long, n long")
        .groupBy("block", "model", "gram")
        .agg(F.sum("n").alias("n")),
        "grams",
    )
    # A text's own trigrams would make it look familiar, so only the other texts that have one count.
    counts = scratch.keep(grams.groupBy("model", "gram").agg(F.greatest(F.sum("n") - 1, F.lit(0)).alias("n")), "counts")
    parts = grams.drop("n").join(log_probabilities(scratch, counts), ["model", "gram"]).repartition("block")
    parts.write.partitionBy("block").parquet(f"{scratch.root}/models")
    scored = scratch.keep(
        measured.mapInArrow(_score(f"{scratch.root}/models"), f"doc_id long, row_key long, model string, {judged}, log_perplexity double"), "scored"
    )
    points = F.percentile_approx("log_perplexity", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), 10000)
    bands = (
        scored.where("prose")
        .groupBy("model")
        .agg(points.alias("p"))
        .select(
            "model",
            (F.col("p")[1] - width * (F.col("p")[1] - F.col("p")[0])).alias("low"),
            (F.col("p")[1] + width * (F.col("p")[2] - F.col("p")[1])).alias("high"),
        )
    )
    in_band = F.coalesce(F.col("log_perplexity").between(F.col("low") - 0.01, F.col("high") + 0.01), F.lit(True))
    return (
        scored.join(F.broadcast(bands), "model", "left")  # a row for each language
        .withColumn("kept", ~F.col("base_failed") & in_band)
        .drop("model", "low", "high", "prose")
        .select("doc_id", "row_key", *(x.split()[0] for x in MEASURES.split(", ")), "base_failed", "kept", "log_perplexity")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts for the quality rules and whether it is kept."""
    return judge_quality(read_table(spark, data_dir, "documents")).drop("row_key")
