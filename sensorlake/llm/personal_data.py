"""Personal data in texts: addresses and numbers by their form, and words that give them away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A word can reveal such
a value too, if it stands in hardly any text without it. How much a word tells is measured over whole
texts of the whole collection: the pointwise mutual information of word and value, as a share of all
the information in the value. Words above a share of that are marked wherever they stand, and
redacting puts a general label in the place of everything marked.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import hashing
from sensorlake.llm.scratch import Scratch, texts, with_row_keys
from sensorlake.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
# The second branch steps over a run of digits that no address begins with, so long runs take linear time.
_ip = re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]++").finditer
_card = re.compile(r"[0-9](?:[ -]?[0-9])++").finditer
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer

#: Bits of the filter that names revealing words, and of each block in which Spark builds it. The filter
#: only spares shuffling other words: a join drops those that share a bit with a revealing one.
_SLOTS, _BLOCK = 1 << 27, 1 << 15

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def find_values(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every address and number in a text, in order; kinds count from 0 as in KINDS."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        if domain := _domain(text, at):
            start = at
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                found.append((start, 0, domain.end()))
                free = domain.end()
        at = text.find("@", max(at + 1, free))
    for match in _ip(text):
        # Three digits decide the size, so a part of thousands of digits is never turned into a number.
        if match[1] and all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in match[1].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _card(text):
        digits = re.sub("[ -]", "", match[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _phone(text):
            if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters: start bytes, end bytes and hashes in lower case."""
    letters = np.where(_LETTER[data], data, 32).astype(np.uint8)
    starts, ends, _ = hashing.find_words(letters, offsets)
    return starts, ends, hashing.hash_words(hashing.lower_ascii(data), starts, ends)


def _likely(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts of a group that can hold a value at all."""
    count = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    return (count(data == ord("@")) > 0) | (count((data >= 48) & (data <= 57)) > 3)


def _hash_values(text: str, values: list[tuple[int, int, int]]) -> np.ndarray:
    parts = [text[start:end].lower().encode() for start, _, end in values]
    ends = np.cumsum([len(x) for x in parts])
    return hashing.hash_words(np.frombuffer(b"".join(parts), np.uint8), np.append(0, ends[:-1]), ends)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of values in each text; for texts that have any, also their different values and words."""
    for batch in batches:
        for row, end, data, offsets in hashing.text_groups(batch.column("text")):
            spans, values, terms = ([[] for _ in range(end - row)] for _ in range(3))
            for i in np.flatnonzero(_likely(data, offsets)):
                raw = data[offsets[i] : offsets[i + 1]]
                text = raw.tobytes().decode()
                if found := find_values(text):
                    spans[i] = [{"start": s, "kind": k, "end": e} for s, k, e in found]
                    values[i] = np.unique(_hash_values(text, found)).view(np.int64)
                    terms[i] = np.unique(_terms(raw, np.array([0, len(raw)]))[2]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[row:end],
                    batch.column("row_key")[row:end],
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
                    pa.array(values, pa.list_(pa.int64())),
                    pa.array(terms, pa.list_(pa.int64())),
                ],
                names=["doc_id", "row_key", "spans", "values", "terms"],
            )


def _text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each word stands, added up for each group of texts."""
    for batch in batches:
        for _, _, data, offsets in hashing.text_groups(batch.column("text")):
            starts, _, hashes = _terms(data, offsets)
            if not len(starts):
                continue
            order = np.argsort(hashes, kind="stable")
            terms, text = hashes[order], np.searchsorted(offsets, starts, side="right")[order]
            heads = np.append(True, terms[1:] != terms[:-1])
            new = heads | np.append(True, text[1:] != text[:-1])
            heads = np.flatnonzero(heads)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms[heads].view(np.int64)), pa.array(np.add.reduceat(new.astype(np.int64), heads))], names=["term", "n"]
            )


def _find_terms(named: np.ndarray):
    """Where the words that the filter names stand, outside all values."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch.column("row_key"))
            for row, end, data, offsets in hashing.text_groups(batch.column("text")):
                starts, ends, hashes = _terms(data, offsets)
                slots = hashes & np.uint64(_SLOTS - 1)
                chosen = (named[(slots >> np.uint64(3)).astype(np.int64)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0
                starts, ends, hashes = starts[chosen], ends[chosen], hashes[chosen]
                text = np.searchsorted(offsets, starts, side="right") - 1
                point = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                starts, ends = point[starts] - point[offsets[text]], point[ends] - point[offsets[text]]
                free = np.ones(len(starts), dtype=bool)
                likely = _likely(data, offsets)
                for i in np.unique(text[likely[text]]):
                    first, last = np.searchsorted(text, [i, i + 1])
                    for start, _, stop in find_values(data[offsets[i] : offsets[i + 1]].tobytes().decode()):
                        inside = slice(first + np.searchsorted(ends[first:last], start, side="right"), first + np.searchsorted(starts[first:last], stop))
                        free[inside] = False
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[row:end][text[free]]),
                        pa.array(hashes[free].view(np.int64)),
                        pa.array(starts[free].astype(np.int32)),
                        pa.array(ends[free].astype(np.int32)),
                    ],
                    names=["row_key", "term", "start", "end"],
                )

    return run


def _revealing_terms(rows: DataFrame, found: DataFrame, disclosure: float, chance: float) -> DataFrame:
    """The words that tell at least the share ``disclosure`` of some value's information.

    A word tells that share of a value which stands in the part p of all texts if at least
    p ** (1 - disclosure) of the word's texts have the value. That part is taken at the lower end of its
    95% interval (Wilson's). The meetings must also be too many for chance, among all pairs of word and value
    that meet: words of a single text with a value are never told apart from ordinary rare words. Texts of
    the same words count as one meeting.
    """
    total = float(max(1, rows.count()))
    held = found.where(F.size("values") > 0).groupBy("row_key").agg(F.count("*").alias("copies"), *(F.first(x).alias(x) for x in ("values", "terms")))
    values = held.select("row_key", "copies", F.explode("values").alias("value"))
    # Values that stand in the same texts are told by the same words, so a long list of addresses counts as one.
    key = F.xxhash64("row_key")
    groups = (
        values.groupBy("value")
        .agg(F.sum("copies").alias("n_value"), F.sum(key.bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned(key, 32)).alias("high"))
        .where(F.col("n_value") < total)
        .select("value", F.struct(F.xxhash64("n_value", "low", "high").alias("id"), "n_value").alias("group"))
    )
    grouped = values.join(groups, "value").groupBy("row_key").agg(F.collect_set("group").alias("groups"))
    tried = held.agg(F.sum(F.size("values") * F.size("terms").cast("double"))).first()[0] or 1.0
    counts = rows.select("text").mapInArrow(_text_counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term"))

    def tells(n_both, n_value):
        n, z = F.col("n_term"), 1.645
        share = n_both / n
        least = (share + z**2 / 2 / n - z * F.sqrt(share * (1 - share) / n + (z / 2 / n) ** 2)) / (1 + z**2 / n)
        return least >= F.pow(n_value / total, F.lit(1 - disclosure))

    def by_chance(k, n_value):
        """The logarithm of a bound on how many pairs would meet ``k`` times if words were dealt out at random."""
        power = lambda x: F.when(x > 0, x * F.log(x)).otherwise(0.0)
        n = F.col("n_term")
        return power(n) - power(k) - power(n - k) + k * F.log(n_value / total) + math.log(tried)

    return (
        held.select("row_key", "copies", F.xxhash64("terms").alias("content"), F.explode("terms").alias("term"))
        .join(counts, "term")
        .join(grouped, "row_key")
        # A word in far more texts than the value can't tell it, however often they meet.
        .select("term", "n_term", "copies", "content", F.explode(F.filter("groups", lambda x: tells(F.least(x["n_value"], "n_term"), x["n_value"]))).alias("group"))
        .groupBy("group", "term", "n_term")
        .agg(F.sum("copies").alias("n_both"), F.approx_count_distinct("content").alias("meetings"))
        .where(tells(F.col("n_both"), F.col("group.n_value")) & (by_chance(F.col("meetings"), F.col("group.n_value")) <= math.log(chance)))
        .select("term")
        .distinct()
    )


def find_personal_data(docs: DataFrame, disclosure: float = 0.8, chance: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, row_key, spans`` for each row: what is personal in its text, and where.

    ``spans`` holds ``start, kind, end`` in code points (end exclusive), sorted; kinds are numbered
    as in KINDS. A word that tells at least the share ``disclosure`` of the information in some value,
    by the texts in which both stand, is marked as a term at all its places in all texts, except
    within values; ``chance`` is the number of words that may be marked by mistake in the whole collection. A null or empty text has no spans. Repeated rows have the same spans, and each
    counts as a text; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    rows = texts(docs, id_col, text_col)
    found = scratch.keep(rows.mapInArrow(_find, f"doc_id long, row_key long, spans {_SPANS}, values array<long>, terms array<long>"), "found")
    revealing = scratch.keep(_revealing_terms(rows, found, disclosure, chance), "revealing")
    slot = F.col("term").bitwiseAND(_SLOTS - 1)
    blocks = revealing.groupBy(F.shiftright(slot, 15).alias("block")).agg(F.expr(f"bitmap_construct_agg(term & {_BLOCK - 1})").alias("bits")).collect()
    if not blocks:
        return found.select("doc_id", "row_key", "spans")
    named = np.zeros(_SLOTS // 8, dtype=np.uint8)
    for block, bits in blocks:
        named[block * _BLOCK // 8 : (block + 1) * _BLOCK // 8] = np.frombuffer(bits, np.uint8)
    terms = (
        rows.select("row_key", "text")
        .mapInArrow(_find_terms(named), "row_key long, term long, start int, end int")
        .join(revealing, "term")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")).alias("terms"))
    )
    return found.select("doc_id", "row_key", "spans").join(terms, "row_key", "left").select(
        "doc_id", "row_key", F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(_SPANS)))).alias("spans")
    )


def redact(docs: DataFrame, found: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a label such as ``[email]`` in place of each span that ``found`` lists.

    Where spans overlap, one label stands for all. Rows without spans, and other columns, stay as they are.
    """
    keyed, key = with_row_keys(docs, text_col=text_col)
    spans = f"spans_{key}"
    marked = found.where(F.size("spans") > 0).select(F.col("row_key").alias(key), F.col("spans").alias(spans)).dropDuplicates([key])
    text, names = F.col(text_col), F.array(*map(F.lit, KINDS))

    def step(done, span):
        label = F.concat(F.lit("["), F.get(names, span["kind"]), F.lit("]"))
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), label)
        return F.struct(
            F.when(span["start"] >= done["at"], more).otherwise(done["out"]).alias("out"), F.greatest(done["at"], span["end"]).alias("at")
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    redacted = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return (
        keyed.join(marked, key, "left")
        .withColumn(text_col, F.when(F.col(spans).isNull(), text).otherwise(redacted))
        .drop(key, spans)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ","
    )
    base = F.filter("spans", lambda x: x["kind"] < KINDS.index("term"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{name}") for i, name in enumerate(KINDS[:4])),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
