import re
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import hashing, repeated_bytes
from sensorlake.llm.near_duplicates import link_near_duplicates
from sensorlake.llm.repeated_bytes import remove_repeated_bytes
from sensorlake.llm.repeated_passages import remove_repeated_passages
from sensorlake.llm.suffixes import repeated_starts, suffix_array

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _covered(items, length, counts):
    """Which items lie in a window that starts in more than one place."""
    marks = [False] * len(items)
    for i in range(len(items) - length + 1):
        if counts[tuple(items[i : i + length])] > 1:
            marks[i : i + length] = [True] * length
    return marks


def _counts(sequences, length):
    return Counter(tuple(x[i : i + length]) for x in sequences for i in range(len(x) - length + 1))


@pytest.mark.parametrize("window", [1, 5, 35])
def test_repeated_passages_match_brute_force(docs, texts, window):
    words = [WORD.findall(t or "") for _, t in texts]
    counts = _counts(words, window)
    want = []
    for (doc_id, _), found in zip(texts, words):
        marks = _covered(found, window, counts)
        want.append((doc_id, len(found), sum(marks), " ".join(w for w, m in zip(found, marks) if not m)))
    got = [tuple(r) for r in remove_repeated_passages(docs, window).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("length, crowded", [(12, 1 << 22), (60, 1 << 22), (12, 100), (60, 500)])
def test_repeated_bytes_match_brute_force(docs, texts, length, crowded, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "CROWDED_BYTES", crowded)
    raw = [(t or "").encode() for _, t in texts]
    counts = _counts(raw, length)
    want = []
    for (doc_id, _), found in zip(texts, raw):
        marks = _covered(found, length, counts)
        spans = sum(m and not before for m, before in zip(marks, [False, *marks]))
        want.append((doc_id, len(found), sum(marks), spans, bytes(b for b, m in zip(found, marks) if not m)))
    got = [(*r[:4], bytes(r.kept)) for r in remove_repeated_bytes(docs, length).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, texts, words, percent):
    sets = []
    for _, text in texts:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((texts[k][0] for k in range(len(texts)) if group[k] == g and texts[k][0] is not None), default=None) for g in group}
    want = [(texts[i][0], len(sets[i]), least[group[i]], texts[i][0] == least[group[i]]) for i in range(len(texts))]
    got = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in link_near_duplicates(docs, words, percent).collect()]
    assert Counter(got) == Counter((i, n, c, k or (i is None and c is None)) for i, n, c, k in want)


def test_a_phrase_in_ever_new_surroundings_is_dealt_to_many_shards(spark, monkeypatch):
    """Made-up texts that share 50 bytes, and in pairs 70."""
    monkeypatch.setattr(repeated_bytes, "CROWDED_BYTES", 2000)
    largest = []
    find_runs = repeated_bytes._find_runs

    def watched(scratch, stretches, length, width):
        largest.append(stretches.groupBy("anchor").count().agg({"count": "max"}).first()[0])
        return find_runs(scratch, stretches, length, width)

    monkeypatch.setattr(repeated_bytes, "_find_runs", watched)
    rng = np.random.default_rng(5)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    phrase, pairs = letters(50), [letters(20) for _ in range(100)]
    rows = [(i, letters(80) + phrase + pairs[i // 2] + letters(80)) for i in range(200)]
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 60).collect()
    assert len(found) == 200 and all(r.n_removed in (70, 71, 72, 73) and r.n_spans == 1 for r in found)
    assert largest[0] >= 100 and largest[-1] <= 10


def test_anchors_of_a_long_text_are_found_in_blocks(monkeypatch):
    pieces = hashing.mix(np.arange(5000, dtype=np.uint64) % np.uint64(700))
    arguments = (pieces, np.array([0, 3000]), np.array([2950, 4950]), 50)
    want = hashing.anchors(*arguments)
    monkeypatch.setattr(hashing, "PLACE_BITS", 8)
    for a, b in zip(want, hashing.anchors(*arguments), strict=True):
        assert a.tolist() == b.tolist()


def test_empty_tables_give_empty_results(no_docs):
    for operator in (remove_repeated_passages, remove_repeated_bytes, link_near_duplicates):
        assert operator(no_docs).count() == 0


def test_suffix_arrays_match_sorting():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = [*rng.integers(1, rng.integers(2, 9), rng.integers(0, 40)).tolist(), 0]
        assert suffix_array(np.array(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        parts = [tuple(text[i : i + 3]) for i in range(len(text))]
        assert repeated_starts(np.array(text), 3).tolist() == [len(p) == 3 and parts.count(p) > 1 for p in parts]
