"""Searches and token alignment against plain versions that compare everything with everything."""

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from sensorlake.llm import token_alignment
from sensorlake.llm.lexical_search import rank_texts
from sensorlake.llm.token_alignment import align_tokens, merge
from sensorlake.llm.vector_search import nearest_vectors
from sensorlake.llm.word_tokens import byte_characters, vocabulary

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
VECTORS = "vec_id long, embedding array<float>, label int, shard string"


def _nearest(rows, is_query, k, scale=256):
    usable = {(i, tuple(v)) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    whole = [(i, [math.floor(np.float64(np.float32(x)) * scale) for x in v]) for i, v in usable]
    found = []
    for i, v in whole:
        if is_query(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i)[:k]
            found += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    return Counter(found)


@pytest.mark.parametrize("n, size, spread", [(0, 3, 1), (4, 3, 1), (700, 8, 0.2), (9000, 16, 0.2), (300, 5, 40.0), (300, 1, 0.01)])
def test_nearest_vectors_match_brute_force(spark, n, size, spread):
    rng = random.Random(n)
    rows = [(i, [rng.gauss(0, spread) for _ in range(size)]) for i in range(n)]
    if n > 100:
        common = rows[7][1]
        rows += [(n + i, common) for i in range(n // 3)]  # a vector that a third of all rows share
        rows += [rows[0], (0, common), (n * 2, None), (n * 2 + 1, [None] * size), (n * 2 + 2, [math.nan] * size), (n * 2 + 3, [math.inf] * size)]
        rows += [(None, common), (n * 3, []), (n * 3 + 1, common[:-1]), (n * 3 + 2, [0.0] * size), (n * 3 + 3, [1000.0] * size)]
    vectors = spark.createDataFrame([(i, v, 0, "s") for i, v in rows], VECTORS)
    got = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    assert Counter(map(tuple, got.collect())) == _nearest(rows, lambda i: i % 50 == 0, 5)


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _ranked(rows, items, k):
    counts = [(i if i is not None else math.inf, _terms(text)) for i, text in rows]
    n_texts, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    within = Counter(term for _, c in counts for term in c)
    found = []
    for item, text in set(items):
        weights = {t: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * within[t] + 1))) for t in _terms(text)}
        scores = []
        for i, c in counts:
            if c:
                length = 50 + 50 * sum(c.values()) * n_texts // n_terms
                score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t, w in weights.items() if t in c)
                if score:
                    scores.append((-score, i))
        found += [(item, rank, i if i != math.inf else None, -s) for rank, (s, i) in enumerate(heapq.nsmallest(k, scores), 1)]
    return Counter(found)


@pytest.mark.parametrize("k, block_chars", [(3, 20_000_000), (50, 200)])
def test_ranked_texts_match_brute_force(spark, docs, texts, k, block_chars):
    items = [(1, "The RIVER-stone, of émile"), (2, texts[5][1]), (2, "glass"), (3, ""), (4, None), (None, "light road"), (5, "unseen"), (1, "The RIVER-stone, of émile")]
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, n int")
    got = rank_texts(docs, table, k, block_chars)
    assert Counter(map(tuple, got.collect())) == _ranked(texts, items, k)


def test_terms_are_whole_words(spark):
    docs = spark.createDataFrame([(1, "ab ab abc"), (2, "xab éab ab-é"), (3, "AB"), (4, "abab")], "doc_id long, text string")
    items = spark.createDataFrame([(9, "ab")], "item_id long, text string")
    assert {r.doc_id for r in rank_texts(docs, items).collect()} == {1, 2, 3}


def _aligned(rows, encode_first, encode_second):
    """Counts and groups of each text by a walk over both token lists; tokens come as id and bytes."""
    linked, found = Counter(), []
    for i, text in rows:
        a, b = encode_first(f" {text or ''}"), encode_second(text or "")
        raw = f" {text or ''}".encode()
        links, groups = [], []
        if text and b"".join(x for _, x in a) == raw == b"".join(x for _, x in b):
            ends = [[(token, end - len(x), end) for (token, x), end in zip(side, np.cumsum([len(x) for _, x in side]).tolist())] for side in (a, b)]
            start = 0
            for end in sorted({e for _, _, e in ends[0]} & {e for _, _, e in ends[1]}):
                inside = [[x for x in side if start <= x[1] and x[2] <= end] for side in ends]
                links += [(x, y) for x, s, e in inside[0] for y, t, f in inside[1] if max(s, t) < min(e, f)]
                groups.append("|".join(",".join(str(x) for x, _, _ in side) for side in inside))
                start = end
        linked.update(links)
        found.append((i, len(a) if links else 0, len(b) if links else 0, len(groups), links, ";".join(groups)))
    highest = defaultdict(int)
    for (_, b), n in linked.items():
        highest[b] = max(highest[b], n)
    return Counter(
        (i, n_a, n_b, n, len(x), sum(linked[p] == highest[p[1]] for p in x), sum(linked[p] for p in x), groups) for i, n_a, n_b, n, x, groups in found
    )


@pytest.mark.parametrize("small", [False, True])
def test_alignment_matches_a_walk_over_both_token_lists(spark, texts, monkeypatch, small):
    if small:  # several runs, blocks and levels of merging
        for name, value in (("RUN_BYTES", 3000), ("FAN_IN", 2), ("BLOCK", 50)):
            monkeypatch.setattr(token_alignment, name, value)
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = {c: i for i, c in enumerate(byte_characters())}

    def first(text):
        found = tokenizer.encode(text, add_special_tokens=False)
        return [(i, bytes(byte_of[c] for c in token)) for i, token in zip(found.ids, found.tokens)]

    def second(text):
        names = [(i, model.id_to_piece(i)) for i in model.encode(text)]
        return [(i, bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace("▁", " ").encode()) for i, x in names]

    rows = [(i, t if t is None else t[:600]) for i, t in texts]
    rows += [(900, "<|endoftext|> a <s>"), (901, "a▁b"), (902, "漢字 \U0001f600"), (903, "\n\n  x  "), (904, " ")]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in rows], "doc_id long, text string, number int, run string").repartition(3)
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        pieces = file.read()
    want = _aligned(rows, first, second)
    got = align_tokens(docs, vocabulary(name="byte_bpe_50k.json"), pieces)
    assert Counter(map(tuple, got.collect())) == want
    digests = {(r.doc_id, r.groups) for r in align_tokens(docs, vocabulary(name="byte_bpe_50k.json"), pieces, digest=True).collect()}
    assert digests == {(x[0], hashlib.sha256(x[-1].encode()).hexdigest() if x[-1] else "") for x in want}


def test_searches_of_empty_tables_are_empty(spark, no_docs):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_texts(no_docs, items).count() == 0
    assert rank_texts(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        assert align_tokens(no_docs, vocabulary(name="byte_bpe_50k.json"), file.read()).count() == 0


def test_merging_runs_adds_up_equal_pairs():
    rng = np.random.default_rng(3)
    runs, want = [], Counter()
    for _ in range(5):
        pairs = np.unique(rng.integers(0, 4000, 1500))
        counts = rng.integers(1, 9, len(pairs))
        want.update(dict(zip(pairs.tolist(), counts.tolist())))
        runs.append([token_alignment._pack(np.concatenate((pairs[i : i + 100], counts[i : i + 100]))) for i in range(0, len(pairs), 100)])
    merged = [(int(p), int(n)) for pairs, counts in merge(runs) for p, n in zip(pairs, counts)]
    assert merged == sorted(want.items())
