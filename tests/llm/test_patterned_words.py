"""Long words whose letters follow a pattern that sums of powers can't tell from its opposite."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm import hashing
from sensorlake.llm.near_duplicates import link_near_duplicates
from sensorlake.llm.quality_rules import judge_quality
from sensorlake.llm.repeated_passages import remove_repeated_passages
from sensorlake.llm.token_archive import read_tokens, write_tokens
from sensorlake.llm.word_tokens import encode_words, vocabulary

#: Made-up words: a and b in the order of the Thue-Morse sequence, and the same with both swapped.
FIRST = "".join("ab"[i.bit_count() % 2] for i in range(2048))
SECOND = FIRST.translate(str.maketrans("ab", "ba"))


@pytest.fixture(scope="module")
def patterned(spark):
    rest = " ".join(f"w{i}" for i in range(40))
    return spark.createDataFrame([(1, f"{FIRST} {rest}\n{FIRST}"), (2, f"{SECOND} {rest[::-1]}\n{FIRST}\n{SECOND}"), (3, FIRST), (4, SECOND)], "doc_id long, text string")


def test_hashes_of_words_depend_on_every_byte():
    rng = np.random.default_rng(2)
    words = {bytes(rng.integers(0, 3, rng.integers(1, 40)).astype(np.uint8)) for _ in range(20000)} | {FIRST.encode(), SECOND.encode()}
    words = sorted(words)
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    hashes = hashing.hash_words(data, np.append(0, ends[:-1]), ends)
    assert len(np.unique(hashes)) == len(words)
    one = words.index(FIRST.encode())
    assert hashing.hash_words(np.frombuffer(b"xyz" + FIRST.encode(), np.uint8), np.array([3]), np.array([3 + len(FIRST)]))[0] == hashes[one]


def test_token_ids_of_patterned_words(spark, patterned, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {r.doc_id: r.text for r in patterned.collect()}
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    library.no_truncation()
    got = {r.doc_id: r.token_ids for r in encode_words(patterned, vocabulary()).collect()}
    assert got == {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    files = write_tokens(patterned, str(tmp_path / "tokens"), vocabulary(name="byte_bpe_50k.json"))
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in read_tokens(spark, files).collect()}
    assert got == {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}


def test_patterned_words_stay_apart(patterned):
    assert {r.component_id for r in link_near_duplicates(patterned).where("doc_id in (3, 4)").collect()} == {3, 4}
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(patterned, 1).collect()}[4] == 1
    assert remove_repeated_passages(patterned.where("doc_id > 2"), 1).where("n_removed > 0").count() == 0
    assert {r.doc_id: r.n_dup_lines for r in judge_quality(patterned.selectExpr("*", "'en' AS lang")).collect()} == {1: 0, 2: 0, 3: 0, 4: 0}
