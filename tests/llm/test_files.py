import hashlib
import os

import pytest
from tokenizers import Tokenizer

from sensorlake.llm import token_archive, web_archive, word_tokens

ODD_TEXTS = ["", None, "plain words, 12 of them", "don't  stop\n\n now ", "<|endoftext|> x", "ΟΔΟΣ é 日本 ½", "aaa" * 500, "tab\there\r\n "]


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS * 3)] + [(None, "no id")], "doc_id long, text string").repartition(4)


def test_token_files_round_trip(spark, docs, tmp_path):
    definition = word_tokens.vocabulary(name="byte_bpe_50k.json")
    library = Tokenizer.from_str(definition)
    files = token_archive.write_tokens(docs, f"file://{tmp_path}/tokens", definition, files=3)
    place = 0
    rows = token_archive.read_tokens(spark, files).orderBy("start").collect()
    for row, (doc_id, text) in zip(rows, [(None, "no id"), *enumerate(ODD_TEXTS * 3)], strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start) == (doc_id, place)
        assert list(memoryview(bytes(row.ids)).cast("I")) == want
        place += len(want)
    found = [token_archive.TokenFile(path).document(2) for path, _ in files]
    assert [x.tolist() for x in found if x is not None] == [[*library.encode(ODD_TEXTS[2], add_special_tokens=False).ids, 2]]


def test_the_number_of_token_files_follows_the_texts(spark, docs, tmp_path, monkeypatch):
    definition = word_tokens.vocabulary(name="byte_bpe_50k.json")
    least = len(token_archive.write_tokens(docs, f"file://{tmp_path}/few", definition))
    monkeypatch.setattr(token_archive, "FILE_BYTES", 100)
    assert len(token_archive.write_tokens(docs, f"file://{tmp_path}/many", definition)) > least


def test_word_tokens_equal_the_librarys(docs):
    definition = word_tokens.vocabulary()
    library = Tokenizer.from_str(definition)
    library.no_truncation()
    for row in word_tokens.decode_words(word_tokens.encode_words(docs, definition), definition).collect():
        text = "no id" if row.doc_id is None else (ODD_TEXTS * 3)[row.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert row.token_ids == want and row.decoded == library.decode(want, skip_special_tokens=False)


def test_equal_pages_are_stored_once(spark, tmp_path):
    page = "<p>" + "é" * 60
    rows = [(3, "http://a/\r\nx", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    files = web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"file://{tmp_path}/warc")
    found = web_archive.read_archive(spark, files).collect()
    assert all(r.gap is None for r in found) and len(found) == 6
    kinds = {r.headers["warc-record-id"]: (r.headers["warc-type"], r.headers.get("warc-refers-to")) for r in found}
    assert kinds["<urn:page:3>"] == ("revisit", "<urn:page:1>")
    assert sum(kind == "revisit" for kind, _ in kinds.values()) == 1


def test_stored_pages_match_plain_counting(spark, tmp_path):
    """Made-up pages: equal ones around the least size for revisits, in any order, with nulls and blanks."""
    pages = ["a" * 99, "a" * 99, "a" * 100, "é" * 50, "é" * 50, None, "", "b\r\n\r\nWARC/1.0\r\n" * 20, "a" * 100, "a" * 100, "c" * 300_000, "c" * 300_000]
    rows = [(len(pages) - i, "http://made.up/", page) for i, page in enumerate(pages)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    want = []
    for page_id, _, page in rows:
        payload = (page or "").encode()
        first = min(i for i, _, other in rows if (other or "") == (page or ""))
        again = len(payload) >= 100 and first != page_id
        want.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), *(("revisit", first) if again else ("response", None))))
    assert sorted(map(tuple, web_archive.page_archive(spark, str(tmp_path)).collect())) == sorted(want)


def test_damage_in_a_new_archive_fails_the_query(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    (tmp_path / "bad.warc").write_bytes(b"deliberately corrupted, made up for this test")
    monkeypatch.setattr(web_archive, "write_archive", lambda *_: [f"file://{tmp_path}/bad.warc"])
    with pytest.raises(Exception, match="damaged archive"):
        web_archive.page_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("packed", [True, False])
def test_reader_salvages_records_after_damage(tmp_path, packed):
    # Deliberately corrupted records, made up for this test.
    records = [web_archive._record({"WARC-Type": "response", "N": str(i)}, os.urandom(200)) for i in range(5)]
    if not packed:
        records = [web_archive.zlib.decompress(x, 31) for x in records]
    damaged = bytearray(records[1])
    damaged[len(damaged) // 2] ^= 255
    path = tmp_path / "x.warc"
    path.write_bytes(b"junk" + records[0] + bytes(damaged) + records[2] + records[3][:90] + records[4] + records[0][:50])
    found = list(web_archive.records(f"file://{path}"))
    assert [r["headers"]["n"] if r["headers"] else None for r in found] == [None, "0", None, "2", None, "4", None]
    assert sum(r["size"] for r in found) == path.stat().st_size
