import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import benchmark_leaks, languages, personal_data, quality_rules

# Addresses and numbers in this file are made up.
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


@pytest.mark.parametrize(
    "text",
    ["a@b.co, c@d@e.fr", "1.2.3.4.5.6.7.8 and 256.1.1.1", "4111 1111 1111 1111", "+49 (30) 1234-567 é", "@", "x@y", "+1", "a" * 9999 + "@b.c", "1" * 9999],
)
def test_values_match_the_plain_patterns(text):
    want = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text) if len(text) < 1000 or kind == 0 else ():
            digits = re.sub(r"\D", "", match[0])
            good = (True, kind != 1 or all(int(x) < 256 for x in match[0].split(".")), 12 <= len(digits) <= 19, 9 <= len(digits) <= 15)[kind]
            if good and (kind != 2 or personal_data._passes_luhn(digits)):
                want.append((match.start(), kind, match.end()))
    assert personal_data.find_values(text) == sorted(want)


def test_words_that_give_a_value_away_are_marked_and_redacted(spark):
    rows = [(i, f"note {w} from the mayor Quimby at q@town.org {w} today") for i, w in enumerate(["red", "blue", "green", "grey"])]
    rows += [(i, f"the note {i} from today at the town") for i in range(10, 60)] + [(90, None), (91, "")]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, spans int")
    found = personal_data.find_personal_data(docs)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, found).collect()}
    assert clean[0] == "note red from the [term] [term] at [email] red today"
    assert clean[10] == rows[4][1] and clean[90] is None and clean[91] == ""


def test_words_far_from_a_rare_value_are_marked_in_all_texts(spark):
    filler = "and then the people of the town went on with their plain work for the day " * 3
    rows = [(i, f"{filler} {i}") for i in range(2000)]
    rows += [(2000 + i, f"Zyxoria said so {w}. {filler} Write to z@town.org, and {filler} zyxoria") for i, w in enumerate(("once", "twice"))]
    rows += [(2002, f"é zyxoria {filler}"), (2003, f"Quimbel {filler} at q@town.org")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, personal_data.find_personal_data(docs)).collect()}
    assert clean[2000].startswith("[term] ") and clean[2000].endswith(" [term]") and "[email], and" in clean[2000]
    assert clean[2002] == f"é [term] {filler}" and clean[7] == rows[7][1]
    assert clean[2003] == f"Quimbel {filler} at [email]"  # one meeting of a rare word and a value proves nothing


def test_ordinary_rare_words_stay(spark):
    # Made-up texts: each has words of its own, and every tenth an address that no other text has.
    rows = [(i, f"word{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)} in plain text" + (f" a{i}@b.org" if i % 10 == 0 else "")) for i in range(3000)]
    rows += [(5000 + i, "a copied text of quixotic words at c@d.org") for i in range(50)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {s.kind for r in found.collect() for s in r.spans} == {personal_data.KINDS.index("email")}


def _judged(text):
    """The quality rules' counts, worked out word by word."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated), failed


def test_quality_counts_match_plain_counting(docs, texts, no_docs):
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = quality_rules.judge_quality(docs.withColumn("language", F.lit("xx")), lang_col="language")
    assert Counter(tuple(r[x] for x in names) for r in found.collect()) == Counter((i, *_judged(t)) for i, t in texts)
    assert found.where("kept and base_failed").count() == 0
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_quality_counts_and_band(spark):
    rng = random.Random(3)
    words = "it was a plain day by the river and nobody there had anything of note to say about rest or work in town".split()
    rows = [(i, " ".join(rng.choice(words) for _ in range(90)), "en") for i in range(60)]
    rows += [(100, " ".join(f"w{i}#$%" for i in range(80)), "en"), (101, "same line\n\nsame line\nsame line", None), (102, None, "en"), (103, "", "xx")]
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert (found[101].n_words, found[101].word_chars, found[101].n_dup_lines, found[101].n_repeat_words) == (6, 24, 2, 6)
    assert found[100].n_symbols == 240 and not found[100].base_failed and not found[100].kept
    assert found[102].n_words == found[103].n_words == 0 and found[102].base_failed and found[103].base_failed
    assert len(found) == 64


def test_random_characters_fall_out_of_the_band_in_any_script(spark):
    # Made-up texts: one hundred of a few Korean words, and one of random syllables in words of the same length.
    rng = random.Random(5)
    words = [chr(0xAC00 + 97 * i) + chr(0xAC00 + 61 * i + 7) for i in range(60)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(120)), "ko") for i in range(100)]
    rows += [(100, " ".join(chr(rng.randrange(0xAC00, 0xD7A4)) + chr(rng.randrange(0xAC00, 0xD7A4)) for _ in range(120)), "ko")]
    found = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not found[100].base_failed and [i for i, r in found.items() if not r.kept] == [100]


def test_a_largely_garbled_text_falls_out_of_the_band_of_slightly_garbled_ones(spark):
    # Made-up texts: up to a fifth of the words are random letters, and three fifths of those of the last.
    rng = random.Random(11)
    words = "river plain nobody there anything weather market garden window letter morning village bridge".split()
    noise = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(6))
    text = lambda share: " ".join(noise() if rng.random() < share else rng.choice(words) for _ in range(300))
    rows = [(i, text(i / 1000), "en") for i in range(200)] + [(200, text(0.6), "en")]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r.doc_id for r in found.where("not kept and not base_failed").collect()] == [200]


def test_every_language_has_its_own_band(spark):
    # Made-up languages of a few words each; one text of the last is in another's words.
    rng = random.Random(9)
    words = [["".join(chr(200 + 30 * k + rng.randrange(30)) for _ in range(5)) for _ in range(40)] for k in range(35)]
    prose = lambda k: " ".join(rng.choice(words[k]) for _ in range(90))
    rows = [(100 * k + i, prose(k), f"l{k:02}") for k in range(35) for i in range(20)] + [(9999, prose(33), "l34")]
    found = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [r.doc_id for r in found.where("not kept").collect()] == [9999]


def test_benchmark_items_are_found_with_small_changes(spark):
    item = "Which of the seven rivers of the northern province carries the most water in early spring?"
    changed = item.replace("seven", "sevem").upper().replace(" ", "\n ")
    docs = spark.createDataFrame([(1, f"Intro. {item} End"), (2, f"x {changed} y"), (3, item[:60]), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "short"), (9, None)], "item_id long, text string")
    for block_chars in (10, 2_000_000):
        found = benchmark_leaks.find_leaks(docs, items, block_chars=block_chars).select("doc_id", "item_id", "distance").collect()
        assert sorted(map(tuple, found)) == [(1, 7, 0), (2, 7, 1)]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    texts = ["Say  Two plus two, please", "say two plus twofold", "中文的首都是北京。", "two\nplus", "two plus two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "two plus two"), (2, "首都是北京"), (3, " "), (4, "")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs, items).select("doc_id", "item_id", "distance", "item_chars").collect()
    assert sorted(map(tuple, found)) == [(0, 1, 0, 12), (2, 2, 0, 5), (4, 1, 0, 12)]


def test_benchmark_leaks_match_a_search_at_every_place(spark):
    """Made-up items with random edits, some within the error budget and some beyond it."""
    rng = random.Random(11)
    prose = lambda n: "".join(rng.choice("abcd ") for _ in range(n)).strip() or "a"
    plain = lambda text: " ".join(text.split())

    def edited(text):
        letters = list(text)
        for _ in range(rng.randint(0, 6)):
            at = rng.randrange(len(letters))
            letters[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "d"])
        return "".join(letters)

    def distance(item, text):
        above = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            row = [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
            above = row
        return min(above)

    items = [prose(rng.randint(45, 90)) for _ in range(8)]
    texts = [prose(rng.randint(0, 60)) + edited(rng.choice(items)) + prose(rng.randint(0, 60)) for _ in range(60)]
    want = set()
    for i, text in enumerate(texts):
        for k, item in enumerate(map(plain, items)):
            errors = distance(item, plain(text))
            if len(item) >= 40 and errors <= int(len(item) * 0.05):
                want.add((i, k, errors))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.distance) for r in found.where("item_chars >= 40").collect()} == want
    assert 10 < len(want) < 60


def test_edit_distance_matches_dynamic_programming():
    for item, text, want in (("abc", "xxabdxx", 1), ("abc", "", 3), ("a", "bbb", 1), ("kitten", "the sitting room", 2)):
        assert benchmark_leaks.best_distance(item, text, 9) == want
    assert benchmark_leaks.best_distance("abc", "zzz", 1) is None


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    profiles = languages.learn_profiles(docs.where(~languages.held_out(F.col("doc_id"))))
    found = languages.identify_languages(docs, profiles).join(docs.select("doc_id", "lang"), "doc_id").where(languages.held_out(F.col("doc_id")))
    right, score = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.max("score")).first()
    assert right > 0.97 and score <= 1


def test_texts_without_letters_have_no_language(spark, no_docs):
    docs = spark.createDataFrame([(1, None), (2, "12 !"), (3, "été")], "doc_id long, text string")
    rows = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, {"fr": languages.letter_groups("été").tolist()}).collect()}
    assert rows == {1: "und", 2: "und", 3: "fr"}
    assert languages.learn_profiles(no_docs) == {}
