import corpus_pipeline
from sensorlake.llm.word_tokens import vocabulary


def _write(spark, folder, rows, schema="doc_id long, text string, lang string, source string, n_chars long, row_key string"):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")


def test_stages_remove_what_they_should(spark, tmp_path):
    """Made-up documents: clean ones, copies, a leaked item, junk, an address, nulls and blanks."""
    clean = [" ".join(f"{w}{chr(97 + i)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k, w in enumerate(["river", "stone", "light", "road"] * 20)) for i in range(20)]
    item = "Which of the seven rivers of the northern province carries the most water in early spring?"
    texts = [*clean, clean[0], clean[1][:-4], f"{clean[18][:300]} {item} {clean[19][:300]}", f"{' '.join(reversed(clean[17].split()))} Write to made.up@example.org", "same words here " * 40, None, "", "x"]
    rows = [(i, t, "en", "web", len(t or ""), "k") for i, t in enumerate(texts)]
    _write(spark, tmp_path, [*rows, rows[3], (None, None, None, None, None, None)])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    good = list(range(20))
    assert kept[0] == sorted([*good, 3, 20, 21, 22, 23])
    assert kept[1] == [*good, 22, 23]
    assert kept[2] == kept[3] == kept[4] == [*good, 23]
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == kept[-1]
    assert "made" not in found[23].decoded and "email" in found[23].decoded
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in found.values())
    names = vocabulary()
    assert all(f'"{token}"' in names for token in found[0].decoded.split(" ")[:5])


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    _write(spark, tmp_path, [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
