"""Prepare a document collection for language-model training, stage by stage.

Each stage takes all documents that the one before it kept. ``run`` writes every stage's documents
to the shared folder and reads them again, so a later stage never repeats an earlier one's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.benchmark_leaks import find_leaks
from sensorlake.llm.near_duplicates import link_near_duplicates
from sensorlake.llm.personal_data import find_personal_data, redact
from sensorlake.llm.quality_rules import judge_quality
from sensorlake.llm.scratch import Scratch, drop_rows, keep_rows
from sensorlake.llm.word_tokens import encode_words, vocabulary
from sensorlake.sources.tables import read_table

#: Benchmark items of fewer characters don't cost a document its place.
LEAK_CHARS = 40


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_rows(docs, judge_quality(docs).where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_rows(docs, link_near_duplicates(docs).where("kept"), once=True)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark; shorter ones than LEAK_CHARS may be common phrases."""
    return drop_rows(docs, find_leaks(docs, read_table(spark, data_dir, "benchmark")).where(F.col("item_chars") >= LEAK_CHARS))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put labels in the place of personal data; ``n_chars`` follows the new text."""
    clean = redact(docs, find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType)) if "n_chars" in clean.columns else clean


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    encoded = encode_words(docs, vocabulary(), decoded=True)
    return encoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("personal data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document that passes all stages."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
