"""From raw documents to a tokenized training mix: filter, deduplicate lines and documents, mix sources, encode.

Run it with run(spark, folder), where the folder holds documents.parquet. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import bpe, lines, mixing, quality, simhash, words


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null, empty and very short texts don't; repeated rows are judged alike."""
    return quality.quality(docs).where("quality.kept").select(*docs.columns)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without runs of lines that repeat earlier text; a document that loses all its words goes.

    Null and empty texts stay. Rows equal in id and text count as one document.
    """
    kept = lines.drop_repeated_lines(docs).where((F.col("removed_lines") == 0) | (words.word_count(F.col("text")) > 0))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates; null and empty texts are one group, repeated rows as well."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for; null is a source of its own."""
    return mixing.emit(mixing.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, copies included; null and empty texts have none."""
    tokens = bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decode=False)
    return tokens.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeats),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written to the session's warehouse and read again."""
    out = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{at}")
        docs = spark.read.parquet(f"{out}/{at}")
    return docs
