"""Each operator applied to a folder of tables: documents, pages, embeddings, labels as <name>.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import alignment, bpe, embeddings, lines, mixing, packing, pages, perplexity, quality, simhash, tokens


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, so that each source comes near its target."""
    m = F.col("mix")
    return mixing.mix(_read(spark, base_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"), m["target"].alias("target"),
        (m["size"] * m["copies"]).alias("taken"), "source",
    )


def encode_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its token ids and of the text they decode to."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return bpe.encode(_read(spark, base_dir, "documents"), file).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the runs of lines that repeat earlier text, with the number of lines removed."""
    return lines.drop_repeated_lines(_read(spark, base_dir, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its group of near-duplicates."""
    return simhash.near_duplicates(_read(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length, symbols and repetition of each document, and whether the quality rules keep it."""
    return quality.quality(_read(spark, base_dir, "documents"), keep=("doc_id",)).select(
        "doc_id", *[f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")]
    )


def group_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of near-duplicates of each vector under the same label, and the smallest id of its group."""
    return embeddings.linked_vectors(_read(spark, base_dir, "embeddings"))


def count_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and longest-match tokens of each document."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return tokens.count_tokens(_read(spark, base_dir, "documents"), tokens.read_ranks(file), keep=("doc_id",))


def extract_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    found = pages.extract(_read(spark, base_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def judge_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of each document under a model of text labelled as good, and whether it is within its language's limit."""
    good = _read(spark, base_dir, "labels").where("quality = 1").select("doc_id")
    return perplexity.judge(_read(spark, base_dir, "documents"), good)


def align_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their links are in all documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.align(_read(spark, base_dir, "documents"), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest, "n_overlaps")


def pack_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of each document, or of its pieces, in training sequences of 2,048 tokens."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(_read(spark, base_dir, "documents"), file)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
