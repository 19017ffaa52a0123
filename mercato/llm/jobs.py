"""Runnable corpus jobs: each takes a session and the folder holding the
tables (``documents``, ``benchmark``, ``pages``, ``labels``) and returns its
result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.alignment import aligned_tokens
from mercato.llm.archives import read_archives, write_archives
from mercato.llm.line_spread import remove_spread_lines
from mercato.llm.near_copies import near_copy_groups
from mercato.llm.packing import pack_documents
from mercato.llm.positional_index import benchmark_overlap
from mercato.llm.quality import rate_quality
from mercato.llm.storage import stage
from mercato.llm.token_counts import token_counts
from mercato.llm.token_files import token_positions, write_tokens
from mercato.llm.toxicity import toxicity_of, train
from mercato.llm.url_rules import judge_urls, rule_table
from mercato.llm.vector_codes import codebook_digest, compress_vectors, with_label_error

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its words inside ten-word phrases of the benchmark, and the items hit."""
    found = benchmark_overlap(_table(spark, source_dir, "documents").select("doc_id", "text"),
                              _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled URL by host and path rules, else by unwanted-host patterns."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents without lines that many sources share."""
    return remove_spread_lines(_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents' tokens packed into sequences of 4096, a row per piece."""
    pieces = pack_documents(_table(spark, source_dir, "documents"), _tokenizer("word_bpe_49k.json"), end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents' token ids to seekable files, read them back and place every document."""
    folder = write_tokens(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end=0,
                          vocabulary=50_257)
    return token_positions(spark, folder).withColumnRenamed("key", "doc_id")


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the crawled pages to web archives, read these back and list the records."""
    records = read_archives(spark, write_archives(_table(spark, source_dir, "pages")), payloads=False)
    page = F.regexp_extract(F.col("record_id"), r"^<urn:page:(\d+)>$", 1).cast("long")
    origin = F.regexp_extract(F.col("refers_to"), r"^<urn:page:(\d+)>$", 1).cast("long")
    return records.where("damage is null").select(
        page.alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        origin.alias("refers_to"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.75 of their five-word shingles."""
    return near_copy_groups(_table(spark, source_dir, "documents"))


def quality_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its perplexity under a model of trusted text and whether it is accepted."""
    rated = rate_quality(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return rated.select("doc_id", "lang", "perplexity", "limit", "accepted")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out of the training."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the tokens of two tokenizers correspond in each document."""
    return aligned_tokens(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                          _tokenizer("piece_bpe_32k.model"))[0]


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds 1,024 tokens."""
    return token_counts(_table(spark, source_dir, "documents"), _tokenizer("byte_bpe_50k.json"), limit=1024)


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte codes of the embeddings and the errors these make."""
    codes, books = compress_vectors(_table(spark, source_dir, "embeddings"))
    return with_label_error(stage(codes, "vector-codes")).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
