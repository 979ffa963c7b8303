"""Jobs over the corpus tables: each reads a table, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm import (
    class_model, fill_middle, mixing, nearest, piece_codec, quality, ranking, repeats, simhash,
    token_counts, token_files, url_filter, web_archives,
)
from wagegrid.llm.storage import written
from wagegrid.session import fresh_path, table_path

TOKEN_LIMIT = 4096
# The pages table has no times of its own.
ARCHIVE_DATE = "2000-01-01T00:00:00Z"
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files, and list what the files hold of each document:
    where it starts, how many ids it has and their checksum."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(
        _table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of all documents in bytes and tokens, with those too long for a context window."""
    return token_counts.count_tokens(
        _table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"), TOKEN_LIMIT)


def corpus_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, checked by decoding them."""
    return piece_codec.encode_documents(
        _table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents, by SimHash fingerprints."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of all documents, and which ones the quality rules keep."""
    docs = quality.text_statistics(_table(spark, data_dir, "documents"))
    narrow = written(docs.select("doc_id", "lang", "source", *quality.STATISTICS), "statistics")
    return quality.judge_quality(narrow).select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept")


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("taken"), "source")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL filter allows."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; a fifth of them does not train the model."""
    return class_model.score_texts(
        _table(spark, data_dir, "documents"), "crc32(CAST(doc_id AS STRING)) % 5 = 1")


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, equal payloads once, and list the records they hold."""
    path = fresh_path(spark, "web-archives")
    archives = web_archives.write_archives(_table(spark, data_dir, "pages"), path, ARCHIVE_DATE)
    return web_archives.read_archives(spark, path, archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "archive", "offset", "problem")


def corpus_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for filling in its middle, with digests of the new text and of the
    one restored from it."""
    found = fill_middle.fill_in_middle(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, by the terms they share."""
    return ranking.rank_documents(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
