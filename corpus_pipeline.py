"""Turn raw documents into token ids for training a language model.

Each stage takes the documents that the one before it kept and gives back documents with the
same columns; the last gives their ids. Between stages the documents lie in files, so a stage
never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagegrid.llm import jobs, mixing, piece_codec, quality, repeats, simhash
from wagegrid.llm.storage import small_enough, written
from wagegrid.session import table_path


def row_hash(docs: DataFrame) -> Column:
    return F.xxhash64(*docs.columns, *map(F.isnull, docs.columns))


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    counted = written(quality.text_statistics(docs), "quality-documents")
    return quality.judge_quality(counted).filter("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row, that with the smallest doc_id, of each group of nearly equal ones. Rows are told
    apart by a hash of all they hold, as ids may be missing or shared."""
    rows = docs.withColumn("_row", row_hash(docs))
    found = simhash.near_duplicates(rows, keys=("_row",)).groupBy("component", "_row").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    found = written(found, "duplicates")
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row"))["_row"]
    firsts = found.groupBy("component").agg(first.alias("first")).select("first")
    others = found.join(firsts, found["_row"] == firsts["first"], "left_anti").select("_row")
    copied = found.filter("copies > 1").join(firsts, found["_row"] == firsts["first"], "left_semi").select("_row")
    copied = small_enough(written(copied, "copied"))
    apart = small_enough(written(others.unionByName(copied), "duplicates"))
    once = rows.join(copied, "_row", "left_semi").dropDuplicates(["_row"])
    return rows.join(apart, "_row", "left_anti").unionByName(once).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold. Those with nothing left are dropped;
    texts from which nothing is taken keep their layout."""
    cut = repeats.remove_repeats(docs).filter("n_removed = 0 OR size(kept) > 0")
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.array_join("kept", " "))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice. Rows are told
    apart by a hash of all they hold; equal ones are taken alike."""
    rows = docs.withColumn("_row", row_hash(docs))
    mix = mixing.mix_sources(rows.select(F.col("_row").alias("doc_id"), "text", "source"))
    times = mix.filter("times > 0").select(F.col("doc_id").alias("_row"), "times").dropDuplicates(["_row"])
    return rows.join(times, "_row").select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col("times"))).alias("_time")).drop("_time")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of the documents."""
    return piece_codec.encode_documents(docs, jobs.tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "stage")
    return docs
