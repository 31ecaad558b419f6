"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all documents that the stage before kept, and returns a DataFrame.
All but the last return the columns of ``docs``. A null text is an empty one. Exact dedup leaves one row of each text,
so the stages after it know rows by their texts, and a doc_id may be null or stand for several texts. Columns of ``docs``
named _text or _key are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.joins import bounded_broadcast
from eventide.llm import decontamination, exact_dedup, near_dedup, packing, toxicity
from eventide.llm.encoding import default_vocabulary
from eventide.llm.rows import stored, text_session
from eventide.session import work_dir
from eventide.sources.tables import table_path


def _text_key() -> Column:
    """A 64-bit key of a row's text."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a model trained on the labelled ones scores below one half; all, if no label covers any."""
    text_session(spark)
    model = toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.filter(toxicity.toxicity(model) < 0.5) if model.fitted else docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each text, one with the largest doc_id; a null doc_id stays only if the text has no other."""
    text_session(spark)
    found = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index")).add(docs)
    kept = found.filter("kept").groupBy(F.col("text_sha256").alias("_sha256"), F.col("doc_id").alias("_id")).agg(F.count("*").alias("n"))
    kept = stored(kept, "kept-texts")
    rows = docs.withColumn("_text", F.sha2(F.coalesce("text", F.lit("")), 256))
    same = (F.col("_text") == F.col("_sha256")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    once, repeated = kept.filter("n = 1"), kept.filter("n > 1")
    if repeated.isEmpty():
        return rows.join(once, same, "left_semi").drop("_text")
    repeated = bounded_broadcast(repeated)  # rows equal in doc_id and text, of which any one stays
    first = rows.join(repeated, same, "left_semi").dropDuplicates(["_text"])
    return rows.join(repeated, same, "left_anti").join(once, same, "left_semi").unionByName(first).drop("_text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles that are at least 80 % alike, the one with the smallest doc_id."""
    text_session(spark)
    found = near_dedup.near_duplicates(docs.select(_text_key().alias("doc_id"), "text"), width=5)
    ids = docs.select(_text_key().alias("_key"), F.col("doc_id").alias("_id"))
    groups = ids.join(found.select(F.col("doc_id").alias("_key"), "component_id"), "_key").groupBy("component_id")
    kept = groups.agg(F.min(F.struct(F.isnull("_id").alias("last"), "_id", "_key")).alias("first")).select("first._key")
    return docs.withColumn("_key", _text_key()).join(kept, "_key", "left_semi").drop("_key")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without passages of benchmark items."""
    text_session(spark)
    found = decontamination.contaminated(docs.select(_text_key().alias("doc_id"), "text"), spark.read.parquet(table_path(data_dir, "benchmark")))
    found = bounded_broadcast(stored(found.select(F.col("doc_id").alias("_key")).distinct(), "leaks"))
    return docs.withColumn("_key", _text_key()).join(found, "_key", "left_anti").drop("_key")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say where each piece of each document lies in training sequences of 2,048 tokens."""
    text_session(spark)
    return packing.pack(packing.cut(docs, default_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table. Each one's result is written and read again by the next."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
