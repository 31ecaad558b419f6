"""The corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination,
    disclosure,
    exact_dedup,
    filter_audit,
    near_dedup,
    packing,
    sharding,
    simhash,
    token_store,
    toxicity,
    url_rules,
    whitening,
)
from eventide.llm.encoding import default_vocabulary
from eventide.llm.rows import stored, text_session
from eventide.session import work_dir
from eventide.sources.tables import table_path


URL_RULES = (  # verdict, host, path
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    text_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight equal shards, and its shard if there were nine."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(docs, [1.0] * 8)


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus's token store, read it back and describe each document's ids."""
    path = work_dir(spark, "token-store")
    token_store.write_store(_table(spark, data_dir, "documents"), path, default_vocabulary())
    read = token_store.read_store(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long")
    return read.withColumnRenamed("value", "ids_crc32")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack(packing.cut(_table(spark, data_dir, "documents"), default_vocabulary()))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, found with a fresh digest index; the largest doc_id of each stays."""
    index = exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index"))
    return index.add(_table(spark, data_dir, "documents"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by the rules for their urls; a url without a rule is allowed."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def _held_out() -> Column:
    """Whether a document is kept out of training: one in five, by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that the held-out documents took no part in."""
    docs, labels = (_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.filter(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike; the smallest doc_id stays."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What personal data, and which terms that reveal it, every document holds and where.

    A span is written kind:start:end; base_sha256 is the digest of those found by pattern alone.
    """
    found = disclosure.sanitise(_table(spark, data_dir, "documents")).select("doc_id", "spans")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(count, disclosure.PATTERNS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold passages of benchmark items, and which."""
    return decontamination.contaminated(*(_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in at most four bits."""
    return simhash.similar_documents(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 strongest components of all, each scaled to variance 1."""
    return whitening.whiten(whitening.quantised(spark.read.parquet(table_path(data_dir, "embeddings"))))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in each of their 120 orders, and how many good and toxic documents."""
    labels = _table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    checked = filter_audit.text_failures(_table(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    return filter_audit.audit(stored(filter_audit.posting_lists(checked, [*"ABCDE", "good", "toxic"]), "failing-documents"), "ABCDE", ("good", "toxic"))
