"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.rows import join_groups, stored


class DigestIndex:
    """The SHA-256 digests of all texts seen so far, with the doc_id that stays for each.

    The index is a Parquet table in ``path``, bucketed and sorted by digest, so that a load joins it bucket by
    bucket without moving it. ``buckets`` belongs to the folder: open it again with the same number.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digests_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` (doc_id, text) against the index and each other, and append the new digests.

        Returns doc_id, keep_id, group_size, kept and text_sha256 for every row. Of equal new texts the largest
        doc_id stays; a text that the index has already is dropped in favour of the doc_id there. ``group_size``
        counts the rows of this load. A null text is an empty one. Rows that repeat a doc_id and its text are
        all marked kept, if that doc_id stays.
        """
        digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
        rows = stored(docs.select("doc_id", digest), "digests")
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        new = groups.join(self.spark.table(self.table), "digest", "left_anti").select("digest", "keep_id")
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets))  # as Spark buckets a table: each task has one bucket
        (new.repartitionById(self.buckets, bucket).sortWithinPartitions("digest").write.format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).mode("append").saveAsTable(self.table))
        known = self.spark.table(self.table).join(groups.select("digest", "group_size"), "digest")
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return join_groups(rows, known, "digest", "group_size").select(
            "doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))
