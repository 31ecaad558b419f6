"""Erase what is stored about users: landed requests, the event log and the archive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json_scan
from eventide.operators import log as log_ops
from eventide.session import work_dir
from eventide.sources.tables import read_table, table_path


def _baggage_users(headers: Column) -> Column:
    members = F.transform(F.split(log_ops.header_value(headers, "baggage"), ","), lambda m: F.trim(m))
    return F.transform(F.filter(members, lambda m: m.startswith("user_id=")), lambda m: F.substr(m, F.lit(len("user_id=") + 1)))


def users_named(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, list[str]]]:
    """Each store with the users that a row names as the array ``_users``, and the columns that tell its items apart.

    A row names the strings under the top-level ``user_id`` of its payload, a log record also those of its baggage.
    """
    log = log_ops.decoded_log(read_table(spark, data_dir, "event_log"))
    log = log.withColumn("_users", F.concat(json_scan.users_of_payload(F.col("payload")), _baggage_users(F.col("headers"))))
    return {
        "requests": (read_table(spark, data_dir, "requests").withColumn("_users", json_scan.users_of_body(F.col("body"))), ["seq"]),
        "event_log": (log, []),
        "raw_events": (read_table(spark, data_dir, "raw_events").withColumn("_users", json_scan.users_of_payload(F.col("payload"))), []),
    }


def erase_users(spark: SparkSession, data_dir: str, users: Sequence[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the three stores to ``out_dir`` without what names one of ``users``; count what was left out per store and user.

    Without a list, the users whose id ends in 0 are erased. ``out_dir`` is laid out like ``data_dir``, so the job can
    run on its own output, and then removes nothing.
    """
    out_dir = out_dir or work_dir(spark, "erased")

    def listed(user: Column) -> Column:
        return user.endswith("0") if users is None else user.isin(list(users))

    removed = []
    for store, (rows, item) in users_named(spark, data_dir).items():
        rows = rows.withColumn("_users", F.array_distinct(F.filter("_users", listed)))
        columns = read_table(spark, data_dir, store).columns
        rows.filter(F.size("_users") == 0).select(*columns).write.parquet(table_path(out_dir, store))
        named = rows.filter(F.size("_users") > 0).select(*item, F.explode("_users").alias("user_id"))
        named = named.distinct() if item else named
        removed.append(named.groupBy(F.lit(store).alias("store"), "user_id").agg(F.count(F.lit(1)).alias("removed")))
    return reduce(DataFrame.unionByName, removed)
