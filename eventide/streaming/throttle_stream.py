"""Continuous per-client token bucket over gateway log lines, with keyed state.

State per client is the bucket level (in micro-tokens), the time of the last
request and its seq. Lines of one client arrive in (ts, seq) order across
batches, so a line at or before the stored (ts, seq) is a copy of a judged
line and is skipped. State is checkpointed with the stream, so a restart
continues with the bucket levels where they were.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.operators.ratelimit import MICRO
from eventide.sources.tables import read_table_stream
from eventide.streaming.common import run_until_done

OUT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("allowed", T.BooleanType()),
])

STATE_SCHEMA = T.StructType([
    T.StructField("level", T.LongType()),
    T.StructField("last_us", T.LongType()),
    T.StructField("last_seq", T.LongType()),
])


def _bucket(rate: int, burst: int):
    cap = burst * MICRO

    def judge(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        rows = pd.concat(frames).sort_values(["_ts_us", "seq"], kind="stable")
        if state.exists:
            level, last_us, last_seq = state.get
        else:
            level, last_us, last_seq = None, None, None
        seqs, ips, allowed = [], [], []
        for seq, ip, t in zip(rows["seq"].tolist(), rows["client_ip"].tolist(), rows["_ts_us"].tolist()):
            if last_us is not None and (t, seq) <= (last_us, last_seq):
                continue
            level = cap if level is None else min(cap, level + (t - last_us) * rate)
            ok = level >= MICRO
            if ok:
                level -= MICRO
            last_us, last_seq = t, seq
            seqs.append(seq)
            ips.append(ip)
            allowed.append(ok)
        state.update((int(level), int(last_us), int(last_seq)))
        if seqs:
            yield pd.DataFrame({"seq": seqs, "client_ip": ips, "allowed": allowed})

    return judge


def throttle_log_stream(lines: DataFrame, rate: int = 2_500, burst: int = 5_000) -> DataFrame:
    prepared = lines.select("seq", "client_ip", F.unix_micros("ts").alias("_ts_us"))
    judged = prepared.groupBy("client_ip").applyInPandasWithState(
        _bucket(rate, burst), OUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return judged.withColumn("status_if_throttled", F.when(~F.col("allowed"), F.lit(429)).cast("int"))


def run_throttle_stream(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, rate: int = 2_500, burst: int = 5_000
                        ) -> DataFrame:
    lines = read_table_stream(spark, source, "access_log", max_files_per_trigger)
    query = (throttle_log_stream(lines, rate, burst).writeStream.format("parquet").option("path", out_path)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    run_until_done(query)
    return spark.read.parquet(out_path)
