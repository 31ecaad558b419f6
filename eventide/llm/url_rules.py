"""Url rules in a sorted digest array that every executor maps into memory.

A rule is a host and the beginning of a path, written together (``example.com/en/``). It fits the host and its
subdomains. The array file holds the rules' 64-bit xxhash keys in order, and beside them the rules themselves, so
that a key found by binary search is confirmed against the full string.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def pack_rules(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The array file of (verdict, host, path) rules: their number, keys, ends of the strings, path lengths, strings.

    A string is the rule followed by the first letter of its verdict. The last of equal rules counts.
    """
    kept = {host + path: (verdict, len(path)) for verdict, host, path in rules}
    rows = sorted((xxhash.xxh64_intdigest(rule.encode()), rule, *rest) for rule, rest in kept.items())
    strings = [(rule + verdict[0]).encode() for _, rule, verdict, _ in rows]
    ends = np.cumsum([0, *map(len, strings)])
    return b"".join([np.array([len(rows)], "<i8").tobytes(), np.array([r[0] for r in rows], "<u8").tobytes(), ends.astype("<i8").tobytes(),
                     np.array([r[3] for r in rows], "<i8").tobytes(), *strings])


class DigestArray:
    """A rules file mapped into memory; processes on a machine share its pages."""

    def __init__(self, file: str):
        raw = np.memmap(file, np.uint8, "r")
        n = int(raw[:8].view("<i8")[0])
        self.keys = raw[8 : 8 + 8 * n].view("<u8")
        self.ends = raw[8 + 8 * n : 16 + 16 * n].view("<i8")
        self.path_lengths = np.unique(raw[16 + 16 * n : 16 + 24 * n].view("<i8")).tolist()
        self.strings = raw[16 + 24 * n :]

    def longest(self, urls: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """For each (host, path) the longest rule that fits, with the first letter of its verdict."""
        owner, tried = [], []
        for i, (host, path) in enumerate(urls):
            at = 0
            while host:
                for n in self.path_lengths:
                    if n <= len(path):
                        owner.append(i)
                        tried.append(host[at:] + path[:n])
                at = host.find(".", at) + 1
                if not at:
                    break
        found: list[tuple[str, str] | None] = [None] * len(urls)
        digests = np.fromiter((xxhash.xxh64_intdigest(x.encode()) for x in tried), np.uint64, len(tried))
        first = np.searchsorted(self.keys, digests)
        for k in np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == digests) if len(self.keys) else []:
            at = first[k]
            while at < len(self.keys) and self.keys[at] == digests[k]:  # keys may collide
                rule = self.strings[self.ends[at] : self.ends[at + 1]].tobytes().decode()
                best = found[owner[k]]
                if rule[:-1] == tried[k] and (best is None or len(best[0]) < len(tried[k])):
                    found[owner[k]] = (rule[:-1], rule[-1])
                at += 1
        return found


@functools.cache
def _opened(name: str) -> DigestArray:
    return DigestArray(SparkFiles.get(name))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a url; both are empty for a null or a url without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], UPPER, LOWER), part[1]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row, by its ``url``.

    ``rules`` are (``allow`` or ``block``, host, path). The longest rule that fits decides; where none does, rule is
    null and the verdict is ``otherwise``.
    """
    spark = pages.sparkSession
    name = f"url-rules-{uuid.uuid4().hex}"
    share_file(spark, f"{work_dir(spark, 'url-rules')}/{name}", pack_rules(rules))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def decide(host: pa.Array, path: pa.Array) -> pa.Array:
        found = _opened(name).longest(list(zip(host.to_pylist(), path.to_pylist(), strict=True)))
        verdicts = {"a": "allow", "b": "block"}
        return pa.StructArray.from_arrays([pa.array([x and x[0] for x in found], pa.string()), pa.array([verdicts[x[1]] if x else otherwise for x in found], pa.string())], ["rule", "verdict"])

    host, path = host_and_path(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("_found", decide("host", "path"))
    return judged.withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found")


def share_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a file to the shared work folder, through Spark's own file systems, and have each executor fetch it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(data))
    stream.close()
    spark.sparkContext.addFile(target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toString())
