"""Container resource peaks from raw probe text.

A line parses when, trimmed, it splits on runs of spaces into ``name cpu usage
/ limit``: cpu a decimal number with an optional ``%``, usage a decimal number
followed by B, KiB, MiB or GiB. Headers, blanks, ``---`` separators and ``--``
for stopped containers do not parse and are skipped. Parsing is one regular
expression per line, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_NUM = r"([0-9]+(?:\.[0-9]+)?|\.[0-9]+)"
_LINE = rf"^(\S+) +{_NUM}%? +{_NUM}(B|KiB|MiB|GiB) +/ +(\S+)$"

# Bytes per unit, expressed in MiB.
UNIT_MIB = {"B": 1 / 1_048_576, "KiB": 1 / 1_024, "MiB": 1.0, "GiB": 1_024.0}


def parse_samples(samples: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"^[\s]+|[\s]+$", "")
    parsed = samples.withColumn("_text", text).filter(F.col("_text").rlike(_LINE))
    unit = F.regexp_extract("_text", _LINE, 4)
    factor = F.when(unit == "B", UNIT_MIB["B"]).when(unit == "KiB", UNIT_MIB["KiB"]) \
        .when(unit == "MiB", UNIT_MIB["MiB"]).otherwise(UNIT_MIB["GiB"])
    return parsed.select(
        "sample_file", "line_no",
        F.regexp_extract("_text", _LINE, 1).alias("name"),
        F.regexp_extract("_text", _LINE, 2).cast("double").alias("cpu_pct"),
        (F.regexp_extract("_text", _LINE, 3).cast("double") * factor).alias("mem_mib"))


def resource_peaks(samples: DataFrame, top: int | None = None) -> DataFrame:
    g = parse_samples(samples).groupBy("name").agg(
        F.count(F.lit(1)).alias("samples"), F.max("cpu_pct").alias("peak_cpu_pct"),
        F.max("mem_mib").alias("peak_mem_mib"))
    ranked = g.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("peak_cpu_pct").desc(), F.col("name").asc())).cast("int"))
    return ranked.filter(F.col("rank") <= top) if top is not None else ranked
