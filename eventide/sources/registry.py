"""The event-type registry: entries in load order resolved to one rule set per type.

An entry is valid when its name and topic are non-empty. Loads accumulate, and
for each name the valid entry loaded last (largest ``entry_id``) wins, even when
an earlier entry had other rules. Names are case-sensitive and never trimmed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import TABLES


def _valid_entry() -> Column:
    return (F.coalesce(F.col("name"), F.lit("")) != "") & (F.coalesce(F.col("topic"), F.lit("")) != "")


def registry_table(event_types: DataFrame) -> DataFrame:
    """One row per type name: the winning entry's topic, field rules and processor.

    ``processor`` is null when the entry's custom_processor is null or empty.
    """
    winner = F.max_by(
        F.struct("entry_id", "topic", "payload_validation", "custom_processor"), F.col("entry_id")
    )
    return (
        event_types.filter(_valid_entry())
        .groupBy("name")
        .agg(winner.alias("w"))
        .select(
            "name",
            F.col("w.entry_id").alias("entry_id"),
            F.col("w.topic").alias("topic"),
            F.coalesce(F.col("w.payload_validation"), F.array()).cast(TABLES["event_types"]["payload_validation"].dataType)
            .alias("payload_validation"),
            F.nullif(F.col("w.custom_processor"), F.lit("")).alias("processor"),
        )
    )


def invalid_registry_entries(event_types: DataFrame) -> DataFrame:
    """Entries that were ignored, with the reason, so a config typo is visible."""
    return event_types.filter(~_valid_entry()).select(
        "entry_id",
        "name",
        "topic",
        "loaded_from",
        F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.lit("empty name"))
        .otherwise(F.lit("empty topic"))
        .alias("reason"),
    )


def registry_from_entries(spark: SparkSession, entries: Iterable[Mapping], first_entry_id: int = 1,
                          loaded_from: str = "inline") -> DataFrame:
    """Build registry entries (the event_types shape) from plain mappings.

    Each mapping has ``name``, ``topic``, optional ``payload_validation`` (a list
    of ``{field, required, max_length}``) and optional ``custom_processor``.
    Entry ids follow the given order, so later entries win.
    """
    rows = []
    for i, entry in enumerate(entries):
        rules = [
            (r.get("field"), bool(r.get("required", False)), r.get("max_length"))
            for r in entry.get("payload_validation", []) or []
        ]
        rows.append((
            first_entry_id + i,
            entry.get("name"),
            entry.get("topic"),
            rules,
            entry.get("custom_processor"),
            entry.get("loaded_from", loaded_from),
        ))
    return spark.createDataFrame(rows, TABLES["event_types"])


def registry_from_yaml(spark: SparkSession, path: str, first_entry_id: int = 1) -> DataFrame:
    """Registry entries from a YAML file with an ``event_types`` list."""
    try:
        import yaml
    except ImportError as exc:  # pragma: no cover - depends on the image
        raise RuntimeError("PyYAML is needed to load a registry from YAML") from exc
    with open(path, encoding="utf-8") as handle:
        doc = yaml.safe_load(handle) or {}
    entries = doc.get("event_types", doc if isinstance(doc, list) else [])
    normalised = []
    for entry in entries:
        normalised.append({
            "name": entry.get("name"),
            "topic": entry.get("topic"),
            "payload_validation": [
                {"field": r.get("field"), "required": r.get("required", False), "max_length": r.get("max_length")}
                for r in entry.get("payload_validation", entry.get("validation", [])) or []
            ],
            "custom_processor": entry.get("custom_processor"),
            "loaded_from": path,
        })
    return registry_from_entries(spark, normalised, first_entry_id, path)
