"""Declarative stream-job pipelines: ordered steps, then a windowed count.

A pipeline is ``source -> steps -> count(group field, N-minute windows, zero
grace)``. Steps are named, user-registrable ``DataFrame -> DataFrame``
transforms with a configuration map; the built-ins are ``dedup`` (the 24-hour
backward dedup) and ``filterByType``. Steps that need state for each key are
:class:`KeyedStep`. The same definition runs over a batch of log records and, as
:class:`eventide.streaming.pipeline_stream.PipelineStream`, over a stream.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators import dedup as dedup_ops
from eventide.operators import log as log_ops
from eventide.operators import windows
from eventide.session import materialize

StepFn = Callable[[DataFrame, Mapping], DataFrame]


class UnknownStepError(ValueError):
    pass


@dataclass(frozen=True)
class KeyedStep:
    """A step with state for each value of the column ``key``.

    ``fn(state, row, config)`` sees one row at a time, as a dict, in log order. It returns the new state and the row to
    pass on, or None to drop it. The state is None at first and must be picklable. ``whole`` may do the same for a batch
    in a faster way.
    """

    key: str
    fn: Callable[[Any, dict, Mapping], tuple[Any, dict | None]]
    whole: StepFn | None = None

    def __call__(self, events: DataFrame, config: Mapping) -> DataFrame:
        if self.whole is not None:
            return self.whole(events, config)
        return dedup_ops.stateful_step(events, self.key, lambda state, row: self.fn(state, row, config), events.schema)


def _dedup_row(kept: list[int] | None, row: dict, config: Mapping) -> tuple[list[int], dict | None]:
    """Drop a row if one that was kept occurred within the horizon before it; the state is the sorted times of kept rows."""
    kept, time = kept or [], row["occurred_at"]
    at = bisect_left(kept, time - int(config.get("retentionMs", dedup_ops.HORIZON_MS)))
    if at < len(kept) and kept[at] <= time:
        return kept, None
    insort(kept, time)
    return kept, row


def _dedup_step(df: DataFrame, config: Mapping) -> DataFrame:
    horizon = int(config.get("retentionMs", dedup_ops.HORIZON_MS))
    return dedup_ops.dedup_within(df, horizon).filter("kept").drop("kept")


def _filter_step(df: DataFrame, config: Mapping) -> DataFrame:
    allowed = config.get("allowedTypes")
    if not isinstance(allowed, (list, tuple)):
        allowed = []
    return log_ops.filter_by_type(df, [a for a in allowed if isinstance(a, str)])


class StepRegistry:
    """Named steps. Registering a name again replaces it; unknown names raise."""

    def __init__(self) -> None:
        self._steps: dict[str, StepFn] = {}

    def register(self, name: str, fn: StepFn) -> StepRegistry:
        self._steps[name] = fn
        return self

    def get(self, name: str) -> StepFn:
        if name not in self._steps:
            raise UnknownStepError(f"unknown step: {name}")
        return self._steps[name]

    def names(self) -> list[str]:
        return sorted(self._steps)


def default_steps() -> StepRegistry:
    return StepRegistry().register("dedup", KeyedStep("event_id", _dedup_row, _dedup_step)).register("filterByType", _filter_step)


@dataclass
class Step:
    name: str
    config: Mapping = field(default_factory=dict)


@dataclass
class Pipeline:
    """Steps in order, then counts per (group value, window) with zero grace.

    The shipped definition is ``Pipeline([Step('dedup')])``: 24-hour dedup, then
    1-minute counts per event type.
    """

    steps: Sequence[Step | str] = ()
    group_by: str = "eventType"
    minutes: int = 1
    registry: StepRegistry = field(default_factory=default_steps)

    def resolved_steps(self) -> list[tuple[StepFn, Mapping]]:
        out = []
        for step in self.steps:
            step = Step(step) if isinstance(step, str) else step
            out.append((self.registry.get(step.name), step.config))
        return out

    def apply_steps(self, events: DataFrame) -> DataFrame:
        resolved = self.resolved_steps()  # raises before any work on an unknown name
        for fn, config in resolved:
            events = fn(events, config)
        return events

    def marked(self, events: DataFrame) -> DataFrame:
        """Stepped rows with group_value, window_start, clock and late."""
        group_col = windows.group_column(self.group_by)
        stepped = self.apply_steps(events).withColumn("group_value", F.col(group_col))
        narrow = materialize(stepped.select("partition", "offset", "log_time", "group_value", "occurred_at"))
        return windows.mark_late(narrow, self.minutes, group_col="group_value")

    def counts(self, events: DataFrame) -> DataFrame:
        return windows.counted_windows(self.marked(events), "group_value")


def stream_job_counts(event_log: DataFrame, minutes: int = 1) -> DataFrame:
    """The shipped stream job over a log: decode, 24-hour dedup, zero-grace counts."""
    events = log_ops.project_events(event_log)
    counts = Pipeline([Step("dedup")], "eventType", minutes).counts(events)
    return counts.withColumnRenamed("group_value", "event_type")
