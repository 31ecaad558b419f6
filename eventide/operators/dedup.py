"""Keyed dedup with state: backward 24-hour dedup and user stateful steps.

``dedup_within`` is a sequential decision per event id: a record is dropped when
a *kept* record of the same id has its time in ``[t - H, t]``, so dropped copies
never extend the horizon and a later record with an earlier time is judged only
against what was kept before it. That is a fold, not a window function.

Plan: shuffle on the id, sort each partition by (id, log order), then one
streaming pass per partition (``mapInPandas``) that keeps, per id, only the
sorted list of kept times. Rows are never collected per group: the pass holds
one id's kept times at a time, and the sort spills to disk.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from eventide.operators.log import LOG_ORDER

HORIZON_MS = 86_400_000


def _kept_flags(ids: list, times: list, horizon: int, state: dict) -> list[bool]:
    """Decide a run of rows sorted by (id, log order); ``state`` carries the
    current id and its kept times across Arrow batches."""
    out = []
    cur, kept = state.get("id"), state.get("kept", [])
    for e, t in zip(ids, times):
        if e != cur or "id" not in state:
            cur, kept = e, []
            state["id"] = e
        j = bisect_left(kept, t - horizon)
        if j < len(kept) and kept[j] <= t:
            out.append(False)
        else:
            insort(kept, t)
            out.append(True)
    state["kept"] = kept
    return out


def dedup_within(events: DataFrame, horizon_ms: int = HORIZON_MS, key: str = "event_id",
                 time_col: str = "occurred_at", order: Sequence[str] = LOG_ORDER,
                 num_partitions: int | None = None) -> DataFrame:
    """All input rows with a ``kept`` flag (backward dedup within ``horizon_ms``).

    Every input column passes through; prune columns before calling to keep the
    shuffle and the Arrow transfer narrow.
    """
    schema = T.StructType(list(events.schema.fields) + [T.StructField("kept", T.BooleanType(), False)])
    part = events.repartition(num_partitions, key) if num_partitions else events.repartition(key)
    ordered = part.sortWithinPartitions(key, *order)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for pdf in batches:
            flags = _kept_flags(pdf[key].tolist(), [int(t) for t in pdf[time_col].tolist()], horizon_ms, state)
            yield pdf.assign(kept=flags)

    return ordered.mapInPandas(fold, schema)


# --------------------------------------------------------------------------
# User stateful steps
# --------------------------------------------------------------------------

StatefulFn = Callable[[object, dict, dict], tuple[object, dict | None]]
"""(state, row) -> (new_state, output row or None); state starts as None."""


def stateful_step(events: DataFrame, key: str, fn: StatefulFn, output_schema: T.StructType,
                  order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Run a keyed transformer over each key's rows in ``order``.

    ``fn(state, row)`` sees one row (a dict) at a time and returns the new
    state and zero or one output row. The pass streams through each sorted
    partition, so a key's rows are never gathered in memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur, state = object(), None
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                if row[key] != cur:
                    cur, state = row[key], None
                state, emitted = fn(state, row)
                if emitted is not None:
                    out.append(emitted)
            yield pd.DataFrame(out, columns=output_schema.names)

    return events.repartition(key).sortWithinPartitions(key, *order).mapInPandas(run, output_schema)
