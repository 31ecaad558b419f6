"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when its row count is at most this. Above
# it the join stays a shuffle join (and AQE may still pick a broadcast from
# runtime sizes).
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``side`` marked for broadcast when it has at most ``max_rows`` rows.

    Counting runs one small job over the side. Use this only for sides that are
    meant to be small (registries, outage lists, per-bucket summaries); the
    count proves the bound instead of assuming it.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


def probe(history: DataFrame, keys: DataFrame, bounded: bool) -> DataFrame:
    """The rows of ``history`` whose key columns match a row of ``keys``.

    When ``bounded`` (the caller has proven ``keys`` small, e.g. by counting the
    micro-batch they come from), ``keys`` is broadcast and ``history`` is scanned
    map-side, so only matches are shuffled later. Otherwise ``history`` is
    returned as it is and the caller's join shuffles it.
    """
    if not bounded:
        return history
    return history.join(F.broadcast(keys.distinct()), keys.columns, "left_semi")
