"""The archive load's id probe gives the same new rows as the plain anti-join."""

from __future__ import annotations

from collections import Counter

from eventide.operators import archive as arch
from eventide.sources.tables import read_table


def _rows(df):
    return Counter(tuple(r) for r in df.drop("created_at").collect())


def test_probe_and_fallback_equal_anti_join(spark, data_dir):
    log, archive = read_table(spark, data_dir, "event_log"), read_table(spark, data_dir, "raw_events")
    plain = _rows(arch.new_rows(log, archive))
    assert plain
    assert _rows(arch.new_rows(log, archive, probe_rows=10_000_000)) == plain
    assert _rows(arch.new_rows(log, archive, probe_rows=1)) == plain


def test_probe_on_odd_rows(spark, odd_dir):
    log, archive = read_table(spark, odd_dir, "event_log"), read_table(spark, odd_dir, "raw_events")
    assert _rows(arch.new_rows(log, archive, probe_rows=10_000_000)) == _rows(arch.new_rows(log, archive))
