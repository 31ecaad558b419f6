"""Zero-grace late marking, running updates and final window counts against sequential models."""

from __future__ import annotations

import datetime as dt
import random

from eventide.operators import windows

S = 1000
BASE = dt.datetime(2026, 3, 2)


def marked(spark, rows, minutes=1):
    df = spark.createDataFrame(rows, "log_time timestamp, partition int, offset long, event_type string, occurred_at long")
    return windows.mark_late(df, minutes)


def test_documented_example(spark):
    rows = [(BASE + dt.timedelta(seconds=i), 0, i, "t", t) for i, t in enumerate([1 * S, 70 * S, 2 * S, 65 * S])]
    late = {r.offset: r.late for r in marked(spark, rows).collect()}
    assert late == {0: False, 1: False, 2: True, 3: False}


def model(rows, width=60 * S):
    clock, counts, closed, late, updates = {}, {}, {}, {}, {}
    order = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    open_windows = {}
    for _, _, off, g, t in order:
        ws = t - t % width
        c = clock.get(g)
        # close every counted window of this group whose end this row reaches
        for key in list(open_windows):
            if key[0] == g and t >= key[1] + width:
                closed[key] = off
                del open_windows[key]
        is_late = c is not None and ws + width <= c
        late[off] = is_late
        if not is_late:
            counts[(g, ws)] = counts.get((g, ws), 0) + 1
            updates[off] = counts[(g, ws)]
            if (g, ws) not in closed:
                open_windows.setdefault((g, ws), True)
        clock[g] = t if c is None else max(c, t)
    return late, counts, closed, updates


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for off in range(n):
        g = "hot" if rnd.random() < 0.4 else rnd.choice(["a", "b", ""])
        t = rnd.randint(0, 40) * 7 * S + rnd.randint(0, 6) * S
        rows.append((BASE + dt.timedelta(seconds=off // 3), rnd.randint(0, 2), off, g, t))
    return rows


def test_late_counts_updates_and_closing_match_the_model(spark):
    rows = random_rows(11)
    late, counts, closed, updates = model(rows)
    m = marked(spark, rows)
    assert {r.offset: r.late for r in m.collect()} == late
    assert {(r.event_type, r.window_start): r.event_count for r in windows.counted_windows(m).collect()} == counts
    assert {r.offset: r.running_count for r in windows.count_updates(m).collect()} == updates
    final = {(r.event_type, r.window_start): (r.event_count, r.closed_by_offset)
             for r in windows.final_window_counts(m).collect()}
    assert final == {k: (v, closed.get(k)) for k, v in counts.items()}


def test_windows_split_at_the_minute(spark):
    rows = [(BASE, 0, 0, "t", 59_999), (BASE, 0, 1, "t", 60_000), (BASE, 0, 2, "t", -1)]
    df = spark.createDataFrame(rows, "log_time timestamp, partition int, offset long, event_type string, occurred_at long")
    got = {r.window_start for r in windows.tumbling_count(df).collect()}
    assert got == {0, 60_000, -60_000}
