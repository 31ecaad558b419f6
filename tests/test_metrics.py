"""Reset-corrected rates and bucket quantiles on hand-made samples."""

from __future__ import annotations

import math

from eventide.operators import metrics
from tests.helpers import frame, ts

S = 1_000_000
T0 = 1_772_614_800 * S  # a multiple of 15 s


def sample(metric, labels, t, v):
    return {"metric": metric, "labels": {"job": "j", "instance": "i", "region": "r", **labels}, "ts": ts(t), "value": float(v)}


def test_rate_with_reset_and_repeats(spark):
    m = metrics.REQUESTS_TOTAL
    rows = [sample(m, {"code": "200"}, T0 + k * 15 * S, v) for k, v in enumerate([0, 30, 60, 15, 45])]
    rows.append(dict(rows[1]))  # a repeated sample
    rows.append(sample(m, {"code": "200"}, T0 + 75 * S, float("nan")))
    got = {r.t: r.rate_per_s for r in metrics.counter_rate(frame(spark, "metric_samples", rows)).collect()}
    # window (t-30, t] holds two samples 15 s apart
    want = {ts(T0 + 15 * S): 2.0, ts(T0 + 30 * S): 2.0, ts(T0 + 45 * S): 1.0, ts(T0 + 60 * S): 2.0}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v)


def test_histogram_quantile_interpolates(spark):
    m = metrics.DURATION_BUCKET
    rows = []
    for le, per_step in [("0.1", 10), ("0.3", 30), ("1.2", 40), ("5", 40), ("+Inf", 40)]:
        for k in range(2):
            rows.append(sample(m, {"le": le}, T0 + k * 15 * S, per_step * 15 * k))
    out = metrics.histogram_quantiles(frame(spark, "metric_samples", rows)).collect()
    assert len(out) == 1
    r = out[0]
    # total 40/s; p50 rank 20 falls in (0.1, 0.3] with rates 10 -> 30
    assert math.isclose(r.p50_ms, (0.1 + 0.2 * (20 - 10) / 20) * 1000)
    assert math.isclose(r.p99_ms, (0.3 + 0.9 * (39.6 - 30) / 10) * 1000)
