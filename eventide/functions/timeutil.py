"""Time arithmetic that does not depend on the session time zone.

Event times are epoch milliseconds (longs); log and gateway times are
timestamps. Windows and hours are floored on the epoch, so results are the
same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
FIRST_DAY, LAST_DAY = -719_162, 2_932_896  # 0001-01-01 and 9999-12-31, in days since the epoch


def floor_ms(ms: Column, width_ms: int) -> Column:
    """Start of the epoch-aligned window of ``width_ms`` holding ``ms``.

    ``pmod`` keeps the floor correct for negative times. A window that begins
    before the smallest 64-bit time is given that time as its start.
    """
    start = F.try_subtract(ms.cast("bigint"), F.pmod(ms, F.lit(width_ms).cast("bigint")))
    return F.when(ms.isNotNull(), F.coalesce(start, F.lit(-(2**63)).cast("bigint")))


def floor_div(value: Column, width: int) -> Column:
    """Exact floor division of any long by a positive constant (no double rounding)."""
    v, w = value.cast("bigint"), F.lit(width).cast("bigint")
    return F.call_function("div", v, w) - F.when(v % w < 0, 1).otherwise(0)


def floor_timestamp(ts: Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of ``seconds`` since the epoch (UTC)."""
    micros = F.unix_micros(ts)
    width = F.lit(seconds * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros - F.pmod(micros, width))


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, floored."""
    return floor_div(F.unix_micros(ts), 1000)


def utc_date_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time.

    Times outside the years 1 to 9999 get the first or the last day of these,
    so that dates written as text stay in order.
    """
    day = floor_div(ms, DAY_MS)
    inside = F.when(day.isNotNull(), F.least(F.greatest(day, F.lit(FIRST_DAY)), F.lit(LAST_DAY)))
    return F.date_from_unix_date(inside.cast("int"))


def utc_month_of_ms(ms: Column) -> Column:
    """UTC calendar month ``yyyy-MM`` of an epoch-millisecond time."""
    day = utc_date_of_ms(ms)
    return F.concat(F.lpad(F.year(day).cast("string"), 4, "0"), F.lit("-"), F.lpad(F.month(day).cast("string"), 2, "0"))
