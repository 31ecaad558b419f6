"""The event archive (``raw_events``): loads, audits, lookups and recounts.

The archive holds one row per event id by intent, but loads have written some
ids twice. Every operator here is a keyed aggregate, an equi-join on the id or
the window key, or a filter that Parquet can push down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from eventide.functions import json_scan
from eventide.functions.joins import bounded_broadcast
from eventide.functions.timeutil import (
    DAY_MS, MINUTE_MS, epoch_ms, floor_div, floor_ms, floor_timestamp, utc_date_of_ms, utc_month_of_ms)
from eventide.operators import log as log_ops
from eventide.session import materialize
from eventide.sources import layouts, sinks

ARCHIVE_COLUMNS = ["event_id", "event_type", "occurred_at", "payload", "created_at"]
MAX_KEY_CHARS = 255
PURCHASE = "purchase"
PAGE_VIEW = "page_view"


def scan_archive(archive: DataFrame, ids: Sequence[str] | None = None, types: Sequence[str] | None = None,
                 start: int | None = None, end: int | None = None) -> DataFrame:
    """Rows matching every given condition; repeats are kept. All predicates push down."""
    cond = F.lit(True)
    if ids is not None:
        cond = cond & F.col("event_id").isin(list(ids))
    if types is not None:
        cond = cond & F.col("event_type").isin(list(types))
    if start is not None:
        cond = cond & (F.col("occurred_at") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("occurred_at") < F.lit(end))
    return archive.filter(cond).select(*ARCHIVE_COLUMNS)


def clustered(rows: DataFrame) -> DataFrameWriter:
    """A writer for archive rows that lets :func:`scan_archive` skip what cannot match."""
    return layouts.clustered(rows, by=["event_type", "occurred_at"], ids=["event_id"])


def one_per_id(archive: DataFrame) -> DataFrame:
    """One row per event id: smallest created_at, ties by (event_type, occurred_at, payload)."""
    first = F.min(F.struct("created_at", "event_type", "occurred_at", "payload"))
    return archive.groupBy("event_id").agg(first.alias("_f")).select(
        "event_id", "_f.event_type", "_f.occurred_at", "_f.payload", "_f.created_at")


def archive_window_counts(archive: DataFrame, minutes: int = 1) -> DataFrame:
    """Archived events per type and window, each id once. Rows that differ only in their payload give the same count, so none is moved."""
    ws = floor_ms(F.col("occurred_at"), minutes * MINUTE_MS)
    return (one_per_id(archive.withColumn("payload", F.lit(None).cast("string"))).groupBy("event_type", ws.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def daily_purchases(archive: DataFrame) -> DataFrame:
    """Purchases and their total per (UTC day, currency), each event id counted once.

    A–Z and a–z are the same in a currency. Purchases without a whole amount and a
    currency form the day's row without either. Only payloads of purchases are moved:
    for other types the payload decides nothing.
    """
    slim = archive.withColumn("payload", F.when(F.col("event_type") == PURCHASE, F.col("payload")))
    bought = one_per_id(slim).filter(F.col("event_type") == PURCHASE).select(
        floor_div(F.col("occurred_at"), DAY_MS).alias("day"), json_scan.purchase(F.col("payload")).alias("p"))
    currency = F.translate("p.currency", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return (bought.groupBy("day", currency.alias("currency"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum(F.col("p.amount_cents").cast("decimal(28,0)")).cast("decimal(38,0)").alias("total_cents")))


def daily_page_views(archive: DataFrame) -> DataFrame:
    """Views and distinct users per (UTC day, page), each event id counted once.

    A page is its url without query and fragment. Views without a usable url form the day's row without a page and users.
    """
    slim = archive.withColumn("payload", F.when(F.col("event_type") == PAGE_VIEW, F.col("payload")))
    texts = json_scan.string_members(F.col("payload"), F.array(F.lit("url"), F.lit("user_id")))
    viewed = one_per_id(slim).filter(F.col("event_type") == PAGE_VIEW).select(
        floor_div(F.col("occurred_at"), DAY_MS).alias("day"), texts.alias("t"))
    page = F.substring_index(F.substring_index(F.col("t")[0], "?", 1), "#", 1)
    users = F.count_distinct(F.when(page.isNotNull(), F.col("t")[1]))
    return (viewed.groupBy("day", page.alias("page")).agg(F.count(F.lit(1)).alias("views"), users.alias("_users"))
            .select("day", "page", "views", F.when(F.col("page").isNotNull(), F.col("_users")).alias("users")))


def archive_backlog(event_log: DataFrame, archive: DataFrame) -> DataFrame:
    """Per UTC minute: ids logged and archived, ids still waiting at its end, and the log time of the oldest of them.

    An id waits from its first record in the raw topic to its first row in the archive. Ids archived by the time they were
    logged never wait. The ids that wait at a minute's end are archived later or never; whatever was logged after
    that end is younger, so the oldest is the smallest log time among all ids archived later or never.
    Sums and minima run within days, and over one row for each day.
    """
    logged = log_ops.project_events(event_log).filter(fits_archive()).groupBy("event_id").agg(F.min("log_time").alias("logged_at"))
    stored = archive.groupBy("event_id").agg(F.min("created_at").alias("archived_at"))
    waits = logged.join(stored, "event_id", "left").filter("archived_at IS NULL OR archived_at > logged_at")
    sides = F.array(F.struct(F.col("logged_at").alias("at"), F.lit(1).alias("logged"), F.lit(None).cast("timestamp").alias("since")),
                    F.struct(F.col("archived_at").alias("at"), F.lit(0).alias("logged"), F.col("logged_at").alias("since")))
    minutes = materialize(waits.select(F.inline(sides)).groupBy(floor_timestamp(F.col("at"), 60).alias("minute")).agg(
        F.sum("logged").cast("bigint").alias("logged"), F.count_if(F.col("logged") == 0).alias("archived"), F.min("since").alias("since")))
    never = minutes.filter("minute IS NULL").select("since").scalar()
    minutes = minutes.filter("minute IS NOT NULL").withColumn("day", floor_timestamp(F.col("minute"), 86_400))

    change = F.col("logged") - F.col("archived")
    days = minutes.groupBy("day").agg(F.sum(change).alias("change"), F.min("since").alias("since"))
    in_order = Window.orderBy("day")
    carried = days.select("day", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                          F.min("since").over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("after"))
    by_day = Window.partitionBy("day").orderBy("minute")
    waiting = F.coalesce("before", F.lit(0)) + F.sum(change).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    later = F.min("since").over(by_day.rowsBetween(1, Window.unboundedFollowing))
    return minutes.join(bounded_broadcast(carried), "day").select(
        "minute", "logged", "archived", waiting.alias("waiting"), F.least(later, F.col("after"), never).alias("oldest")).select(
        "minute", "logged", "archived", "waiting", F.when(F.col("waiting") > 0, F.col("oldest")).alias("oldest_since"))


def count_table_audit(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys where stored and recomputed counts differ (a missing side counts as 0)."""
    keys = ["event_type", "window_start"]
    s = stored.select(*keys, F.col("event_count").alias("stored"))
    r = recomputed.select(*keys, F.col("event_count").alias("recomputed"))
    both = s.join(r, keys, "full_outer")
    diff = F.coalesce(F.col("recomputed"), F.lit(0)) - F.coalesce(F.col("stored"), F.lit(0))
    return both.select(*keys, "stored", "recomputed", diff.cast("bigint").alias("diff")).filter(
        ~F.col("stored").eqNullSafe(F.col("recomputed")))


def duplicate_audit(archive: DataFrame) -> DataFrame:
    """Ids stored more than once, with how many different rows they have. Payloads are compared by digest."""
    return (archive.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct("event_type", "occurred_at", F.sha2("payload", 256))).alias("variants"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"))
        .filter(F.col("copies") > 1))


def archive_type_mix(archive: DataFrame) -> DataFrame:
    """Rows, payload bytes and the largest load delay per UTC day and type. A delay that no long holds is the largest long."""
    delay = F.coalesce(F.try_subtract(epoch_ms(F.col("created_at")), F.col("occurred_at")), F.lit(2**63 - 1))
    return (archive.groupBy(utc_date_of_ms(F.col("occurred_at")).alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.max(delay).cast("bigint").alias("max_load_delay_ms")))


def raw_topic_events(event_log: DataFrame) -> DataFrame:
    """Decodable, non-tombstone records of the raw topic (no defaults applied)."""
    decoded = log_ops.decoded_log(event_log.filter(F.col("topic") == log_ops.RAW_TOPIC))
    return decoded.filter(F.col("status") == "ok").select(
        "topic", "partition", "offset", "log_time", "event_id", "event_type", "occurred_at", "payload")


def fits_archive() -> Column:
    """Whether event_id and event_type are short enough for the archive, counted in code points."""
    return F.coalesce(F.greatest(F.char_length("event_id"), F.char_length("event_type")), F.lit(0)) <= MAX_KEY_CHARS


def first_records(event_log: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """The first record in log order of each event id of the raw topic whose id and type fit the archive."""
    order = list(log_ops.LOG_ORDER)
    payload_cols = ["event_type", "occurred_at", "payload", *[c for c in extra_columns if c not in order]]
    return (raw_topic_events(event_log).filter(fits_archive()).groupBy("event_id")
            .agg(F.min(F.struct(*order, *payload_cols)).alias("_f"))
            .select("event_id", *[F.col(f"_f.{c}").alias(c) for c in order + payload_cols]))


def new_rows(event_log: DataFrame, archive: DataFrame, created_at: Column | None = None,
             extra_columns: Sequence[str] = (), probe_rows: int | None = None) -> DataFrame:
    """Rows a load would add: the first record in log order of each absent id.

    Records with an id or type too long for the archive are passed over.

    With ``probe_rows``, a load of at most that many ids (a micro-batch) looks
    its ids up in the archive with a broadcast semi-join: the archive's id
    column is scanned map-side and only the ids it already holds reach the
    anti-join, instead of shuffling every archived id per load. Larger loads
    keep the shuffle anti-join.
    """
    firsts = first_records(event_log, extra_columns)
    known = archive.select("event_id")
    if probe_rows is not None:
        ids = firsts.select("event_id")
        if ids.limit(probe_rows + 1).count() <= probe_rows:
            known = known.join(F.broadcast(ids), "event_id", "left_semi")
    known = known.distinct()
    fresh = firsts.join(known, "event_id", "left_anti")
    stamp = created_at if created_at is not None else F.current_timestamp()
    return fresh.withColumn("created_at", stamp)


def archive_after_load(event_log: DataFrame, archive: DataFrame, created_at: Column | None = None) -> DataFrame:
    """The whole archive after loading the raw topic: existing rows plus new ids."""
    fresh = new_rows(event_log, archive, created_at).select(*ARCHIVE_COLUMNS)
    return sinks.archive_append(archive.select(*ARCHIVE_COLUMNS), fresh)


def archive_count(archive: DataFrame, event_log: DataFrame) -> DataFrame:
    """Rows and distinct ids before and after a load, in one aggregate (no join)."""
    before = archive.select(F.lit(1).alias("_side"), "event_id")
    added = new_rows(event_log, archive).select(F.lit(2).alias("_side"), "event_id")
    both = before.unionByName(added)
    side = F.col("_side")
    return both.agg(
        F.count_if(side == 1).alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(side == 2).alias("added"),
        F.count_distinct(F.when(side == 1, F.col("event_id"))).alias("distinct_ids_before"),
        F.count_distinct(F.col("event_id")).alias("distinct_ids_after"),
    ).select(*[F.col(c).cast("bigint") for c in
               ["rows_before", "rows_after", "added", "distinct_ids_before", "distinct_ids_after"]])


def check_constraints(batch: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per (record, violation) of the archive's constraints.

    Violations: null_field, event_id_too_long / event_type_too_long (over 255
    code points), duplicate_event_id (another batch record or an archived row
    has the id). Batch repeats are counted with a window on the id (one
    shuffle); archived ids come from an anti-join-style left join on the id.
    """
    known = archive.select(F.col("event_id").alias("_known_id")).distinct()
    nulls = (F.col("event_id").isNull() | F.col("event_type").isNull() | F.col("occurred_at").isNull()
             | F.col("payload").isNull())
    slim = batch.select("partition", "offset", "event_id", "event_type", nulls.alias("_null"))  # payloads stay where they are
    counted = slim.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("event_id")))
    flagged = counted.join(known, counted["event_id"] == known["_known_id"], "left")
    checks = F.array(
        F.when(F.col("_null"), F.lit("null_field")),
        F.when(F.char_length("event_id") > MAX_KEY_CHARS, F.lit("event_id_too_long")),
        F.when(F.char_length("event_type") > MAX_KEY_CHARS, F.lit("event_type_too_long")),
        F.when(F.col("event_id").isNotNull() & ((F.col("_n") > 1) | F.col("_known_id").isNotNull()),
               F.lit("duplicate_event_id")),
    )
    return (flagged.select("partition", "offset", "event_id",
                           F.explode(F.filter(checks, lambda v: v.isNotNull())).alias("violation")))


def with_month(archive: DataFrame) -> DataFrame:
    return archive.withColumn("month", utc_month_of_ms(F.col("occurred_at")))


def delivery_reconciliation(accepted: DataFrame, archive: DataFrame) -> DataFrame:
    """Each accepted id with delivered and the number of archived rows holding it."""
    ids = accepted.select("event_id").distinct()
    rows = archive.groupBy("event_id").agg(F.count(F.lit(1)).alias("archived_rows"))
    joined = ids.join(rows, "event_id", "left")
    n = F.coalesce(F.col("archived_rows"), F.lit(0)).cast("bigint")
    return joined.select("event_id", (n > 0).alias("delivered"), n.alias("archived_rows"))
