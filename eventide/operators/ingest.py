"""Ingest verdicts: body gate, envelope parse, registry lookup, payload rules,
enrichment and first-wins id dedup, as one DataFrame plan.

Every landed request gets exactly one verdict row; rejected rows are data, never
exceptions. The checks form a chain of :class:`Rule` objects run in ascending
priority (ties in registration order). Each rule only touches rows that are
still open, so the first failing rule decides, as a short-circuit ``when``.

Plan shape: scan -> envelope scan (Arrow UDF) -> broadcast join with the
registry (size-checked) -> field scan (Arrow UDF, only rows whose type has
rules) -> enrichment (only rows whose type names a processor) -> one shuffle on
the event id for first-wins dedup, which also removes copies of a seq. Rows
without an id get a salted key, so unparsed rows never pile into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions import json_scan, quantiles
from eventide.functions.joins import bounded_broadcast
from eventide.functions.timeutil import floor_ms, floor_timestamp
from eventide.session import materialize

MAX_BODY_BYTES = 10_485_760

SUCCESS, DUPLICATE = "success", "duplicate"
INVALID, UNREGISTERED = "invalid_payload", "unregistered_type"
BAD_REQUEST, FAILED = "bad_request", "ingest_failed"
REJECTED = (BAD_REQUEST, INVALID, UNREGISTERED)

# Result code -> HTTP status. Anything not listed answers 400.
RESULT_STATUS = {
    SUCCESS: 202,
    DUPLICATE: 200,
    INVALID: 422,
    UNREGISTERED: 422,
    FAILED: 503,
    BAD_REQUEST: 400,
}

PURCHASE_ENRICHMENT = "purchaseEnrichment"

VERDICT_COLUMNS = ["seq", "event_id", "event_type", "occurred_at", "payload", "topic", "result", "status", "reason"]


def status_of(result: Column) -> Column:
    expr = None
    for code, status in RESULT_STATUS.items():
        expr = (F.when(result == code, F.lit(status)) if expr is None
                else expr.when(result == code, F.lit(status)))
    return expr.otherwise(F.lit(400)).cast("int")


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``: a request landed twice is the same request.

    ``dropDuplicates`` is a hash aggregate, so copies are removed map-side
    before the shuffle; a seq landed many times never reaches one task whole.
    """
    return requests.dropDuplicates(["seq"])


# --------------------------------------------------------------------------
# Scans that every rule builds on
# --------------------------------------------------------------------------

def scan_requests(requests: DataFrame, max_bytes: int = MAX_BODY_BYTES, distinct: bool = True) -> DataFrame:
    """Gate and envelope columns for each request (each distinct seq by default).

    Adds body_bytes, gate_passed, parsed, event_id, event_type, payload,
    payload_was_string, occurred_at (defaulted to the receive time) and
    defaulted. The envelope scan only sees bodies that pass the gate.
    """
    body_bytes = F.octet_length("body").cast("bigint")
    rows = distinct_requests(requests) if distinct else requests
    gated = rows.withColumns({
        "body_bytes": body_bytes,
        "gate_passed": body_bytes.between(1, max_bytes),
    })
    scanned = gated.withColumn("_env", json_scan.envelope(F.when(F.col("gate_passed"), F.col("body"))))
    return scanned.select(
        *[c for c in gated.columns],
        F.coalesce(F.col("_env.parsed"), F.lit(False)).alias("parsed"),
        F.col("_env.event_id").alias("event_id"),
        F.col("_env.event_type").alias("event_type"),
        F.col("_env.payload").alias("payload"),
        F.col("_env.payload_was_string").alias("payload_was_string"),
        F.when(F.col("_env.parsed"),
               F.coalesce(F.col("_env.occurred_at"), F.unix_millis(F.col("received_at")))).alias("occurred_at"),
        F.when(F.col("_env.parsed"), F.col("_env.occurred_at").isNull()).alias("defaulted"),
    )


def attach_registry(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join on the exact type name; adds registered, topic, rules, processor.

    The resolved registry holds one row per type name, so it is broadcast after
    a row-count check instead of shuffling the requests.
    """
    reg = bounded_broadcast(registry.select(
        F.col("name").alias("_reg_name"),
        F.col("topic").alias("_reg_topic"),
        F.col("payload_validation").alias("_reg_rules"),
        F.col("processor").alias("_reg_processor"),
    ))
    joined = df.join(reg, df["event_type"] == reg["_reg_name"], "left")
    return joined.withColumns({
        "registered": F.col("_reg_name").isNotNull(),
        "topic": F.col("_reg_topic"),
        "rules": F.col("_reg_rules"),
        "processor": F.col("_reg_processor"),
    }).drop("_reg_name", "_reg_topic", "_reg_rules", "_reg_processor")


def rule_failure(rules: Column, shape: Column, lengths: Column) -> Column:
    """First failing field rule as a message, or null when all pass.

    ``lengths`` is aligned with ``rules`` (null = key absent). A repeated
    top-level key makes the payload structure invalid.
    """
    per_rule = F.zip_with(
        rules, lengths,
        lambda r, n: F.when(
            F.coalesce(r["required"], F.lit(False)) & n.isNull(),
            F.concat(F.lit("payload."), r["field"], F.lit(" is required")),
        ).when(
            n.isNotNull() & r["max_length"].isNotNull() & (r["max_length"] > 0) & (n > r["max_length"]),
            F.concat(F.lit("payload."), r["field"], F.lit(" exceeds max length "), r["max_length"].cast("string")),
        ),
    )
    first = F.try_element_at(F.filter(per_rule, lambda m: m.isNotNull()), F.lit(1))
    return F.when(shape == "repeated_key", F.lit("invalid payload structure")).otherwise(first)


# --------------------------------------------------------------------------
# The rule chain
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class Rule:
    """One step of the ingest chain.

    ``apply`` receives the verdict frame and returns it with the rule's effect.
    Use :func:`decide` to fail or halt open rows, and plain column updates
    guarded by ``F.col('_open')`` to change fields for later rules.
    """

    rule_id: str
    priority: int
    apply: Callable[[DataFrame], DataFrame]


def decide(df: DataFrame, rule_id: str, when: Column, result: str | None, reason: Column | str | None,
           halt: bool = False) -> DataFrame:
    """Close the open rows where ``when`` holds.

    With ``halt`` the row stops without an error: its result stays as it is
    (success unless set) and it is not published.
    """
    hit = F.col("_open") & F.coalesce(when, F.lit(False))
    reason_col = F.lit(reason) if isinstance(reason, str) or reason is None else reason
    updates = {
        "_open": F.col("_open") & ~hit,
        "rule_id": F.when(hit, F.lit(rule_id)).otherwise(F.col("rule_id")),
        "reason": F.when(hit, reason_col.cast("string")).otherwise(F.col("reason")),
    }
    if halt:
        updates["halted"] = F.col("halted") | hit
    else:
        updates["result"] = F.when(hit, F.lit(result)).otherwise(F.col("result"))
    return df.withColumns(updates)


Processor = Callable[[Column], Column]
"""A payload transform: payload Column -> struct<payload string, error string>.

A non-null error rejects the event as invalid_payload with that reason."""


def purchase_enrichment(payload: Column) -> Column:
    up = json_scan.upper_currency(payload)
    return F.struct(
        up["payload"].alias("payload"),
        F.when(~up["ok"], F.lit("invalid JSON")).alias("error"),
    )


BUILTIN_PROCESSORS: dict[str, Processor] = {PURCHASE_ENRICHMENT: purchase_enrichment}


@dataclass
class IngestChain:
    """The ordered checks of ingest, plus user rules and processors.

    Built-in rules and priorities: gate 0, parse 10, lookup 20, validate 30,
    enrich 40, dedup 50. ``extra_rules`` slot in by priority; equal priorities
    keep registration order (built-ins first).
    """

    registry: DataFrame
    max_bytes: int = MAX_BODY_BYTES
    processors: Mapping[str, Processor] = field(default_factory=lambda: dict(BUILTIN_PROCESSORS))
    extra_rules: list[Rule] = field(default_factory=list)
    dedup: bool = True

    def register_processor(self, name: str, fn: Processor) -> IngestChain:
        self.processors = {**self.processors, name: fn}
        return self

    def register_rule(self, rule: Rule) -> IngestChain:
        self.extra_rules.append(rule)
        return self

    # built-in rules -------------------------------------------------------
    def _parse(self, df: DataFrame) -> DataFrame:
        df = decide(df, "parse", ~F.col("parsed"), INVALID, "invalid payload structure")
        df = decide(df, "parse", F.col("event_id") == "", INVALID, "event_id is required")
        return decide(df, "parse", F.col("event_type") == "", INVALID, "event_type is required")

    def _lookup(self, df: DataFrame) -> DataFrame:
        return decide(attach_registry(df, self.registry), "lookup", ~F.col("registered"), UNREGISTERED,
                      "unregistered event_type")

    def _validate(self, df: DataFrame) -> DataFrame:
        needs_scan = F.col("_open") & (F.size(F.coalesce(F.col("rules"), F.array())) > 0)
        fields = F.transform(F.col("rules"), lambda r: r["field"])
        df = df.withColumn("_fields", json_scan.payload_field_lengths(
            F.when(needs_scan, F.col("payload")), F.when(needs_scan, fields)))
        failure = F.when(needs_scan, rule_failure(F.col("rules"), F.col("_fields.shape"), F.col("_fields.lengths")))
        return decide(df, "validate", failure.isNotNull(), INVALID, failure).drop("_fields")

    def _enrich(self, df: DataFrame) -> DataFrame:
        for i, (name, fn) in enumerate(self.processors.items()):
            selected = F.col("_open") & (F.col("processor") == name)
            out = f"_proc_{i}"
            df = df.withColumn(out, fn(F.when(selected, F.col("payload"))))
            df = decide(df, "enrich", selected & F.col(f"{out}.error").isNotNull(), INVALID, F.col(f"{out}.error"))
            df = df.withColumn("payload", F.when(F.col("_open") & selected, F.col(f"{out}.payload"))
                               .otherwise(F.col("payload"))).drop(out)
        return df

    def _dedup(self, df: DataFrame) -> DataFrame:
        return mark_first_wins(df)

    def rules(self) -> list[Rule]:
        builtin = [
            Rule("gate", 0, lambda df: decide(
                df, "gate", ~F.col("gate_passed"), BAD_REQUEST,
                F.when(F.col("body_bytes") == 0, F.lit("request body is empty"))
                .otherwise(F.lit(f"request body exceeds {self.max_bytes} bytes")))),
            Rule("parse", 10, self._parse),
            Rule("lookup", 20, self._lookup),
            Rule("validate", 30, self._validate),
            Rule("enrich", 40, self._enrich),
        ]
        if self.dedup:
            builtin.append(Rule("dedup", 50, self._dedup))
        ordered = list(enumerate(builtin + list(self.extra_rules)))
        ordered.sort(key=lambda item: (item[1].priority, item[0]))
        return [rule for _, rule in ordered]

    def evaluate(self, requests: DataFrame) -> DataFrame:
        """All verdict columns, internal ones included (see :func:`verdicts`).

        Copies of a seq (identical rows) are removed where the first-wins
        dedup already groups them, so the requests are shuffled once. Without
        the dedup rule they are removed at the end instead.
        """
        df = scan_requests(requests, self.max_bytes, distinct=False).withColumns({
            "_open": F.lit(True),
            "halted": F.lit(False),
            "result": F.lit(None).cast("string"),
            "reason": F.lit(None).cast("string"),
            "rule_id": F.lit(None).cast("string"),
            "registered": F.lit(None).cast("boolean"),
            "topic": F.lit(None).cast("string"),
            "rules": F.lit(None).cast("array<struct<field:string,required:boolean,max_length:int>>"),
            "processor": F.lit(None).cast("string"),
        })
        for rule in self.rules():
            df = rule.apply(df)
        if not self.dedup:
            df = distinct_requests(df)
        result = F.coalesce(F.col("result"), F.lit(SUCCESS))
        envelope_failed = F.coalesce(F.col("rule_id").isin("gate", "parse"), F.lit(False))
        return df.withColumns({
            "result": result,
            "status": status_of(result),
            "published": (result == SUCCESS) & ~F.col("halted"),
            "event_id": F.when(~envelope_failed, F.col("event_id")),
            "event_type": F.when(~envelope_failed, F.col("event_type")),
            "occurred_at": F.when(~envelope_failed, F.col("occurred_at")),
            "payload": F.when(~envelope_failed, F.col("payload")),
        }).drop("_open")


def mark_first_wins(df: DataFrame) -> DataFrame:
    """First arrival per event id among open rows wins; later open rows are duplicates.

    One window over the id: a single shuffle, and the Python scans upstream are
    evaluated once (a self-join on an aggregate would re-run them). Rows that
    carry no id get a salted partition key, so rejected rows spread over all
    tasks instead of meeting in the null-key task. The window buffer spills, so
    a hot id slows one task but never exhausts its memory.
    """
    join_id = F.when(F.col("_open"), F.col("event_id"))
    salt = F.when(F.col("_open"), F.lit(0)).otherwise(F.pmod(F.col("seq"), F.lit(4096)))
    keyed = df.withColumns({"_dedup_id": join_id, "_dedup_salt": salt})
    by_id = (Window.partitionBy("_dedup_id", "_dedup_salt").orderBy("seq")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    keyed = keyed.withColumn(
        "first_seq", F.when(F.col("_open"), F.min(F.when(F.col("_open"), F.col("seq"))).over(by_id)))
    # copies of a seq share its id key and salt, so they are already in one
    # partition, sorted together: removing them here needs no shuffle
    keyed = keyed.dropDuplicates(["_dedup_id", "_dedup_salt", "seq"])
    marked = decide(keyed, "dedup", F.col("seq") > F.col("first_seq"), DUPLICATE, "duplicate event_id")
    return marked.drop("_dedup_id", "_dedup_salt")


def verdicts(requests: DataFrame, registry: DataFrame, **chain_options) -> DataFrame:
    """Full verdict frame of the built-in chain (internal columns included)."""
    return IngestChain(registry, **chain_options).evaluate(requests)


# --------------------------------------------------------------------------
# Per-check views
# --------------------------------------------------------------------------

def body_gate(requests: DataFrame, max_bytes: int = MAX_BODY_BYTES) -> DataFrame:
    body_bytes = F.octet_length("body").cast("bigint")
    passed = body_bytes.between(1, max_bytes)
    return distinct_requests(requests.select(
        "seq", body_bytes.alias("body_bytes"), passed.alias("passed"),
        F.when(~passed, F.lit(400)).cast("int").alias("status")))


def parse_envelope(requests: DataFrame) -> DataFrame:
    s = scan_requests(requests, distinct=False).filter("gate_passed")
    ok = F.col("parsed")
    return distinct_requests(s.select(
        "seq", F.col("parsed"),
        F.when(ok, F.col("event_id")).alias("event_id"),
        F.when(ok, F.col("event_type")).alias("event_type"),
        F.when(ok, F.col("payload")).alias("payload"),
        F.when(ok, F.col("payload_was_string")).alias("payload_was_string"),
        F.when(~ok, F.lit("invalid payload structure")).alias("reason"),
    ))


def _envelope_reason() -> Column:
    return (F.when(F.col("event_id") == "", F.lit("event_id is required"))
            .when(F.col("event_type") == "", F.lit("event_type is required")))


def require_envelope(requests: DataFrame) -> DataFrame:
    s = scan_requests(requests, distinct=False).filter("gate_passed AND parsed")
    reason = _envelope_reason()
    return distinct_requests(s.select("seq", reason.isNull().alias("valid"), reason.alias("reason")))


def default_event_time(requests: DataFrame) -> DataFrame:
    return distinct_requests(scan_requests(requests, distinct=False).filter("gate_passed AND parsed").select("seq", "occurred_at", "defaulted"))


def _valid_envelopes(requests: DataFrame) -> DataFrame:
    """Scanned requests with an id and a type. Copies of a seq are still there: drop them from the few columns that are kept."""
    return scan_requests(requests, distinct=False).filter("gate_passed AND parsed").filter(_envelope_reason().isNull())


def lookup_event_type(requests: DataFrame, registry: DataFrame) -> DataFrame:
    s = attach_registry(_valid_envelopes(requests), registry)
    return distinct_requests(s.select(
        "seq", "event_type", "registered", "topic",
        F.when(F.col("registered"), F.size("rules")).cast("int").alias("rules"),
        "processor",
        F.when(~F.col("registered"), F.lit("unregistered event_type")).alias("reason"),
    ))


def payload_profile(requests: DataFrame) -> DataFrame:
    """Per (event_type, top-level key, JSON type): payloads that have it, their share of the type's, and the longest value.

    Payloads that are not one JSON object, or repeat a key, form the type's row without a key. Every payload also
    gives one row marked 'all', which counts the type's payloads in the same pass.
    """
    kind = "array<struct<field:string,json_type:string,bytes:bigint>>"
    nothing, whole = F.expr(f"CAST(array(struct(NULL, NULL, NULL)) AS {kind})"), F.expr(f"CAST(array(struct(NULL, 'all', NULL)) AS {kind})")
    fields = F.coalesce(json_scan.payload_fields(F.col("payload")), nothing)
    profiled = distinct_requests(_valid_envelopes(requests).select("seq", "event_type", fields.alias("fields")))
    found = (profiled.select("event_type", F.inline(F.concat("fields", whole)))
             .groupBy("event_type", "field", "json_type").agg(F.count(F.lit(1)).alias("payloads"), F.max("bytes").alias("max_bytes")))
    total = F.max(F.when(F.col("json_type") == "all", F.col("payloads"))).over(Window.partitionBy("event_type"))
    return (found.withColumn("share", F.col("payloads") / total).filter("json_type IS NULL OR json_type != 'all'")
            .select("event_type", "field", "json_type", "payloads", "share", "max_bytes"))


def _validated(requests: DataFrame, registry: DataFrame) -> DataFrame:
    s = attach_registry(_valid_envelopes(requests), registry).filter("registered")
    has_rules = F.size(F.col("rules")) > 0
    s = s.withColumn("_fields", json_scan.payload_field_lengths(
        F.when(has_rules, F.col("payload")), F.when(has_rules, F.transform("rules", lambda r: r["field"]))))
    return s.withColumn("rule_reason", F.when(has_rules, rule_failure(
        F.col("rules"), F.col("_fields.shape"), F.col("_fields.lengths")))).drop("_fields")


def validate_payloads(requests: DataFrame, registry: DataFrame) -> DataFrame:
    v = _validated(requests, registry)
    return distinct_requests(v.select("seq", "event_type", F.col("rule_reason").isNull().alias("valid"),
                                      F.col("rule_reason").alias("reason")))


def enrich_purchase(requests: DataFrame, registry: DataFrame) -> DataFrame:
    v = _validated(requests, registry).filter(
        F.col("rule_reason").isNull() & (F.col("processor") == PURCHASE_ENRICHMENT))
    up = purchase_enrichment(F.col("payload"))
    v = v.withColumn("_up", up)
    ok = F.col("_up.error").isNull()
    new_payload = F.when(ok, F.col("_up.payload")).otherwise(F.col("payload"))
    return distinct_requests(v.select(
        "seq", new_payload.alias("payload"),
        (new_payload != F.col("payload")).alias("changed"),
        ok.alias("ok"), F.col("_up.error").alias("reason")))


def dedup_first(requests: DataFrame, registry: DataFrame) -> DataFrame:
    v = verdicts(requests, registry)
    return v.filter(F.col("result").isin(SUCCESS, DUPLICATE)).select(
        "seq", "event_id", (F.col("result") == DUPLICATE).alias("is_duplicate"), "first_seq")


def ingest_requests(requests: DataFrame, registry: DataFrame, **chain_options) -> DataFrame:
    """One verdict row per distinct request (see :data:`VERDICT_COLUMNS`)."""
    return verdicts(requests, registry, **chain_options).select(*VERDICT_COLUMNS)


def minute_counts(verdict_rows: DataFrame, minutes: int = 1) -> DataFrame:
    """Success events per (event_type, window_start); no late dropping."""
    return (verdict_rows.filter(F.col("result") == SUCCESS)
            .groupBy("event_type", floor_ms(F.col("occurred_at"), minutes * 60_000).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def dead_letters(verdict_frame: DataFrame) -> DataFrame:
    """Rejected requests with their original body and reason, for review and replay."""
    return verdict_frame.filter(F.col("result").isin(*REJECTED)).select(
        "seq", "received_at", "client_ip", "body", "result", "status", "reason")


def outcome_tally(verdict_frame: DataFrame) -> DataFrame:
    """Requests and body bytes per (UTC hour, event_type, result, status)."""
    return (verdict_frame
            .groupBy(floor_timestamp(F.col("received_at"), 3_600).alias("hour"), "event_type", "result", "status")
            .agg(F.count(F.lit(1)).alias("requests"), F.sum("body_bytes").cast("bigint").alias("body_bytes")))


def id_reuse_losses(verdict_frame: DataFrame) -> DataFrame:
    """Duplicates whose type or payload differs from the event that was accepted under their id.

    Payloads are compared by digest, so that none is moved, and each duplicate is joined
    to the accepted request by its seq, so that a much reused id can be split.
    """
    rows = materialize(verdict_frame.filter(F.col("result").isin(SUCCESS, DUPLICATE)).select(
        "seq", "event_id", "first_seq", "result", "event_type", F.sha2("payload", 256).alias("digest")))
    accepted = rows.filter(F.col("result") == SUCCESS).select(
        F.col("seq").alias("accepted_seq"), F.col("event_type").alias("_type"), F.col("digest").alias("_digest"))
    repeated = rows.filter(F.col("result") == DUPLICATE).withColumnRenamed("first_seq", "accepted_seq")
    return repeated.join(accepted, "accepted_seq").select(
        "seq", "event_id", "accepted_seq", (F.col("event_type") != F.col("_type")).alias("type_differs"),
        (F.col("digest") != F.col("_digest")).alias("payload_differs")).filter("type_differs OR payload_differs")


def send_latency(verdict_frame: DataFrame, client_sends: DataFrame) -> DataFrame:
    """Time from the client's send to the receipt of accepted events, per (UTC hour, event_type).

    Sends that the client's clock puts after the receipt are counted apart.
    """
    accepted = verdict_frame.filter(F.col("result") == SUCCESS).select("seq", "received_at", "event_type")
    both = accepted.join(client_sends.dropDuplicates(["seq"]), "seq", "left")
    ms = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1000.0
    timed = both.select(floor_timestamp(F.col("received_at"), 3_600).alias("hour"), "event_type", ms.alias("ms"))
    timed = timed.withColumn("taken", F.when(F.col("ms") >= 0, F.col("ms")))
    return quantiles.summarised(
        timed, ["hour", "event_type"], "taken", [0.5, 0.95, 0.99],
        F.count(F.lit(1)).alias("accepted"), F.count("taken").alias("measured"), F.count_if(F.col("ms") < 0).alias("clock_ahead"),
        F.max("taken").alias("max_ms"),
    ).select("hour", "event_type", "accepted", "measured", "clock_ahead", F.col("_q")[0].alias("p50_ms"),
             F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"), "max_ms")


def verdict_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How many requests get another result or topic in ``after`` than in ``before``, by type and both verdicts."""
    was = before.select("seq", F.col("result").alias("result_before"), F.col("topic").alias("topic_before"))
    now = after.select("seq", "event_type", F.col("result").alias("result_after"), F.col("topic").alias("topic_after"))
    same = (F.col("result_before") == F.col("result_after")) & F.col("topic_before").eqNullSafe(F.col("topic_after"))
    return (was.join(now, "seq").filter(~same)
            .groupBy("event_type", "result_before", "topic_before", "result_after", "topic_after")
            .agg(F.count(F.lit(1)).alias("requests")))


def with_extra_registry(event_types: DataFrame, extra: DataFrame | None) -> DataFrame:
    """Registry entries with later entries appended (they win by entry_id)."""
    return event_types if extra is None else event_types.unionByName(extra)
