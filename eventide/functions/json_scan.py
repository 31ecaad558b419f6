"""Byte-faithful JSON scanning of request bodies and payloads.

Spark's JSON functions parse a document into values and re-serialise it, which
rewrites spacing and number forms and keeps the last of repeated keys. Ingest
needs the opposite: the payload exactly as the client wrote it, the position of
each top-level member, and repeated top-level keys rejected. These helpers scan
only the top level with Python's C JSON scanner and return plain columns; the
verdict logic built on them stays in JVM column expressions.

All are Arrow-batched pandas UDFs. Callers mask rows that do not need a
scan with ``when(...)`` so the helper receives null and returns at once.

Scans whose result is filtered are marked as not deterministic. Spark would
otherwise copy them into the filter and scan each text twice, in twice as many
Python workers.
"""

from __future__ import annotations

import json
import re
from json.decoder import scanstring

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = re.compile(r"[ \t\n\r]*")
_INTEGER = re.compile(r"-?(?:0|[1-9][0-9]*)\Z")
_SURROGATE = re.compile("[\ud800-\udfff]")
_INT64_MIN, _INT64_MAX = -(2**63), 2**63 - 1


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


# whole numbers are read as floats, which have no limit of digits; their text is what counts
_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=float)
_SCAN_VALUE = _DECODER.scan_once


def _utf8_safe(text: str) -> str:
    """Replace lone surrogates (from escapes like \\ud800) with U+FFFD."""
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return _SURROGATE.sub("�", text)


def _after_space(text: str, i: int) -> int:
    return _WS.match(text, i).end()


def _after_key(text: str, i: int) -> int:
    """Where the value of the member that begins at ``i`` begins."""
    if text[i:i + 1] != '"':
        raise ValueError("a member needs a key")
    i = _after_space(text, scanstring(text, i + 1, True)[1])
    if text[i:i + 1] != ":":
        raise ValueError("a key needs a value")
    return _after_space(text, i + 1)


def _nested_end(text: str, i: int) -> int:
    """Where the JSON value at ``i`` ends, however deep it is nested."""
    closers = []
    while True:
        closer = {"[": "]", "{": "}"}.get(text[i:i + 1])
        if closer is None:
            i = _SCAN_VALUE(text, i)[1]
        else:
            i = _after_space(text, i + 1)
            if text[i:i + 1] != closer:
                closers.append(closer)
                i = _after_key(text, i) if closer == "}" else i
                continue
            i += 1
        while closers:
            i = _after_space(text, i)
            if text[i:i + 1] == ",":
                i = _after_space(text, i + 1)
                i = _after_key(text, i) if closers[-1] == "}" else i
                break
            if text[i:i + 1] != closers.pop():
                raise ValueError("a value is not closed")
            i += 1
        else:
            return i


def _scan_value(text: str, i: int):
    """The value at ``i`` and its end; of one nested too deep to build, only that it is no string."""
    try:
        return _SCAN_VALUE(text, i)
    except RecursionError:
        return None, _nested_end(text, i)


def top_level_members(text: str):
    """Members of ``text`` as ``(key, value, start, end)`` tuples.

    ``text[start:end]`` is the member's value exactly as written. Returns None
    unless the whole text (white space around it allowed) is one valid JSON
    object. Repeated keys are all returned; callers decide what they mean.
    """
    n = len(text)
    i = _WS.match(text, 0).end()
    if i >= n or text[i] != "{":
        return None
    i = _WS.match(text, i + 1).end()
    members = []
    try:
        if i < n and text[i] == "}":
            i += 1
        else:
            while True:
                if i >= n or text[i] != '"':
                    return None
                key, i = scanstring(text, i + 1, True)
                i = _WS.match(text, i).end()
                if i >= n or text[i] != ":":
                    return None
                i = _WS.match(text, i + 1).end()
                value, end = _scan_value(text, i)
                members.append((key, value, i, end))
                i = _WS.match(text, end).end()
                if i < n and text[i] == ",":
                    i = _WS.match(text, i + 1).end()
                    continue
                if i < n and text[i] == "}":
                    i += 1
                    break
                return None
    except (StopIteration, ValueError):
        return None
    if _WS.match(text, i).end() != n:
        return None
    return members


def is_valid_json(text: str) -> bool:
    try:
        end = _scan_value(text, _after_space(text, 0))[1]
    except (StopIteration, ValueError):
        return False
    return _after_space(text, end) == len(text)


def _int64(written: str) -> int | None:
    """A JSON number as a 64-bit integer; None for one with a fraction, an exponent or too many digits."""
    if len(written) <= 20 and _INTEGER.match(written):
        value = int(written)
        if _INT64_MIN <= value <= _INT64_MAX:
            return value
    return None


def scan_envelope(body: str | None):
    """(parsed, event_id, event_type, payload, payload_was_string, occurred_at).

    occurred_at is the envelope time when it is written as a non-zero integer
    that fits 64 bits, else None (the caller substitutes the receive time).
    """
    if body is None:
        return (None, None, None, None, None, None)
    members = top_level_members(body)
    if members is None:
        return (False, None, None, None, None, None)
    by_key = {}
    for key, value, start, end in members:
        if key in by_key:
            return (False, None, None, None, None, None)
        by_key[key] = (value, start, end)
    event_id = by_key.get("event_id")
    event_type = by_key.get("event_type")
    payload = by_key.get("payload")
    if (event_id is None or event_type is None or payload is None
            or not isinstance(event_id[0], str) or not isinstance(event_type[0], str)):
        return (False, None, None, None, None, None)
    if isinstance(payload[0], str):
        payload_text, was_string = _utf8_safe(payload[0]), True
    else:
        payload_text, was_string = body[payload[1]:payload[2]], False
    time = by_key.get("occurred_at")
    occurred_at = (_int64(body[time[1]:time[2]]) or None) if time is not None else None
    return (True, _utf8_safe(event_id[0]), _utf8_safe(event_type[0]), payload_text, was_string, occurred_at)


def field_lengths(payload: str | None, fields) -> tuple:
    """(shape, lengths) of the requested top-level fields of a payload.

    shape is 'object', 'repeated_key' or 'not_object'. lengths[i] is the UTF-8
    byte length of fields[i]'s value (unescaped for strings, the written JSON
    text otherwise), or None when the key is absent.
    """
    if payload is None or fields is None:
        return (None, None)
    members = top_level_members(payload)
    if members is None:
        return ("not_object", [None] * len(fields))
    by_key = {}
    for key, value, start, end in members:
        if key in by_key:
            return ("repeated_key", [None] * len(fields))
        by_key[key] = (value, start, end)
    lengths = []
    for field in fields:
        member = by_key.get(field)
        if member is None:
            lengths.append(None)
        elif isinstance(member[0], str):
            lengths.append(len(_utf8_safe(member[0]).encode("utf-8")))
        else:
            lengths.append(len(payload[member[1]:member[2]].encode("utf-8")))
    return ("object", lengths)


def scan_purchase(payload: str | None):
    """(amount_cents, currency) of a purchase payload, both None unless both are usable.

    The payload has to be one JSON object without repeated top-level keys, whose
    amount is a 64-bit integer and whose currency is a string.
    """
    members = top_level_members(payload) if payload is not None else None
    if members is None or len({m[0] for m in members}) < len(members):
        return (None, None)
    by_key = {key: (value, payload[start:end]) for key, value, start, end in members}
    cents = _int64(by_key["amount_cents"][1]) if "amount_cents" in by_key else None
    currency = by_key.get("currency", (None,))[0]
    return (cents, _utf8_safe(currency)) if cents is not None and isinstance(currency, str) else (None, None)


def _members_by_key(text: str | None) -> dict | None:
    """Top-level members by key; None unless the text is one JSON object without repeated keys."""
    members = top_level_members(text) if text is not None else None
    if members is None:
        return None
    by_key = {key: (value, start, end) for key, value, start, end in members}
    return by_key if len(by_key) == len(members) else None


def scan_strings(payload: str | None, keys) -> list[str | None] | None:
    """The unescaped text of each of the top-level members ``keys``; None for one that is absent or no string."""
    by_key = _members_by_key(payload)
    if by_key is None:
        return None
    values = [by_key.get(key, (None,))[0] for key in keys]
    return [_utf8_safe(v) if isinstance(v, str) else None for v in values]


_JSON_TYPES = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}


def scan_fields(payload: str | None) -> list[tuple[str, str, int]] | None:
    """(field, json_type, bytes) of each top-level member, with lengths as :func:`field_lengths` has them."""
    by_key = _members_by_key(payload)
    if by_key is None:
        return None
    return [(_utf8_safe(key), _JSON_TYPES.get(payload[start], "number"),
             len((_utf8_safe(value) if isinstance(value, str) else payload[start:end]).encode("utf-8")))
            for key, (value, start, end) in by_key.items()]


def scan_users(payload: str | None, inside: str | None = None) -> list[str]:
    """Every string under a top-level ``user_id`` of a JSON object, repeated keys included.

    With ``inside``, the objects are the text's top-level members of that name, unescaped once if they are strings.
    """
    members = (top_level_members(payload) if payload is not None else None) or []
    if inside is not None:
        nested = [value if isinstance(value, str) else payload[start:end] for key, value, start, end in members if key == inside]
        return [user for text in nested for user in scan_users(text)]
    return [_utf8_safe(value) for key, value, _, _ in members if key == "user_id" and isinstance(value, str)]


def simple_upper(text: str) -> str:
    """Upper-case character by character, leaving characters whose upper case
    is more than one character (such as 'ß') unchanged."""
    if text.isascii():
        return text.upper()
    out = []
    for ch in text:
        up = ch.upper()
        out.append(up if len(up) == 1 else ch)
    return "".join(out)


_PART = re.compile(r"\\u([0-9a-fA-F]{4})|\\.|[^\\]+")


def _upper_part(part: re.Match) -> str:
    """A stretch of a JSON string as written, or one of its escapes, in upper case."""
    text = part[0]
    if part[1]:
        letter = chr(int(part[1], 16))
        upper = simple_upper(letter)
        return text if upper == letter else f"\\u{ord(upper):04x}"
    return text if text[0] == "\\" else simple_upper(text)


def upper_field(payload: str | None, field: str = "currency"):
    """(ok, payload): upper-case a top-level string member in place.

    Every other byte of the payload is kept. Of the escapes in the member only
    those that stand for a letter change.
    """
    if payload is None:
        return (None, None)
    if not is_valid_json(payload):
        return (False, payload)
    members = top_level_members(payload)
    if members is None:
        return (True, payload)
    for key, value, start, end in members:
        if key == field:
            if not isinstance(value, str):
                return (True, payload)
            raw = payload[start:end]
            return (True, payload[:start] + _PART.sub(_upper_part, raw) + payload[end:])
    return (True, payload)


def _frame(rows, names):
    columns = list(zip(*rows)) if rows else [[] for _ in names]
    return pd.DataFrame({name: pd.Series(list(col), dtype=object) for name, col in zip(names, columns)})


ENVELOPE = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("payload_was_string", T.BooleanType()),
    T.StructField("occurred_at", T.LongType()),
])

FIELD_LENGTHS = T.StructType([
    T.StructField("shape", T.StringType()),
    T.StructField("lengths", T.ArrayType(T.LongType())),
])

UPPERED = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("payload", T.StringType()),
])


PURCHASE = T.StructType([
    T.StructField("amount_cents", T.LongType()),
    T.StructField("currency", T.StringType()),
])


FIELD = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("json_type", T.StringType()),
    T.StructField("bytes", T.LongType()),
])


@F.pandas_udf(PURCHASE)
def _purchase_udf(payload: pd.Series) -> pd.DataFrame:
    return _frame([scan_purchase(p) for p in payload], PURCHASE.names)


@F.pandas_udf(ENVELOPE)
def _envelope_udf(body: pd.Series) -> pd.DataFrame:
    return _frame([scan_envelope(b) for b in body], ENVELOPE.names)


@F.pandas_udf(FIELD_LENGTHS)
def _field_lengths_udf(payload: pd.Series, fields: pd.Series) -> pd.DataFrame:
    rows = [field_lengths(p, None if f is None else list(f)) for p, f in zip(payload, fields)]
    return _frame(rows, FIELD_LENGTHS.names)


@F.pandas_udf(UPPERED)
def _upper_currency_udf(payload: pd.Series) -> pd.DataFrame:
    return _frame([upper_field(p, "currency") for p in payload], UPPERED.names)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _strings_udf(payload: pd.Series, keys: pd.Series) -> pd.Series:
    return pd.Series([scan_strings(p, k) for p, k in zip(payload, keys)], dtype=object)


@F.pandas_udf(T.ArrayType(FIELD))
def _fields_udf(payload: pd.Series) -> pd.Series:
    found = [scan_fields(p) for p in payload]
    return pd.Series([f and [dict(zip(("field", "json_type", "bytes"), m)) for m in f] for f in found], dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _users_udf(payload: pd.Series) -> pd.Series:
    return pd.Series([scan_users(p) for p in payload], dtype=object)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _body_users_udf(body: pd.Series) -> pd.Series:
    return pd.Series([scan_users(b, "payload") for b in body], dtype=object)


def string_members(payload: Column, keys: Column) -> Column:
    """array<string> aligned with ``keys``; null unless the payload is one JSON object without repeated keys."""
    return _strings_udf(payload, keys)


def payload_fields(payload: Column) -> Column:
    """array<struct<field, json_type, bytes>>; null unless the payload is one JSON object without repeated keys."""
    return _fields_udf.asNondeterministic()(payload)


def users_of_payload(payload: Column) -> Column:
    """array<string> of the users that a payload names."""
    return _users_udf(payload)


def users_of_body(body: Column) -> Column:
    """array<string> of the users that the payload in a request body names."""
    return _body_users_udf(body)


def envelope(body: Column) -> Column:
    """struct<parsed, event_id, event_type, payload, payload_was_string, occurred_at>."""
    return _envelope_udf.asNondeterministic()(body)


def payload_field_lengths(payload: Column, fields: Column) -> Column:
    """struct<shape, lengths array<bigint>> aligned with ``fields``."""
    return _field_lengths_udf(payload, fields)


def purchase(payload: Column) -> Column:
    """struct<amount_cents, currency>, null unless both can be billed."""
    return _purchase_udf(payload)


def upper_currency(payload: Column) -> Column:
    """struct<ok, payload> with the top-level ``currency`` string upper-cased."""
    return _upper_currency_udf(payload)
