"""Framed Avro records as JVM column expressions.

Wire format of a log value: byte 0x00, a 4-byte big-endian schema id, then an
Avro binary body. Both record schemas hold only strings and longs:

* long   - zigzag-encoded, then a base-128 varint (low groups first).
* string - its UTF-8 byte length as a long, then the bytes.

Encoding is pure column expressions (``concat``, ``hex`` and bit operations;
a varint is at most 10 bytes, so its groups are unrolled). Decoding checks the
frame header with column expressions and reads the body with a small
Arrow-batched helper, because a chain of variable-width fields does not fit
in generated code. No Avro library is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAGIC_HEX = "00"
RAW_EVENT_SCHEMA_ID = 1
COUNT_SCHEMA_ID = 2

_MAX_VARINT_BYTES = 10


# --------------------------------------------------------------------------
# Encoding
# --------------------------------------------------------------------------

def _zigzag(v: Column) -> Column:
    v = v.cast("bigint")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def varint(value: Column) -> Column:
    """Zigzag varint of a long, as binary (1 to 10 bytes).

    The number of 7-bit groups comes from the zigzag value's bit length; the
    groups are produced by one ``transform`` over their indexes, which keeps
    the generated code small when many fields are framed together.
    """
    z = _zigzag(value)
    groups = F.greatest(F.lit(1), F.ceil(F.length(F.bin(z)) / F.lit(7)).cast("int"))
    hexes = F.transform(
        F.sequence(F.lit(0), groups - 1),
        lambda i: F.lpad(F.hex(
            F.call_function("shiftrightunsigned", z, i * 7).bitwiseAND(0x7F)
            + F.when(i < groups - 1, F.lit(0x80)).otherwise(F.lit(0))), 2, "0"))
    return F.unhex(F.array_join(hexes, ""))


def avro_string(text: Column) -> Column:
    data = F.encode(text, "UTF-8")
    return F.concat(varint(F.octet_length(data)), data)


def frame(schema_id: int | Column, *fields: tuple[str, Column]) -> Column:
    """Framed value: 0x00, big-endian schema id, then each (kind, column) field.

    kind is 'string' or 'long'. Null fields make the whole value null.
    """
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    header = F.unhex(F.concat(F.lit(MAGIC_HEX), F.lpad(F.hex(sid.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")))
    body = [avro_string(col) if kind == "string" else varint(col) for kind, col in fields]
    return F.concat(header, *body)


def encode_raw_event(event_id: Column, event_type: Column, occurred_at: Column, payload: Column,
                     schema_id: int = RAW_EVENT_SCHEMA_ID) -> Column:
    return frame(schema_id, ("string", event_id), ("string", event_type), ("long", occurred_at),
                 ("string", payload))


def encode_count(event_type: Column, window_start: Column, count: Column, schema_id: int = COUNT_SCHEMA_ID) -> Column:
    return frame(schema_id, ("string", event_type), ("long", window_start), ("long", count))


# --------------------------------------------------------------------------
# Decoding
# --------------------------------------------------------------------------

def _read_long(buf: bytes, pos: int):
    """Zigzag varint at ``pos``: (value, next position) or (None, pos) when invalid."""
    z, shift = 0, 0
    for _ in range(_MAX_VARINT_BYTES):
        if pos >= len(buf):
            return None, pos
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            if z >= 1 << 64:
                return None, pos
            return (z >> 1) ^ -(z & 1), pos
    return None, pos


def decode_avro_body(buf: bytes | None, kinds: Sequence[str], start: int = 5):
    """Decode an Avro body of string/long fields from byte ``start`` (0-based).

    Returns the field values, or None when the body is truncated, has invalid
    UTF-8, or leaves bytes over.
    """
    if buf is None:
        return None
    pos, out = start, []
    for kind in kinds:
        value, pos = _read_long(buf, pos)
        if value is None:
            return None
        if kind == "long":
            out.append(value)
            continue
        if value < 0 or pos + value > len(buf):
            return None
        try:
            out.append(buf[pos:pos + value].decode("utf-8"))
        except UnicodeDecodeError:
            return None
        pos += value
    return out if pos == len(buf) else None


def body_decoder(fields: Sequence[tuple[str, str]]):
    """An Arrow-batched decoder: binary value -> struct of the named fields.

    Only the body is decoded here; the frame header (magic byte and schema id)
    is checked with column expressions before, and rows that fail it are passed
    as null so the helper skips them. It is marked as not deterministic, or else
    Spark would decode twice where rows are filtered by what was decoded.
    """
    names = [name for name, _ in fields]
    kinds = [kind for _, kind in fields]
    schema = T.StructType([T.StructField(name, T.StringType() if kind == "string" else T.LongType())
                           for name, kind in fields])

    @F.pandas_udf(schema)
    def decode(values: pd.Series) -> pd.DataFrame:
        cols = {name: [] for name in names}
        for v in values:
            decoded = decode_avro_body(None if v is None else bytes(v), kinds)
            for i, name in enumerate(names):
                cols[name].append(None if decoded is None else decoded[i])
        return pd.DataFrame({name: pd.Series(cols[name], dtype=object) for name in names})

    return decode.asNondeterministic()


@dataclass(frozen=True)
class WriterSchema:
    """What the records of one schema hold: their fields in order, as (name, 'string' or 'long').

    ``defaults`` gives values to fields that a reader knows and this schema lacks.
    """

    fields: Sequence[tuple[str, str]]
    defaults: Mapping[str, str | int] = field(default_factory=dict)


def resolved_body(schemas: Mapping[int, WriterSchema], reader: Sequence[tuple[str, str]]):
    """An Arrow-batched decoder: (schema id, value) -> struct of the ``reader`` fields and ``ok``.

    The id chooses the writer's schema, and fields are matched by name. Those that only the writer knows are passed over.
    Those that only the reader knows get the schema's default, or null.
    """
    kinds = {sid: [kind for _, kind in schema.fields] for sid, schema in schemas.items()}
    names = {sid: [name for name, _ in schema.fields] for sid, schema in schemas.items()}
    out = T.StructType([T.StructField(name, T.StringType() if kind == "string" else T.LongType()) for name, kind in reader]
                       + [T.StructField("ok", T.BooleanType())])

    @F.arrow_udf(out)
    def decode(ids: pa.Array, values: pa.Array) -> pa.Array:
        rows = []
        for sid, value in zip(ids.to_pylist(), values.to_pylist(), strict=True):
            body = decode_avro_body(value, kinds[sid]) if sid in kinds else None
            rows.append({"ok": False} if body is None else {**schemas[sid].defaults, **dict(zip(names[sid], body, strict=True)), "ok": True})
        columns = [pa.array([r.get(name) for r in rows], pa.string() if kind == "string" else pa.int64()) for name, kind in reader]
        return pa.StructArray.from_arrays([*columns, pa.array([r["ok"] for r in rows], pa.bool_())], [*(n for n, _ in reader), "ok"])

    return decode


def decode_body(df: DataFrame, value: str, fields: Sequence[tuple[str, str]], ok: str = "body_ok",
                when: Column | None = None) -> DataFrame:
    """Add one column per Avro field of ``value``'s body, plus ``ok``.

    ``when`` masks rows that should not be decoded (their fields are null and
    ``ok`` is false).
    """
    v = F.col(value)
    masked = v if when is None else F.when(when, v)
    decoded = df.withColumn("_avro_body", body_decoder(fields)(masked))
    first = fields[0][0]
    return decoded.withColumns({
        **{name: F.col(f"_avro_body.{name}") for name, _ in fields},
        ok: F.col(f"_avro_body.{first}").isNotNull(),
    }).drop("_avro_body")


def schema_id_of(value: Column) -> Column:
    """Big-endian schema id in bytes 2-5, null when the value is shorter than 5 bytes."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned)
    return F.when(F.octet_length(value) >= 5, signed.cast("int"))


def magic_ok(value: Column) -> Column:
    return (F.octet_length(value) >= 5) & (F.hex(F.substring(value, 1, 1)) == MAGIC_HEX)
