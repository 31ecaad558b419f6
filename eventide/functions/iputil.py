"""IPv4 address checks as column expressions.

An address qualifies only when it is exactly four dot-separated decimal
numbers of 1 to 3 digits, each 0-255, with nothing else around it. IPv6,
forwarded lists, padded and malformed values never match a range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loopback and the private IPv4 ranges admitted by the gateway's allow list.
PRIVATE_RANGES = ("127.0.0.0/8", "10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")

_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(ip: Column) -> Column:
    """The address as an integer, or null when it is not a strict dotted quad."""
    parts = [F.regexp_extract(ip, _DOTTED, i).cast("bigint") for i in range(1, 5)]
    valid = ip.rlike(_DOTTED)
    for p in parts:
        valid = valid & (p <= 255)
    value = parts[0] * 16_777_216 + parts[1] * 65_536 + parts[2] * 256 + parts[3]
    return F.when(F.coalesce(valid, F.lit(False)), value)


def _cidr(cidr: str) -> tuple[int, int]:
    net, bits = cidr.split("/")
    a, b, c, d = (int(x) for x in net.split("."))
    value = (a << 24) | (b << 16) | (c << 8) | d
    mask = ((1 << 32) - 1) ^ ((1 << (32 - int(bits))) - 1)
    return value & mask, mask


def in_ranges(ip: Column, cidrs: Sequence[str] = PRIVATE_RANGES) -> Column:
    """True when ``ip`` is a strict IPv4 address inside at least one CIDR range."""
    value = ipv4_to_long(ip)
    hit = F.lit(False)
    for cidr in cidrs:
        net, mask = _cidr(cidr)
        hit = hit | (value.bitwiseAND(F.lit(mask).cast("bigint")) == F.lit(net).cast("bigint"))
    return F.coalesce(hit, F.lit(False))
