"""Numeric client addresses from dotted text.

Two readings are offered.  ``dotted_number`` is the lenient fold used for
lookups: any run of dot-separated decimal parts, folded left to right as
``(n << 8) | part``, so ``1.2.3`` is 66051 and out-of-range parts still give a
number.  ``strict_ipv4_number`` accepts exactly four parts of one to three
digits, each at most 255, and is used where a load must reject bad addresses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOTTED = r"^[0-9]+(\.[0-9]+)*\z"
_STRICT = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def is_dotted(ip: Column) -> Column:
    """True when ``ip`` is dot-separated runs of ASCII digits."""
    return F.coalesce(ip.rlike(_DOTTED), F.lit(False))


def dotted_number(ip: Column) -> Column:
    """Lenient fold of a dotted address; null when ``ip`` is not usable."""
    parts = F.split(ip, r"\.", -1)
    folded = F.aggregate(
        parts,
        F.lit(0).cast("bigint"),
        lambda acc, part: F.shiftleft(acc, 8).bitwiseOR(part.try_cast("bigint")),
    )
    return F.when(is_dotted(ip), folded)


def strict_ipv4_number(ip: Column) -> Column:
    """``p1*2^24 + p2*2^16 + p3*2^8 + p4`` for a well-formed IPv4 address,
    else null."""
    octets = [F.regexp_extract(ip, _STRICT, i).try_cast("bigint") for i in range(1, 5)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(F.coalesce(ip.rlike(_STRICT), F.lit(False)) & in_range, number)
