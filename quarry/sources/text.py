"""Raw text inputs: one row per line, and positional delimited records.

Log and catalogue files often arrive as plain text with a fixed field order and
no header (``1::10::4::978300760``, ``a|b|1.2.3.4|...``).  ``read_lines`` keeps
every line, blank ones included; ``parse_delimited`` picks typed fields by
position with Spark's own ``split`` and casts, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ON_ERROR = ("fail", "drop", "flag")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text file(s) at ``path`` as a table with one string column ``value``."""
    return spark.read.text(path)


def _field_ok(raw: Column, type_name: str) -> Column:
    if type_name == "string":
        return raw.isNotNull()
    # Integers must be written as plain decimal digits with an optional sign.
    return raw.rlike(r"^[+-]?[0-9]+\z") & raw.try_cast(type_name).isNotNull()


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: Sequence[tuple[int, str, str]],
    on_error: str = "fail",
    column: str = "value",
) -> DataFrame:
    """Turn delimited lines into typed columns picked by position.

    ``fields`` lists ``(position, name, type)`` with zero-based positions and
    Spark SQL type names.  Positions not listed are ignored.  A line that is
    too short or holds a malformed number is a bad line: ``on_error="fail"``
    stops the job with the line in the message, ``"drop"`` leaves it out and
    ``"flag"`` keeps every line and adds a boolean ``_bad`` column so the caller
    can route bad lines to a quarantine.  Trailing empty fields count as
    missing, the way line-oriented tools split records.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    # Trailing separators carry no fields: drop them before splitting.
    trimmed = F.regexp_replace(F.col(column), f"(?:{re.escape(sep)})+$", "")
    parts = F.split(trimmed, re.escape(sep), -1)
    picked = []
    checks = []
    for position, name, type_name in fields:
        raw = F.get(parts, position)
        ok = _field_ok(raw, type_name)
        value = raw if type_name == "string" else raw.try_cast(type_name)
        picked.append(F.when(ok, value).alias(name))
        checks.append(ok)
    good = checks[0]
    for check in checks[1:]:
        good = good & check
    bad = ~good
    if on_error == "fail":
        # A filter is never pruned away, so every line is checked even when the
        # caller reads only some of the fields.
        guard = F.when(
            bad, F.raise_error(F.concat(F.lit("bad delimited line: "), F.col(column)))
        ).otherwise(F.lit(True))
        return lines.where(guard).select(*picked)
    if on_error == "drop":
        return lines.where(good).select(*picked)
    return lines.select(*picked, bad.alias("_bad"), F.col(column).alias("_line"))
