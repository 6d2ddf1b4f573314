"""Splitting time-ordered activity into sessions at long pauses.

Events less than one gap apart belong together, so all events of a key within one
slot of time as long as the gap are always in one session.  Events are therefore
first reduced to one row per key and slot, which combines on the map side, and only
those rows are put in order per key.  A key that sends a third of all events then
costs one row per slot, however many events it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def time_slot(at: Column, seconds: int) -> Column:
    """Start of the slot of ``seconds`` that holds ``at``, in microseconds."""
    micros = F.unix_micros(at)
    return micros - F.pmod(micros, F.lit(seconds * MICROS))


def with_session_start(
    slots: DataFrame, key: Sequence[str], slot: str, first: str, last: str, gap_seconds: int, name: str = "started_at"
) -> DataFrame:
    """Add ``name``, the time of the first event of the session that a row is in.

    ``slots`` holds activity reduced to slots no longer than the gap: the number
    ``slot`` grows with time, and ``first`` and ``last`` are the times of a row's
    first and last event.  A key may have several rows per slot.  A session begins
    with a key's first event and after every pause of ``gap_seconds`` or more.
    Sessions found earlier may be rows too, when ``slot`` is the time a row starts.
    """
    in_order = Window.partitionBy(*key).orderBy(slot)
    first_here = F.min(first).over(in_order.rangeBetween(0, 0))
    last_before = F.max(last).over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros(first_here) - F.unix_micros(last_before)
    begins = last_before.isNull() | (pause >= gap_seconds * MICROS)
    return (
        slots.withColumn("_begins", F.when(begins, first_here))
        .withColumn(name, F.max("_begins").over(in_order.rangeBetween(Window.unboundedPreceding, 0)))
        .drop("_begins")
    )
