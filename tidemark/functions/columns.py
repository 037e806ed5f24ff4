"""Column builders for form-field repair, keys and retrieval scheduling.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
None of them names a survey column: callers pass the columns.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, TimestampNTZType

ColumnOrName = Column | str

# Days from the anchor date to the planned retrieval, used by every family.
RETRIEVAL_INTERVAL_DAYS = 180

# Right-closed urgency bins over days until retrieval: (-inf, 1] -> 6,
# (1, 7] -> 5, (7, 14] -> 4, (14, 21] -> 3, (21, 28] -> 2, (28, inf) -> 1.
URGENCY_EDGES = (1, 7, 14, 21, 28)
URGENCY_LABELS = (6, 5, 4, 3, 2, 1)

EARTH_RADIUS_KM = 6371.0

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: datetime | str) -> Column:
    """A zone-less timestamp literal."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text).cast(TimestampNTZType())


def as_of_column(as_of: datetime | str | None) -> Column:
    """The run instant: the given literal, or the session's local clock."""
    return F.localtimestamp() if as_of is None else ntz_literal(as_of)


# Follows the text of an id that is not a UUID, so that no such id is 16 bytes long.
_NOT_A_UUID = bytes(17)


def packed_id(column: ColumnOrName) -> Column:
    """A text id in few bytes, for rows that are shuffled by it.

    A lower-case UUID takes 16 bytes instead of 36 characters. Any other text
    is kept as it is, so different ids stay different; NULL stays NULL.
    """
    text = _col(column)
    is_uuid = text.rlike(r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z")
    return F.when(is_uuid, F.unhex(F.translate(text, "-", ""))).otherwise(
        F.concat(text.cast("binary"), F.lit(_NOT_A_UUID))
    )


def unpacked_id(column: ColumnOrName) -> Column:
    """The text that :func:`packed_id` was given."""
    packed = _col(column)
    digits = F.lower(F.hex(packed))
    groups = [F.substring(digits, at, length) for at, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    text = F.substring(packed, F.lit(1), F.octet_length(packed) - len(_NOT_A_UUID)).cast("string")
    return F.when(F.octet_length(packed) == 16, F.concat_ws("-", *groups)).otherwise(text)


def composite_key(*parts: ColumnOrName, sep: str = "_") -> Column:
    """Join text parts with ``sep``; any NULL part makes the key NULL.

    ``concat`` (not ``concat_ws``, which skips NULLs) keeps the NULL rule.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(part))
    return F.concat(*pieces)


def split_token(c: ColumnOrName, index: int, sep: str = "_") -> Column:
    """Token ``index`` (0-based) of ``c`` split on ``sep``; NULL when absent."""
    return F.get(F.split(_col(c), re.escape(sep)), index)


def replace_sentinel(c: ColumnOrName, sentinel: str, other: ColumnOrName) -> Column:
    """Where ``c`` equals ``sentinel`` exactly, take ``other`` (even NULL)."""
    return F.when(_col(c) == F.lit(sentinel), _col(other)).otherwise(_col(c))


def fill_from_fallback(c: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Where ``c`` is NULL, take ``fallback``; empty strings are kept."""
    return F.coalesce(_col(c), _col(fallback))


def override_on_flag(
    target: ColumnOrName, flag: ColumnOrName, value: ColumnOrName, flag_value: str = "yes"
) -> Column:
    """Where ``flag`` equals ``flag_value`` exactly, take ``value`` (even NULL)."""
    return F.when(_col(flag) == F.lit(flag_value), _col(value)).otherwise(_col(target))


def add_days(ts: ColumnOrName, days: int | float) -> Column:
    """``ts`` plus ``days`` days of 24 hours; whole days keep the time of day."""
    return _col(ts) + F.lit(timedelta(days=days))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Signed fractional days from ``start`` to ``end``, to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return (micros / F.lit(float(MICROS_PER_DAY))).cast(DoubleType())


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return (micros / F.lit(float(MICROS_PER_HOUR))).cast(DoubleType())


def nan_to_null(x: ColumnOrName) -> Column:
    return F.nanvl(_col(x), F.lit(None).cast(DoubleType()))


def bin_right_closed(
    x: ColumnOrName, edges: Sequence[float], labels: Sequence[int]
) -> Column:
    """Label ``x`` by right-closed bins ``(-inf, e0], (e0, e1], ..., (en, inf)``.

    ``labels`` has one more entry than ``edges``. NULL and NaN give NULL; the
    chain ends with an explicit ``> last edge`` test instead of ``otherwise``
    so that a missing value never falls into the last bin.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    v = nan_to_null(x)
    expr = None
    for edge, label in zip(edges, labels):
        cond = v <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(v > F.lit(edges[-1]), F.lit(labels[-1]))
    return expr.cast(IntegerType())


def urgency_class(days: ColumnOrName) -> Column:
    """Published urgency class, 6 (due or overdue) down to 1 (distant)."""
    return bin_right_closed(days, URGENCY_EDGES, URGENCY_LABELS)


def classify_by_rules(rules: Sequence[tuple[Column, int]]) -> Column:
    """Apply ``(mask, label)`` rules in order, later matches overwriting.

    A row no rule matches (a NULL mask is no match) gets NULL. Implemented as
    one CASE with the rules reversed, so the last matching rule wins.
    """
    expr = None
    for mask, label in reversed(list(rules)):
        expr = F.when(mask, F.lit(label)) if expr is None else expr.when(mask, F.lit(label))
    return expr.cast(IntegerType())


def rules_as_written(d: Column) -> list[tuple[Column, int]]:
    """The experimental rule list exactly as first written, OR where AND was meant."""
    return [
        (d >= 28, 1),
        ((d < 21) | (d >= 14), 3),
        ((d < 14) | (d >= 7), 4),
        ((d < 7) | (d >= 1), 5),
        (d < 1, 6),
    ]


def rules_intended(d: Column) -> list[tuple[Column, int]]:
    """The same rule list as intended: left-closed weekly bins."""
    return [
        (d >= 28, 1),
        ((d < 28) & (d >= 21), 2),
        ((d < 21) & (d >= 14), 3),
        ((d < 14) & (d >= 7), 4),
        ((d < 7) & (d >= 1), 5),
        (d < 1, 6),
    ]


def schedule_columns(
    anchor: ColumnOrName,
    as_of: datetime | str | None,
    interval_days: int = RETRIEVAL_INTERVAL_DAYS,
) -> dict[str, Column]:
    """``retrieval_date``, ``days_retrieval`` and ``Retrieval_Clas`` for an anchor."""
    retrieval = add_days(anchor, interval_days)
    days = days_between(as_of_column(as_of), retrieval)
    return {
        "retrieval_date": retrieval,
        "days_retrieval": days,
        "Retrieval_Clas": urgency_class(days),
    }


def clean_serial(c: ColumnOrName) -> Column:
    """Logger serial text with one trailing ``.0`` removed; NULL when empty.

    Serials exported from a numeric column carry ``.0``; ``20110882.0`` and
    ``20110882`` are the same logger.
    """
    v = _col(c)
    stripped = F.when(v.endswith(".0"), v.substr(F.lit(1), F.length(v) - 2)).otherwise(v)
    return F.when(stripped == F.lit(""), F.lit(None)).otherwise(stripped)


def month_start(ts: ColumnOrName) -> Column:
    """First day (date) of the month holding ``ts``."""
    return F.trunc(_col(ts).cast("date"), "month")


def week_start(ts: ColumnOrName) -> Column:
    """Monday (date) of the week holding ``ts``."""
    return F.trunc(_col(ts).cast("date"), "week")


def visit_kind(c: ColumnOrName) -> Column:
    """A visit's kind without surrounding spaces, with A-Z read as a-z."""
    return F.translate(F.trim(_col(c)), string.ascii_uppercase, string.ascii_lowercase)


def great_circle_km(lat_1: ColumnOrName, lon_1: ColumnOrName, lat_2: ColumnOrName, lon_2: ColumnOrName) -> Column:
    """Distance of two positions in degrees on a sphere of ``EARTH_RADIUS_KM``."""
    a, b, c, d = (F.radians(_col(x)) for x in (lat_1, lon_1, lat_2, lon_2))
    half = F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def valid_position(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Both coordinates present and within their ranges; NaN is not."""
    return F.coalesce(_col(lat).between(-90, 90) & _col(lon).between(-180, 180), F.lit(False))
