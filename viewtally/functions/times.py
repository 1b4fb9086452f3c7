"""UTC date and time helpers that use epoch arithmetic, so results do not depend on the session time zone.

Arguments named ``value``, ``ms`` and ``timestamp`` are column names or SQL expressions.
"""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and the last millisecond of the years 1 to 9999.
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

MAX_FILTER_RANGES = 32


def _floor_sql(value: str, step: int) -> str:
    return f"(({value}) - pmod({value}, {step}))"


def floor_to_multiple(value: str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values round toward negative infinity."""
    return F.expr(_floor_sql(value, step))


def slot(value: str, step: int) -> Column:
    """Return the zero-based index of the bucket of width ``step`` that contains ``value``."""
    return F.expr(f"{_floor_sql(value, step)} div {step}")


def period_start(timestamp: str, length_ms: int) -> Column:
    """Return the start of the epoch-aligned period that contains the timestamp."""
    return F.expr(
        f"timestamp_millis({_floor_sql(f'unix_millis({timestamp})', length_ms)})"
    )


def utc_day(timestamp: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int({_floor_sql(f'unix_millis({timestamp})', DAY_MS)} div {DAY_MS}))"
    )


def utc_hour_of_day(timestamp: str) -> Column:
    return F.expr(f"int(pmod(unix_millis({timestamp}), {DAY_MS}) div {HOUR_MS})")


def is_valid_epoch_ms(ms: str) -> Column:
    """Check whether epoch milliseconds are within the supported timestamp range (years 1 to 9999)."""
    return F.expr(f"{ms} BETWEEN {MIN_TIMESTAMP_MS} AND {MAX_TIMESTAMP_MS}")


def as_utc(moment: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates map to midnight, and naive datetimes are treated as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def epoch_ms(moment: date | datetime) -> int:
    return (as_utc(moment) - EPOCH) // timedelta(milliseconds=1)


def at(moment: date | datetime) -> Column:
    """Convert a date or datetime to a timestamp literal."""
    return F.timestamp_micros(
        F.lit((as_utc(moment) - EPOCH) // timedelta(microseconds=1))
    )


def within_days(timestamp: str, first_day: date, last_day: date) -> Column:
    """Check whether the timestamp is within an inclusive range of UTC days. Supports data skipping."""
    return _in_ranges(
        timestamp,
        [(epoch_ms(first_day), epoch_ms(last_day) + DAY_MS)],
        "timestamp_millis({})",
    )


def day_pruning_filter(timestamp: str, days: Iterable[date]) -> Column:
    """Build a data-skipping filter for the given UTC days. It also matches other days if there are too many gaps."""
    return period_pruning_filter(timestamp, map(epoch_ms, days), DAY_MS)


def period_pruning_filter(
    timestamp: str, starts_ms: Iterable[int], length_ms: int
) -> Column:
    """Like ``day_pruning_filter``, for periods of any length."""
    return _in_ranges(
        timestamp, _covering_ranges(starts_ms, length_ms), "timestamp_millis({})"
    )


def period_pruning_filter_ms(
    ms: str, starts_ms: Iterable[int], length_ms: int
) -> Column:
    """Like ``period_pruning_filter``, for a column of epoch milliseconds."""
    return _in_ranges(ms, _covering_ranges(starts_ms, length_ms), "{}L")


def _covering_ranges(starts: Iterable[int], length: int) -> list[tuple[int, int]]:
    """Merge the periods into at most ``MAX_FILTER_RANGES`` covering ranges, splitting at the widest gaps."""
    if not (starts := sorted(starts)):
        return []
    gaps = [
        (start + length, next_start)
        for start, next_start in pairwise(starts)
        if next_start > start + length
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_FILTER_RANGES - 1]
    bounds = [
        starts[0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        starts[-1] + length,
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _in_ranges(value: str, ranges: Iterable[tuple[int, int]], template: str) -> Column:
    predicates = (
        f"{value} >= {template.format(start)} AND {value} < {template.format(end)}"
        for start, end in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")
