"""UTC time arithmetic and strict parsing, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
SECOND_PATTERN = DATE_PATTERN + r"T\d\d:\d\d:\d\d"
ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def as_utc(moment: datetime | date | str) -> datetime:
    """Convert a datetime, date or ISO string to a UTC datetime. Naive values are treated as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def from_micros(micros: int | None) -> datetime | None:
    """Convert a ``unix_micros`` value to a UTC datetime."""
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def instant(moment: datetime | date | str) -> str:
    """Return a constant SQL timestamp expression for ``moment``."""
    return (
        f"timestamp_micros({(as_utc(moment) - _EPOCH) // timedelta(microseconds=1)}L)"
    )


def time_bucket(ts: str, hours: int) -> str:
    """Return the index of the ``hours``-wide bucket containing ``ts``, counted from the Unix epoch."""
    return f"floor(unix_seconds({ts}) / {hours * HOUR_SECONDS})"


def epoch_hour(ts: str) -> str:
    return time_bucket(ts, 1)


def hour_start(ts: str) -> str:
    return f"timestamp_seconds({epoch_hour(ts)} * {HOUR_SECONDS})"


def hour_of_day(ts: str) -> str:
    return f"int(pmod({epoch_hour(ts)}, 24))"


def utc_date(ts: str) -> str:
    return f"date_from_unix_date(int({time_bucket(ts, 24)}))"


def plus_hours(ts: str, hours: int) -> str:
    """Add elapsed hours; an interval literal would follow the session's daylight saving time instead."""
    return f"timestamp_micros(unix_micros({ts}) + {hours * HOUR_MICROS}L)"


def regex_full_match(text: str, pattern: str) -> str:
    """Return a predicate that checks whether the entire string matches a regular expression."""
    return rf"({text} RLIKE r'\A{pattern}\z')"


def with_seconds(text: str) -> str:
    """Add ':00' seconds to a minute-precision ISO timestamp. Spark accepts a time zone only after seconds."""
    insert_pos = len("2025-01-31T23:59") + 1
    return f"if(substring({text}, {insert_pos}, 1) IN (':', '.'), {text}, overlay({text}, ':00', {insert_pos}, 0))"


def parse_zoned(text: str, pattern: str = SECOND_PATTERN) -> str:
    """Parse an ISO timestamp matching ``pattern`` followed by a time zone; return null for other input."""
    return f"CASE WHEN {regex_full_match(text, pattern + ZONE_PATTERN)} THEN try_cast({text} AS timestamp) END"


def parse_zoneless(text: str, pattern: str = SECOND_PATTERN) -> str:
    """Parse an ISO timestamp matching ``pattern`` as UTC; return null for other input."""
    return f"CASE WHEN {regex_full_match(text, pattern)} THEN try_cast(concat({text}, 'Z') AS timestamp) END"


def parse_instant(text: str, pattern: str = SECOND_PATTERN) -> str:
    """Parse an ISO timestamp matching ``pattern``, with an optional time zone."""
    return f"coalesce({parse_zoned(text, pattern)}, {parse_zoneless(text, pattern)})"


def parse_date(text: str) -> str:
    """Parse YYYY-MM-DD or M/D/YYYY; return null for other formats and invalid dates."""
    month, day, year = (f"split_part({text}, '/', {part})" for part in (1, 2, 3))
    is_us_format = regex_full_match(text, r"\d\d?/\d\d?/\d{4}")
    return f"""try_cast(CASE WHEN {regex_full_match(text, DATE_PATTERN)} THEN {text}
                             WHEN {is_us_format} THEN concat_ws('-', {year}, {month}, {day}) END AS date)"""
