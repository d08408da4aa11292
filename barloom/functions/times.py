"""SQL expressions for timestamps, UTC dates, periods and time zones."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cache

from pyspark.sql import SparkSession

DAY_SECONDS = 86_400
DAY_MICROS = DAY_SECONDS * 1_000_000

TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)?)?\z"
)
DATE_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d?\z"
PERIOD_PATTERN = r"(0*[1-9][0-9]*)(d|wk|mo|y)"

# Sentinels for unbounded ranges. Period subtraction is clamped to MIN_TIMESTAMP.
MIN_TIMESTAMP = "TIMESTAMP_LTZ '0001-01-02 00:00:00Z'"
MAX_TIMESTAMP = "TIMESTAMP_LTZ '9999-12-31 23:59:59.999999Z'"
_MAX_YEARS = 10_000

# IANA names missing from Java's zone list, mapped to their canonical zones.
TIMEZONE_ALIASES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal. Naive datetimes are treated as UTC."""
    return f"TIMESTAMP_LTZ '{dt.replace(tzinfo=dt.tzinfo or UTC).isoformat()}'"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {DAY_SECONDS})))"


def utc_midnight(date: str) -> str:
    """Return the timestamp of midnight UTC at the start of a date."""
    return f"timestamp_seconds(unix_date({date}) * {DAY_SECONDS}L)"


def add_micros(timestamp: str, micros: str | int) -> str:
    """Add a number of microseconds to a timestamp."""
    return f"timestamp_micros(unix_micros({timestamp}) + {micros})"


def parse_timestamp(text: str) -> str:
    """Parse ``2025-03-07``, optionally followed by ``[ T]14:30:00`` and then ``Z`` or ``-05:00``.

    The time defaults to midnight and the zone to UTC. Other formats and invalid timestamps return null.
    """
    default_suffix = (
        f"CASE length({text}) WHEN 10 THEN ' 00:00:00Z' WHEN 19 THEN 'Z' ELSE '' END"
    )
    return f"IF({text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast(concat({text}, {default_suffix}) AS TIMESTAMP_LTZ), NULL)"


def parse_date(text: str) -> str:
    """Parse ``2025-03-07`` or ``2025-3-7``. Other formats and invalid dates return null."""
    return f"IF({text} RLIKE r'{DATE_PATTERN}', try_cast({text} AS DATE), NULL)"


def is_period(text: str) -> str:
    """Check whether a string is a positive number of days, weeks, months or years, such as ``730d`` or ``6mo``."""
    return rf"{text} RLIKE r'^{PERIOD_PATTERN}\z'"


def subtract_period(timestamp: str, period: str) -> str:
    """Subtract a period from a timestamp. Months and years use calendar arithmetic, clamped to the end of the month."""
    count = f"try_cast(regexp_extract({period}, '{PERIOD_PATTERN}', 1) AS DOUBLE)"
    date = utc_date(timestamp)

    def months_to_days(months: str) -> str:
        return f"datediff({date}, add_months({date}, -int(least({months}, {12 * _MAX_YEARS}))))"

    days = f"""CASE regexp_extract({period}, '{PERIOD_PATTERN}', 2)
        WHEN 'd' THEN {count} WHEN 'wk' THEN 7 * {count}
        WHEN 'mo' THEN {months_to_days(count)} ELSE {months_to_days(f"12 * {count}")} END"""
    shifted = add_micros(
        timestamp, f"-bigint(least({days}, {366 * _MAX_YEARS})) * {DAY_MICROS}"
    )
    return f"greatest({shifted}, {MIN_TIMESTAMP})"


def local_time(timestamp: str, zone: str) -> str:
    """Convert a timestamp to wall-clock time in an IANA time zone."""
    alias_cases = " ".join(
        f"WHEN '{alias}' THEN '{target}'" for alias, target in TIMEZONE_ALIASES.items()
    )
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return (
        f"convert_timezone('UTC', CASE {zone} {alias_cases} ELSE {zone} END, {utc_ntz})"
    )


def local_to_timestamp(local_ntz: str, zone: str) -> str:
    """Convert a wall-clock time (``TIMESTAMP_NTZ``) in the given time zone to a timestamp."""
    utc_ntz = f"convert_timezone({zone}, 'UTC', {local_ntz})"
    return f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {utc_ntz}))"


@cache
def zone_names(spark: SparkSession) -> tuple[str, ...]:
    """Return the IANA time zone names supported by this Spark installation."""
    (zone_ids,) = spark.sql(
        "SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')"
    ).first()
    names = {
        name
        for name in zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    }
    return tuple(sorted(names | TIMEZONE_ALIASES.keys()))
