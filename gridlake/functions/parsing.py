"""Column expressions that turn the feeds' raw strings into typed values.

Every function here takes and returns a ``Column`` built only from Spark's
built-in functions, so it stays inside whole-stage code generation and never
raises on dirty input: values that cannot be read become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the time fields as the feeds send them.
FORECAST_TIME_FORMAT = "dd/MM/yyyy HH:mm"
DELIVERY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
ENTRY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Decimal type used to read money and volume text exactly; sums stay exact
# whatever the row order, and are turned into double only at the end.
EXACT_DECIMAL = "decimal(38,12)"

# A delivery time: ISO date and time, a space allowed for the 'T', and an
# optional trailing 'Z' for UTC.
_DELIVERY_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})Z?$"
_ENTRY_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}\.\d{3})$"
# A plain decimal number, optionally signed, optionally with an exponent.
_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: str | Column) -> Column:
    """Delete every character outside 0-9 and read the rest as a double.

    Sign and decimal point are removed too, so '-12.5' reads as 125 and
    '1,300' as 1300; an empty remainder is NULL.
    """
    stripped = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(stripped != "", stripped).try_cast("double")


def signed_number(c: str | Column) -> Column:
    """Keep only digits, '-' and '.', then read a double; junk gives NULL.

    '-12.5' reads as -12.5, '1,300' as 1300 and '1300 MW' as 1300.
    """
    kept = F.regexp_replace(_col(c), "[^0-9.\\-]", "")
    valid = kept.rlike(r"^-?(\d+\.?\d*|\.\d+)$")
    return F.when(valid, kept.try_cast("double"))


def truncated_number(c: str | Column) -> Column:
    """Read a number and cut it toward zero to a whole double ('82.7' -> 82).

    Non-numbers such as '84MW' give NULL.
    """
    text = F.trim(_col(c))
    value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("double")


def decimal_text(c: str | Column) -> Column:
    """Read a decimal number, surrounding spaces allowed; otherwise NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(EXACT_DECIMAL))


def truncate_to_long(c: str | Column) -> Column:
    """Cut a decimal toward zero to a whole number (bigint)."""
    return _col(c).try_cast("bigint")


def forecast_time(c: str | Column) -> Column:
    """Parse 'dd/MM/yyyy HH:mm' strictly as a UTC timestamp; else NULL."""
    return F.try_to_timestamp(_col(c), F.lit(FORECAST_TIME_FORMAT))


def delivery_time(c: str | Column) -> Column:
    """Parse 'yyyy-MM-ddTHH:mm:ss' (space for 'T' and a trailing 'Z' allowed)."""
    text = _col(c)
    canonical = F.regexp_replace(text, _DELIVERY_PATTERN, "$1T$2")
    return F.when(text.rlike(_DELIVERY_PATTERN), F.try_to_timestamp(canonical, F.lit(DELIVERY_TIME_FORMAT)))


def entry_time(c: str | Column) -> Column:
    """Parse an order entry time 'yyyy-MM-ddTHH:mm:ss.SSS'; else NULL."""
    text = _col(c)
    canonical = F.regexp_replace(text, _ENTRY_PATTERN, "$1T$2")
    return F.when(text.rlike(_ENTRY_PATTERN), F.try_to_timestamp(canonical, F.lit(ENTRY_TIME_FORMAT)))


def efa_block(ts: str | Column) -> Column:
    """EFA block of a time's hour: 23-02 is 1, 03-06 is 2, ... 19-22 is 6."""
    return (F.floor(F.pmod(F.hour(_col(ts)) + 1, F.lit(24)) / 4) + 1).cast("int")


def day_key(ts: str | Column) -> Column:
    """UTC calendar day as 'yyyy-MM-dd'."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def iso_week(ts: str | Column) -> Column:
    """ISO week number 1-53; weeks start on Monday."""
    return F.weekofyear(_col(ts)).cast("int")


def iso_year(ts: str | Column) -> Column:
    """ISO week-based year, so 30 December 2024 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), _col(ts)).cast("int")


def member_key(c: str | Column) -> Column:
    """Trading member as a key: surrounding spaces removed, lower case."""
    return F.lower(F.trim(_col(c)))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts).cast("timestamp"))

