"""Column expressions for the raw time and date texts found in order records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that stand for a missing value in raw time columns.
NULL_TOKENS = ["nan", "NaN", "NAN", "null", "NULL", "Null", "None", ""]

# Last second of the year 9999; larger numbers are no order times.
MAX_EPOCH = 253_402_300_799

_EPOCH = r"^[0-9]+(\.0)?$"
_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_SLASH_MINUTES = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}$"
_SLASH_DATE = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(c) -> Column:
    """Raw order time text -> timestamp (UTC), NULL when invalid.

    Accepted: epoch seconds (digits, optionally '.0'), 'YYYY-MM-DD HH:MM:SS',
    'YYYY-MM-DD' (midnight) and 'YYYY/MM/DD HH:MM'. Null tokens, NULL and any
    other text give NULL.
    """
    s = _col(c)
    seconds = F.regexp_extract(s, r"^([0-9]+)", 1).try_cast("bigint")
    return (
        F.when(s.rlike(_EPOCH), F.timestamp_seconds(F.when(seconds <= MAX_EPOCH, seconds)))
        .when(s.rlike(_DATETIME), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(s.rlike(_DATE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
        .when(s.rlike(_SLASH_MINUTES), F.try_to_timestamp(s, F.lit("yyyy/MM/dd HH:mm")))
        .cast("timestamp")
    )


def time_invalid_reason(raw) -> Column:
    """Why a raw order time text is rejected (NULL when it parses)."""
    s = _col(raw)
    return (
        F.when(s.isNull(), F.lit("create_time is NULL"))
        .when(s.isin(NULL_TOKENS), F.lit("create_time is a null token"))
        .when(parse_order_time(s).isNull(), F.lit("create_time does not parse"))
    )


def parse_as_of(c) -> Column:
    """As-of date text ('YYYY-MM-DD', 'YYYY/MM/DD', 'YYYY-MM-DD 00:00:00') -> timestamp."""
    s = F.trim(_col(c))
    return (
        F.when(s.rlike(_DATE), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
        .when(s.rlike(_SLASH_DATE), F.try_to_timestamp(s, F.lit("yyyy/MM/dd")))
        .when(s.rlike(_DATETIME), F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))
        .cast("timestamp")
    )


def parse_birthday(c) -> Column:
    """Birthday text ('YYYY-MM-DD', 'YYYY/M/D', 'YYYYMMDD') -> date, NULL otherwise."""
    s = F.trim(_col(c))
    return (
        F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(s, F.lit("yyyy-MM-dd")))
        .when(s.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), F.try_to_timestamp(s, F.lit("yyyy/M/d")))
        .when(s.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(s, F.lit("yyyyMMdd")))
        .cast("date")
    )


def completed_years(born, as_of) -> Column:
    """Whole years from ``born`` to ``as_of``.

    One less when the as-of month-day is before the birth month-day, so a
    29 February birthday completes on 1 March in common years.
    """
    b, a = _col(born), _col(as_of)
    md_b = F.month(b) * 100 + F.dayofmonth(b)
    md_a = F.month(a) * 100 + F.dayofmonth(a)
    return (F.year(a) - F.year(b) - F.when(md_a < md_b, 1).otherwise(0)).cast("int")


def iso_weekday(c) -> Column:
    """1 = Monday .. 7 = Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def weekend_flag(weekday_col) -> Column:
    """1 for Saturday and Sunday (weekday > 5), else 0."""
    return F.when(_col(weekday_col) > 5, 1).otherwise(0).cast("int")


def gap_days(as_of, t) -> Column:
    """Whole elapsed 24-hour blocks from ``t`` to ``as_of`` (not calendar days)."""
    return F.floor((F.unix_micros(_col(as_of)) - F.unix_micros(_col(t))) / F.lit(86_400_000_000)).cast("int")
