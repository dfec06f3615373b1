"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage code generation
and never leave the JVM. None depends on the session time zone: event times are UTC instants,
and days and hours are taken from the instant's epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted text form of an event time: 'YYYY-MM-DD HH:MM:SS UTC'.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"

SECONDS_PER_DAY = 86400


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """Timestamp of a tracker time string, or NULL unless it is exactly 'YYYY-MM-DD HH:MM:SS UTC'
    for a real date and time. Impossible dates such as Nov 31 or hour 24 give NULL, not an error."""
    text = col_of(c)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss z"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), parsed).cast("timestamp")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    secs = F.unix_seconds(col_of(ts))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour (0-23) of a timestamp."""
    secs = F.unix_seconds(col_of(ts))
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def illegal_price_flag(price: Column | str, null_as_zero: bool = True) -> Column:
    """1 when price <= 0, else 0. NaN gives 0; NULL gives 0, or NULL when null_as_zero is False."""
    p = col_of(price)
    flag = F.when(p <= 0, F.lit(1)).otherwise(F.lit(0))
    if null_as_zero:
        return F.when(p.isNull(), F.lit(0)).otherwise(flag).cast("int")
    return F.when(p.isNull(), F.lit(None)).otherwise(flag).cast("int")


def valid_number(c: Column | str) -> Column:
    """True for a non-NULL, non-NaN number."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def money_sum(c: Column | str) -> Column:
    """Exact sum of two-decimal amounts, ignoring NULL and NaN, as a double rounded to cents.

    Summing doubles depends on the order rows arrive in; summing decimals does not, so the
    result is the same on every run and partitioning. Amounts are rounded to cents first,
    as the shop records them."""
    x = col_of(c)
    cents = F.when(valid_number(x), x.cast("decimal(20,2)"))
    return F.sum(cents).cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def iso_week_label(d: Column | str) -> Column:
    """'YYYY-Www' from the ISO week-year and the two-digit ISO week of a date."""
    day = col_of(d)
    week_year = F.extract(F.lit("YEAROFWEEK"), day)
    return F.format_string("%04d-W%02d", week_year, F.weekofyear(day))


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col_of(d)).cast("date")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of `earlier` to the month of `later`."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def md5_prefix_key(c: Column | str, digits: int = 4) -> Column:
    """'<first digits of md5(text)>_<text>' over the decimal text of an id."""
    text = col_of(c).cast("string")
    return F.concat(F.substring(F.md5(text), 1, digits), F.lit("_"), text)
