"""Derived columns of the billing system: keys, addresses, masks, dates, codes.

The billing system stores blank-padded text and dates as integer parts.  These
expressions decode them the way the billing system's own reports do, but
return null where it would have produced an impossible value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assetrecon.functions.conform import blank_to_null, whole_second_timestamp


def _div(a: Column, b: int) -> Column:
    """Integer division truncating toward zero, as the billing database does."""
    return ((a - a % F.lit(b)) / F.lit(b)).cast(T.LongType())


def right_digits(c: Column, width: int) -> Column:
    """The last ``width`` characters of the number's text, left-padded with zeros.

    Unlike ``lpad``, which keeps the leftmost characters of a long value, this
    keeps the rightmost ones: 1234567890 at width 9 is 234567890.
    """
    return F.right(F.concat(F.lit("0" * width), c.cast(T.StringType())), F.lit(width))


def service_id(location_id: Column, service_type: Column, seq_no: Column) -> Column:
    """``LLLLLLLLL-<service>-SSSSS``; null when any part is null."""
    return F.concat(
        right_digits(location_id, 9), F.lit("-"), F.trim(service_type), F.lit("-"), right_digits(seq_no, 5)
    )


def inventory_service_id(location_id: Column, service_type: Column, seq_no: Column) -> Column:
    """The service id, but null for warehouse stock at location 0."""
    return F.when(location_id != 0, service_id(location_id, service_type, seq_no))


def joined_address(parts: Sequence[Column]) -> Column:
    """Trimmed parts joined by single blanks, blank and null parts skipped.

    Inner blanks of a part stay; no non-blank part at all gives null.
    """
    return blank_to_null(F.concat_ws(" ", *(blank_to_null(F.trim(p)) for p in parts)))


def masked(c: Column, keep: int = 5) -> Column:
    """Five X characters and the last ``keep`` characters of the trimmed value."""
    return F.concat(F.lit("XXXXX"), F.right(F.trim(c), F.lit(keep)))


def century_year(cc: Column, yy: Column) -> Column:
    """Year from a century flag and a two-digit year: 1900 + 100*cc + yy."""
    return F.lit(1900) + F.lit(100) * cc + yy


def century_timestamp(cc: Column, yy: Column, mm: Column, dd: Column) -> Column:
    """Midnight of a century-flag date; null unless month 1-12 and the day exists."""
    return F.when(
        (mm >= 1) & (mm <= 12) & (dd > 0),
        whole_second_timestamp(century_year(cc, yy), mm, dd, F.lit(0), F.lit(0), F.lit(0)),
    )


def century_date(cc: Column, yy: Column, mm: Column, dd: Column) -> Column:
    """As :func:`century_timestamp`, typed as a date."""
    return F.to_date(century_timestamp(cc, yy, mm, dd))


def packed_purchase_timestamp(packed: Column) -> Column:
    """Purchase date from the last six digits as YYMMDD in year 2000 + YY.

    The century flag is ignored, so 991231 is 2099-12-31; 0 and impossible
    dates are null.
    """
    six = packed % 1000000
    yy = _div(six, 10000) % 100
    mm = _div(six, 100) % 100
    dd = six % 100
    return F.when(
        (packed != 0) & (mm >= 1) & (mm <= 12) & (dd > 0),
        whole_second_timestamp(F.lit(2000) + yy, mm, dd, F.lit(0), F.lit(0), F.lit(0)),
    )


def _quirky_seconds(t: Column) -> Column:
    """Packed clocks 60 to 99 are plain seconds past 00:01:00 in the billing system."""
    return (t >= 60) & (t <= 99)


def event_clock_parts(packed_time: Column) -> tuple[Column, Column, Column]:
    """(hour, minute, second) of a packed clock, honouring the 60-99 quirk."""
    t = packed_time.cast(T.LongType())
    quirk = _quirky_seconds(t)
    hour = F.when(quirk, F.lit(0)).otherwise(_div(t, 10000))
    minute = F.when(quirk, F.lit(1)).otherwise(_div(t, 100) % 100)
    second = F.when(quirk, t - 60).otherwise(t % 100)
    return hour, minute, second


def event_timestamp_from_parts(cc: Column, yy: Column, mm: Column, dd: Column, packed_time: Column) -> Column:
    """Event timestamp; null when the date is null or the clock is impossible."""
    hour, minute, second = event_clock_parts(packed_time)
    return F.when(
        (mm >= 1) & (mm <= 12) & (dd > 0) & hour.between(0, 23) & minute.between(0, 59),
        whole_second_timestamp(century_year(cc, yy), mm, dd, hour, minute, second),
    )


def two_digits(c: Column) -> Column:
    """Rightmost two characters of the value, left-padded with zeros."""
    return right_digits(c, 2)


def event_key(cc: Column, yy: Column, mm: Column, dd: Column, packed_time: Column, event_type: Column) -> Column:
    """The billing system's sortable text key of an install or removal event.

    ``YYYY-MM-DD HH:MM:SS T`` with the type letter last, so at the same clock
    an install (S) sorts after a removal (O).  Clocks 60 to 99 are written as
    ``00:01:SS`` without the letter, so such an install and removal tie.
    Undated events (month outside 1-12 or day not positive) get a null key;
    impossible days such as 31 April still get one.
    """
    t = packed_time.cast(T.LongType())
    date_text = F.when(
        (mm >= 1) & (mm <= 12) & (dd > 0),
        F.concat(century_year(cc, yy).cast(T.StringType()), F.lit("-"), two_digits(mm), F.lit("-"), two_digits(dd)),
    )
    clock_text = F.when(_quirky_seconds(t), F.concat(F.lit("00:01:"), two_digits(t % 60))).otherwise(
        F.concat(
            two_digits(_div(t, 10000)),
            F.lit(":"),
            two_digits(_div(t, 100) % 100),
            F.lit(":"),
            two_digits(t % 100),
            F.lit(" "),
            event_type,
        )
    )
    return F.concat(date_text, F.lit(" "), clock_text)


_KEY_CLOCK = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def key_timestamp(key: Column) -> Column:
    """The first 19 characters of an event key as a timestamp, null if impossible."""
    head = F.substring(key, 1, 19)
    parts = [F.regexp_extract(head, _KEY_CLOCK, i).try_cast(T.IntegerType()) for i in range(1, 7)]
    return F.when(head.rlike(_KEY_CLOCK), whole_second_timestamp(*parts))


def meter_status_name(status: Column) -> Column:
    """``PURGED`` for a trimmed status of ``P``, otherwise ``ACTIVE`` (null included)."""
    return F.when(F.trim(status) == "P", F.lit("PURGED")).otherwise(F.lit("ACTIVE"))


def event_type_name(event_type: Column) -> Column:
    """``INSTALL`` for S, ``REMOVE`` for O, otherwise null."""
    return F.when(event_type == "S", F.lit("INSTALL")).when(event_type == "O", F.lit("REMOVE"))


def trimmed_text(c: Column) -> Column:
    """Leading and trailing blanks removed; '' becomes null."""
    return blank_to_null(F.trim(c))
