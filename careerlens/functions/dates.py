"""Parsing of the posting ``date`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by THH:mm:ss and a dot with 1 to 7 fraction digits.
POSTING_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,7}))?)?\z"


def parse_posting_date(text: Column) -> Column:
    """The posting date as a zone-less timestamp, or null when it is not a real calendar time.

    Accepts ``yyyy-MM-dd`` and ``yyyy-MM-ddTHH:mm:ss[.f]`` with one to seven fraction digits;
    the fraction is cut to microseconds.  Month 13, February 30, hour 24 or second 60 give
    null, as do ``''`` and any other text.
    """
    matches = text.rlike(POSTING_DATE_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(text, POSTING_DATE_PATTERN, i)

    has_time = part(4) != F.lit("")
    hour = F.when(has_time, part(5).try_cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, part(6).try_cast("int")).otherwise(F.lit(0))
    whole_seconds = F.when(has_time, part(7).try_cast("int")).otherwise(F.lit(0))
    micros = F.rpad(F.substring(part(9), 1, 6), 6, "0").try_cast("int")
    seconds = (whole_seconds * F.lit(1_000_000) + micros).cast("decimal(14,0)") / F.lit(1_000_000)
    year = part(1).try_cast("int")
    stamp = F.try_make_timestamp_ntz(
        year, part(2).try_cast("int"), part(3).try_cast("int"), hour, minute,
        seconds.cast("decimal(8,6)"),
    )
    valid = matches & (whole_seconds < 60) & (year > 0)
    return F.when(valid, stamp)
