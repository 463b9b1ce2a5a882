"""Dates that the feed writes as text, mostly in the form ``M/d/yyyy``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month 1-12 and day 1-31, with or without a leading zero, a four-digit year.
MDY_PATTERN = r"^(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01])/([0-9]{4})\z"


def is_valid_mdy(text: Column) -> Column:
    """True when ``text`` is ``M/d/yyyy`` and names a real calendar date; NULL for NULL."""
    shaped = text.rlike(MDY_PATTERN)
    month = F.regexp_extract(text, MDY_PATTERN, 1).try_cast("int")
    day = F.regexp_extract(text, MDY_PATTERN, 2).try_cast("int")
    year = F.regexp_extract(text, MDY_PATTERN, 3).try_cast("int")
    month_start = F.make_date(F.greatest(year, F.lit(1)), F.coalesce(month, F.lit(1)), F.lit(1))
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        shaped & (year >= 1) & (day <= F.dayofmonth(F.last_day(month_start))))


def feed_date(text: Column) -> Column:
    """The date that ``M/d/yyyy`` or ``yyyy-MM-dd`` text names; NULL for any other text and for dates that don't exist."""
    parts = [F.regexp_extract(text, MDY_PATTERN, i) for i in (3, 1, 2)]
    written = F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0"))
    iso = F.when(text.rlike(MDY_PATTERN), written).when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)
    return iso.try_cast("date")
