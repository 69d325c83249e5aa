"""Date and time parsing for the store's text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions._util import as_col

# Release dates: 4-digit year from 0001, then month and day of one or two digits, '/' between.
RELEASE_DATE_SHAPE = r"^(?!0000/)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"

# Invoice times: month/day/year hour:minute, no leading zeros required, 24-hour clock, year from 0001.
INVOICE_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000 )[0-9]{4} [0-9]{1,2}:[0-9]{1,2}\z"


def parse_release_date(column) -> Column:
    """Midnight (session time zone) of a ``year/month/day`` release date, else NULL.

    The shape check rejects partial dates, other formats, two-digit years,
    the year 0000 and surrounding spaces; ``try_to_date`` then rejects days
    that do not exist (``2021/2/29``). Going through a date keeps the result
    at midnight whatever the session time zone.
    """
    text = as_col(column)
    parsed = F.try_to_date(text, "y/M/d")
    return F.when(text.rlike(RELEASE_DATE_SHAPE), parsed).cast("timestamp")


def parse_invoice_time(column) -> Column:
    """The moment written as ``month/day/year hour:minute``, else NULL.

    ISO text, blanks, impossible days and hours past 23 give NULL.
    """
    text = as_col(column)
    parsed = F.try_to_timestamp(text, F.lit("M/d/y H:m"))
    return F.when(text.rlike(INVOICE_TIME_SHAPE), parsed)
