"""Date and time parsing for text in several layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import col_of

# Layouts found in the product feed's timestamp text, tried in this order.
FEED_TIME_FORMATS = ("M/d/yyyy h:mm:ss a", "MMM d, yyyy", "MMMM d yyyy", "yyyy-MM-dd")


def parse_local_time(c, fmt: str) -> Column:
    """Text read with one pattern as a zone-less timestamp; null when it does not fit.

    The text is read as UTC and counted from the epoch, so no clock change of the
    session's time zone can move it.
    """
    read = F.try_to_timestamp(F.concat(col_of(c), F.lit(" +00:00")), F.lit(f"{fmt} xxx"))
    seconds = (F.unix_micros(read).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def parse_first_format(c, formats=FEED_TIME_FORMATS) -> Column:
    """Text read with the first pattern that fits the whole text; null if none does."""
    return F.coalesce(*[parse_local_time(c, f) for f in formats])


def iso_date_text(ts) -> Column:
    return F.date_format(col_of(ts), "yyyy-MM-dd")
