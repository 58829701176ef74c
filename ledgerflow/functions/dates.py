"""Date and time expressions of the export.

Issue dates arrive as day-month-year text, with or without zero padding, and
reception times as ISO text.  Parsing is strict: anything that is not a real
calendar date or time written in the expected layout becomes null, so callers
decide whether a null is fatal (ingestion) or counted (profiling).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# D-M-YYYY with one- or two-digit day and month and a four-digit year other than 0000.
ISSUE_DATE_LAYOUT = r"^[0-9]{1,2}-[0-9]{1,2}-(?!0000)[0-9]{4}$"
ISSUE_DATE_FORMAT = "d-M-yyyy"
# Reception time written exactly as yyyy-MM-ddTHH:mm:ss.
RECEPTION_TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_issue_date(text: Column) -> Column:
    """Issue date text to a date; null unless it is D-M-YYYY naming a real day."""
    return F.when(text.rlike(ISSUE_DATE_LAYOUT), F.try_to_date(text, ISSUE_DATE_FORMAT))


def parse_reception_time(text: Column) -> Column:
    """Reception time text, read as UTC, to a timestamp; null unless exactly yyyy-MM-ddTHH:mm:ss."""
    with_offset = F.concat(text, F.lit("+00:00"))
    return F.when(
        text.rlike(RECEPTION_TIME_LAYOUT),
        F.try_to_timestamp(with_offset, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def month_start(day: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(day, "month")


def utc_iso_text(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-ddTHH:mm:ss+00:00' in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(ts)
    days = F.floor(seconds / F.lit(86400)).cast("int")
    second_of_day = seconds - days.cast("long") * 86400
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        ((second_of_day % 3600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    )
    day_text = F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")
    return F.when(ts.isNotNull(), F.concat(day_text, F.lit("T"), clock, F.lit("+00:00")))
