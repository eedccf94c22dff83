"""Timestamp parsing for exported records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's own timestamp text: date, one space, time, one space, "UTC".
EXPORT_TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"


def parse_export_timestamp(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS UTC`` into a UTC instant, else null.

    The shape is checked first, so ISO forms, date-only text and other zones
    give null; the strict datetime parser then rejects impossible calendar
    values such as February 30 or hour 24.  The zone is parsed from the text,
    so the result does not depend on the session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(
        text.rlike(EXPORT_TIMESTAMP_SHAPE),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss z")),
    )
