"""Date text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"  # $ would also accept a line break after the date


def iso_date_or_null(text: Column) -> Column:
    """The date written as ``YYYY-MM-DD``; NULL for any other form or an impossible day."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))
